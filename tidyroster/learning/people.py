"""Entity resolution: assign a person id to every account.

Two accounts match if the fields they agree on meet two conditions:

* the matcher scores them above the probability threshold, and
* their values are rare enough. Reviewed pairs are already suspected duplicates, and among them a
  shared birth date is almost conclusive. Among all users it is a coincidence. The combination of
  shared values must therefore be so rare that almost no chance matches are expected.

Both conditions are monotonic: agreeing on more fields never breaks a match. So each account's
blocking keys are the minimal sets of its values that meet both, and two accounts match exactly when
they share a key. Each connected component is one person. This finds every match without generating
candidate pairs.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyroster.learning.logistic import LogisticModel
from tidyroster.learning.matcher import FIELDS, feature_name
from tidyroster.operators.components import connected_components, build_group_edges
from tidyroster.operators.skew import with_group_aggregates
from tidyroster.sources.scratch import materialize

MIN_MATCH_PROBABILITY = 0.5

# Maximum expected number of other accounts that share a set of values by chance.
MAX_CHANCE_MATCHES = 0.01

_FIELD_BITS = {field: 1 << index for index, field in enumerate(FIELDS)}


def find_matching_field_sets(
    model: LogisticModel, min_probability: float
) -> set[frozenset[str]]:
    """Return all field sets whose agreement gives a match probability above ``min_probability``."""
    min_weight = math.log(min_probability / (1 - min_probability)) - model.intercept
    return {
        frozenset(fields)
        for size in range(1, len(FIELDS) + 1)
        for fields in combinations(FIELDS, size)
        if sum(model.weights[feature_name(field)] for field in fields) > min_weight
    }


def _find_shared_values(profiles: DataFrame, num_accounts: int) -> DataFrame:
    """Return each account's non-unique values, with log inverse frequency as ``<field>_rarity``."""
    values = profiles.unpivot("id", list(FIELDS), "field", "value").filter(
        "value IS NOT NULL"
    )
    shared = with_group_aggregates(
        values, ["field", "value"], {"holders": F.count("*")}
    ).filter("holders > 1")
    rarity = F.log(num_accounts / (F.col("holders") - 1))
    agg_exprs = []
    for field in FIELDS:
        is_field = F.col("field") == field
        agg_exprs.append(F.max(F.when(is_field, F.col("value"))).alias(field))
        agg_exprs.append(F.max(F.when(is_field, rarity)).alias(f"{field}_rarity"))
    return shared.groupBy("id").agg(*agg_exprs)


def _encode_match_rules(field_sets: set[frozenset[str]]) -> Column:
    """Encode each field set as two bitmasks: all its fields (``used``) and redundant ones (``spare``).

    A field is redundant if the set still exceeds the probability threshold without it.
    """

    def encode_masks(fields: frozenset[str]) -> str:
        used_mask = sum(_FIELD_BITS[field] for field in fields)
        spare_mask = sum(
            _FIELD_BITS[field] for field in fields if fields - {field} in field_sets
        )
        return f"struct({used_mask} AS used, {spare_mask} AS spare)"

    return F.expr(f"array({', '.join(sorted(map(encode_masks, field_sets)))})")


def _build_blocking_keys(
    shared: DataFrame, field_sets: set[frozenset[str]], min_rarity: float
) -> DataFrame:
    """Return one row per account and minimal qualifying field set, with all other fields null."""

    def has_field(mask: str, field: str) -> Column:
        return F.col(mask).bitwiseAND(_FIELD_BITS[field]) > 0

    rarities = {field: F.col(f"{field}_rarity") for field in FIELDS}
    total_rarity = sum(F.coalesce(rarity, F.lit(0)) for rarity in rarities.values())
    # Null if the account lacks one of the used fields, so the row is filtered out.
    key_rarity = sum(
        F.when(has_field("used", field), rarities[field]).otherwise(0)
        for field in FIELDS
    )
    min_spare_rarity = F.least(
        *(F.when(has_field("spare", field), rarities[field]) for field in FIELDS)
    )
    is_reducible = F.coalesce(key_rarity - min_spare_rarity >= min_rarity, F.lit(False))
    return (
        shared.filter(total_rarity >= min_rarity)
        .select("*", F.inline(_encode_match_rules(field_sets)))
        .filter((key_rarity >= min_rarity) & ~is_reducible)
        .select(
            "id",
            *(
                F.when(has_field("used", field), F.col(field)).alias(field)
                for field in FIELDS
            ),
        )
    )


def resolve_people(
    model: LogisticModel,
    profiles: DataFrame,
    min_probability: float = MIN_MATCH_PROBABILITY,
    max_chance_matches: float = MAX_CHANCE_MATCHES,
) -> DataFrame:
    """Return ``(id, person_id, account_count)`` for materialized ``build_match_profiles`` output.

    ``person_id`` is the lowest id among a person's accounts.
    """
    num_accounts = profiles.count()
    field_sets = find_matching_field_sets(model, min_probability)
    if num_accounts and field_sets:
        shared = materialize(_find_shared_values(profiles, num_accounts))
        blocking_keys = _build_blocking_keys(
            shared, field_sets, math.log(num_accounts / max_chance_matches)
        )
        edges = build_group_edges(blocking_keys, FIELDS)
    else:
        edges = profiles.selectExpr("id AS a", "id AS b")
    return connected_components(profiles, edges).toDF(
        "id", "person_id", "account_count"
    )
