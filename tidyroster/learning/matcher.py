"""Entity resolution model trained on manually labeled account pairs.

Each feature indicates whether two profiles agree on a field. Agreement is an exact match after
normalization, and all weights are non-negative. These two properties let ``learning.people`` apply
the model to every pair of users without generating the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyroster.functions.text import empty_to_null
from tidyroster.learning.logistic import LogisticModel, compute_roc_metrics
from tidyroster.operators import identity
from tidyroster.operators.skew import salted_join
from tidyroster.sources.scratch import materialize
from tidyroster.sources.store import TableStore

MODEL_PATH = "models/duplicate_matcher"
QUALITY_REPORT = "reports/duplicate_matcher_quality"

# Given and family names are compared separately, so one can still match if the other has a typo.
FIELDS = (
    "given_name",
    "family_name",
    "birth_date",
    "username",
    "email",
    "phone",
    "address",
)

# Reviews whose lower user id is divisible by this value form the holdout set.
HOLDOUT_MODULUS = 5


def build_match_profiles(users_df: DataFrame, auth_df: DataFrame) -> DataFrame:
    """Return each user's id and ``FIELDS``. The fields are hashed, since only equality matters."""
    name = identity.text_match_key("full_name")
    normalized_cols = {
        "given_name": F.substring_index(name, " ", 1),
        "family_name": F.substring_index(name, " ", -1),
        "username": identity.username_match_key(),
        "phone": identity.phone_match_key(),
        "address": empty_to_null(
            F.regexp_replace(F.lower("address"), r"[^\p{L}\p{N}]", "")
        ),
    }

    def hash_fields(df: DataFrame) -> DataFrame:
        fields = [field for field in FIELDS if field in df.columns]
        hashes = (
            F.when(F.isnotnull(field), F.xxhash64(field)).alias(field)
            for field in fields
        )
        return df.select("id", *hashes)

    emails_df = identity.email_match_keys(users_df, auth_df)
    return hash_fields(users_df.withColumns(normalized_cols)).join(
        hash_fields(emails_df), "id", "left"
    )


def compare_pairs(pairs_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Add an ``agrees_on_<field>`` flag per field, keeping only pairs where both users exist.

    ``pairs_df`` must contain ``user_id_a`` and ``user_id_b``. Null values never match.
    """
    joined_df = pairs_df
    for join_key in ("user_id_a", "user_id_b"):
        lookup_df = profiles_df.select(
            F.col("id").alias(join_key), F.struct(*FIELDS).alias(f"of_{join_key}")
        )
        joined_df = salted_join(
            joined_df,
            lookup_df,
            [join_key],
            "inner",
            row_key=pairs_df.columns,
            sample_from=pairs_df,
        )
    agreement_exprs = (
        f"coalesce(of_user_id_a.{field} = of_user_id_b.{field}, false) AS {feature_name(field)}"
        for field in FIELDS
    )
    return joined_df.selectExpr(*pairs_df.columns, *agreement_exprs)


def feature_name(field: str) -> str:
    """Return the name of a field's agreement column, which is also its model weight key."""
    return f"agrees_on_{field}"


def train_matcher(
    store: TableStore, reviews_df: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    """Fit the matcher, save it with its holdout metrics, and score every review."""
    is_holdout = F.least("user_id_a", "user_id_b") % HOLDOUT_MODULUS == 0
    features_df = materialize(
        compare_pairs(reviews_df, profiles_df).withColumn("held_out", is_holdout)
    )

    # Grouping by agreement pattern reduces any number of reviews to a few hundred weighted rows.
    feature_cols = [feature_name(field) for field in FIELDS]
    train_df = features_df.filter("NOT held_out AND same_person IS NOT NULL")
    pattern_groups = train_df.groupBy(
        *feature_cols, F.col("same_person").alias("label")
    )
    weighted_df = pattern_groups.agg(F.count("*").alias("weight"))
    model = LogisticModel.fit(weighted_df, feature_cols, non_negative=True)

    scored_df = features_df.withColumn("match_probability", model.probability())
    metrics_df = compute_roc_metrics(
        scored_df.filter("held_out"), "match_probability", "same_person"
    )
    store.publish({QUALITY_REPORT: metrics_df}, notes={MODEL_PATH: model._asdict()})
    return scored_df.select(
        "review_id", "user_id_a", "user_id_b", "held_out", "match_probability"
    )


def load_matcher(store: TableStore) -> LogisticModel:
    """Load the model saved by ``train_matcher``."""
    if (model_params := store.note(MODEL_PATH)) is None:
        raise LookupError(f"no matcher has been trained in {store.folder.location}")
    return LogisticModel(**model_params)


def score_pairs(
    model: LogisticModel, pairs_df: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    """Add ``match_probability``, keeping only pairs where both users exist."""
    probability = model.probability().alias("match_probability")
    return compare_pairs(pairs_df, profiles_df).select(*pairs_df.columns, probability)
