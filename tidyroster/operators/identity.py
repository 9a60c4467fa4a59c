"""Entity resolution: find probably related accounts that exact duplicate checks miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyroster.functions.rules import has_enough_digits
from tidyroster.functions.text import extract_digits, empty_to_null, fold, squeeze
from tidyroster.operators.cleaning import valid_credentials
from tidyroster.operators.components import connected_components, build_group_edges
from tidyroster.operators.frames import union_with_label
from tidyroster.operators.profiles import user_emails
from tidyroster.operators.similarity import find_close_pairs
from tidyroster.operators.skew import with_group_aggregates, many_to_many_join
from tidyroster.sources.scratch import materialize

MAX_NAME_EDITS = 2


def text_match_key(column: str) -> Column:
    """Normalize the case and whitespace of a name or address; null if the result is empty."""
    return empty_to_null(F.lower(squeeze(column)))


def username_match_key() -> Column:
    """Return the username normalized as in cleaning; null if it is blank."""
    return empty_to_null(fold("username"))


def phone_match_key() -> Column:
    """Return the phone number's digits; null if there are too few or all are zero."""
    digits = extract_digits("phone_number")
    return F.when(has_enough_digits("phone_number") & digits.rlike("[1-9]"), digits)


def email_match_keys(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Return ``(id, email)`` for users whose email is valid after normalization."""
    return user_emails(users, valid_credentials(auth))


def identity_clusters(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Cluster users that are transitively linked by a shared username, email or phone number."""
    keys_by_kind = {
        "username": users.select("id", username_match_key().alias("value")),
        "phone": users.select("id", phone_match_key().alias("value")),
        "email": email_match_keys(users, auth).withColumnRenamed("email", "value"),
    }
    identifiers = union_with_label(keys_by_kind, "kind").filter("value IS NOT NULL")
    return connected_components(
        users, build_group_edges(identifiers, ["kind", "value"])
    )


def near_duplicate_users(
    users: DataFrame, max_edits: int = MAX_NAME_EDITS
) -> DataFrame:
    """Find all user pairs with the same birth date and names within edit distance ``max_edits``.

    Only distinct names are compared. Matches are expanded to user pairs at the end, so the fan-out
    is proportional to the size of the result.
    """
    user_names = users.select(
        "id",
        F.col("birth_date").alias("block"),
        text_match_key("full_name").alias("text"),
    ).dropna()
    aggregates = {"spelling": F.min("id"), "bearers": F.count("*")}
    user_names = materialize(
        with_group_aggregates(user_names, ["block", "text"], aggregates)
    )

    distinct_names = user_names.filter("id = spelling")
    exact_matches = distinct_names.filter("bearers > 1").selectExpr(
        "id AS id_a", "id AS id_b", "0 AS distance"
    )
    matches = materialize(
        find_close_pairs(distinct_names, max_edits).unionByName(exact_matches)
    )

    left = user_names.selectExpr("spelling AS id_a", "id AS one", "block AS birth_date")
    right = user_names.selectExpr("spelling AS id_b", "id AS other")
    pairs = many_to_many_join(
        many_to_many_join(matches, left, ["id_a"]), right, ["id_b"]
    )
    return pairs.filter("id_a != id_b OR one < other").selectExpr(
        "least(one, other) AS id_a",
        "greatest(one, other) AS id_b",
        "birth_date",
        "distance AS name_distance",
    )
