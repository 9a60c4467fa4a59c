"""Parse and validate JSON signup requests, and convert them to account rows."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType

from tidyroster import model
from tidyroster.functions import json_values
from tidyroster.functions.labels import first_matching_label
from tidyroster.functions.strict import strict_cast
from tidyroster.operators.first_come import resolve_claims_in_order
from tidyroster.operators.inserts import (
    TIME_COLUMNS,
    fill_missing_columns,
    insert_time,
    max_id,
)
from tidyroster.operators.ordered import number_rows
from tidyroster.operators.skew import salted_join
from tidyroster.sources.scratch import materialize

# Supported payload keys and the types of their target columns.
PAYLOAD_FIELDS = {
    "email": StringType(),
    "password": StringType(),
    "full_name": StringType(),
    "username": StringType(),
    "birth_date": DateType(),
    "phone_number": StringType(),
    "created_at": TimestampNTZType(),
    "updated_at": TimestampNTZType(),
}


def parse_requests(signups: DataFrame, now: datetime | None = None) -> DataFrame:
    """Deduplicate requests by ``request_id`` and parse each payload field into a typed column.

    ``is_object`` is true if the payload is a single JSON object, and ``is_loadable`` if all of its
    fields also cast to their types. An omitted timestamp is set to ``now``, which defaults to the
    current time; an explicit null stays null.
    """
    requests = signups.dropDuplicates(["request_id"])
    parsed = requests.withColumn(
        "members", json_values.parse_members(json_values.parse_value("payload"))
    )
    extracted = parsed.select(
        *signups.columns,
        F.isnotnull("members").alias("is_object"),
        *(
            json_values.get_member("members", field).alias(f"sent_{field}")
            for field in PAYLOAD_FIELDS
        ),
    )

    def cast_field(field: str) -> Column:
        value = strict_cast(
            json_values.as_string(F.col(f"sent_{field}")), PAYLOAD_FIELDS[field]
        )
        if field in TIME_COLUMNS:
            return F.when(F.isnull(f"sent_{field}"), insert_time(now)).otherwise(value)
        return value

    def has_valid_type(field: str) -> Column:
        return F.isnotnull(field) | json_values.is_missing_or_null(
            F.col(f"sent_{field}")
        )

    is_loadable = reduce(and_, map(has_valid_type, PAYLOAD_FIELDS), F.col("is_object"))
    return extracted.withColumns(
        {field: cast_field(field) for field in PAYLOAD_FIELDS}
    ).select(
        *signups.columns, *PAYLOAD_FIELDS, "is_object", is_loadable.alias("is_loadable")
    )


def _validation_error() -> Column:
    """Return a request's first row-level validation error, or null. Uniqueness is not checked."""
    required_fields = [
        field
        for table in model.PARENT_TABLES
        for field in model.REQUIRED_COLUMNS[table]
    ]
    max_lengths = model.MAX_LENGTHS["auth"] | model.MAX_LENGTHS["users"]
    errors = {
        "malformed": ~F.col("is_object"),
        "missing_value": reduce(or_, map(F.isnull, required_fields)),
        "too_long": reduce(
            or_, (F.length(field) > limit for field, limit in max_lengths.items())
        ),
    }
    return first_matching_label(errors)


def classify_requests(
    requests: DataFrame, auth: DataFrame, users: DataFrame
) -> DataFrame:
    """Return ``(request_id, outcome)`` as if the parsed requests were inserted sequentially.

    A rejected request reserves neither its email nor its username. Values are compared without
    normalization.
    """
    tables_by_key = {"email": auth, "username": users}
    validated = requests.select("request_id", *tables_by_key, _validation_error()).toDF(
        "id", *tables_by_key, "fault"
    )
    valid_requests = validated.filter("fault IS NULL").drop("fault")

    claims = valid_requests
    for key, table in tables_by_key.items():
        existing_values = (
            table.select(key).distinct().withColumn(f"{key}_stored", F.lit(True))
        )
        claims = salted_join(
            claims, existing_values, [key], "left", sample_from=valid_requests
        )
    claims = materialize(claims)
    candidates = claims.filter("email_stored IS NULL AND username_stored IS NULL")
    accepted = resolve_claims_in_order(candidates, list(tables_by_key))

    accepted_emails = accepted.selectExpr("email", "id AS holder")
    outcomes = {
        "accepted": F.col("holder") == F.col("id"),
        "email_taken": F.col("email_stored") | (F.col("holder") < F.col("id")),
    }
    joined = salted_join(claims, accepted_emails, ["email"], "left")
    return (
        joined.select("id", first_matching_label(outcomes, "username_taken"))
        .union(validated.filter("fault IS NOT NULL").select("id", "fault"))
        .toDF("request_id", "outcome")
    )


def assign_ids(requests: DataFrame, auth: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``user_id`` and ``auth_id`` in ``request_id`` order, starting after each table's max id."""
    row_number = F.col("place")
    id_columns = {
        "user_id": max_id(users) + row_number,
        "auth_id": max_id(auth) + row_number,
    }
    return (
        number_rows(requests, "request_id", "place")
        .withColumns(id_columns)
        .drop("place")
    )


def build_account_rows(requests_with_ids: DataFrame) -> dict[str, DataFrame]:
    """Build ``auth`` and ``users`` rows from requests with ids, filling unset columns with null."""
    id_columns = {"auth": "auth_id", "users": "user_id"}
    return {
        table: fill_missing_columns(
            requests_with_ids.withColumn("id", F.col(column)), model.SCHEMAS[table]
        )
        for table, column in id_columns.items()
    }
