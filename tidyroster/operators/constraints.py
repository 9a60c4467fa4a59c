"""Audits of constraints a database would enforce on write: keys, nullability, lengths and JSON."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyroster import model
from tidyroster.functions.json_values import parse_value
from tidyroster.functions.labels import all_matching_labels, first_matching_label
from tidyroster.functions.times import timestamp_literal
from tidyroster.model import AccountTables
from tidyroster.operators.frames import count_by, union_with_label, union_all
from tidyroster.operators.id_sets import IdSet
from tidyroster.operators.skew import salted_join


def _count_violations(
    rows: DataFrame, violations: dict[tuple[str, str], Column]
) -> DataFrame:
    """Return one row per ``(column, constraint)`` aggregate, computed in one pass over ``rows``."""
    entries = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(constraint).alias("constraint_type"),
            F.coalesce(total, F.lit(0)).alias("violation_count"),
        )
        for (column, constraint), total in violations.items()
    ]
    return rows.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def _count_rows_where(condition: str) -> Column:
    return F.expr(f"sum(holders) FILTER (WHERE {condition})")


def _audit_values(table: str, rows: DataFrame) -> DataFrame:
    violations = {
        (column, "not_null"): F.isnull(column)
        for column in model.REQUIRED_COLUMNS[table]
    }
    for column, max_length in model.MAX_LENGTHS[table].items():
        violations[column, "max_length"] = F.length(column) > max_length
    if column := model.JSON_COLUMNS.get(table):
        violations[column, "valid_json"] = (
            F.isnotnull(column) & parse_value(column).isNull()
        )
    return _count_violations(
        rows, {rule: F.count_if(condition) for rule, condition in violations.items()}
    )


def _audit_primary_key(rows: DataFrame) -> DataFrame:
    id_counts = rows.groupBy("id").agg(F.count("*").alias("holders"))
    return _count_violations(
        id_counts,
        {("id", "primary_key"): _count_rows_where("holders > 1 OR id IS NULL")},
    )


def _audit_unique(rows: DataFrame, column: str) -> DataFrame:
    value_counts = count_by(rows, column, "holders")
    return _count_violations(
        value_counts, {(column, "unique"): _count_rows_where("holders > 1")}
    )


def _audit_foreign_key(table: str, tables: AccountTables) -> DataFrame:
    column, parent = model.FOREIGN_KEYS[table]
    parent_keys = (
        tables[parent].selectExpr(f"id AS {column}", "true AS found").distinct()
    )
    key_counts = count_by(tables[table], column, "holders").join(
        parent_keys, column, "left"
    )
    violations = {(column, "foreign_key"): _count_rows_where("found IS NULL")}
    if model.ONE_TO_ONE_COLUMNS.get(table) == column:
        violations[column, "one_to_one"] = _count_rows_where("holders > 1")
    return _count_violations(key_counts, violations)


def constraint_audit(tables: AccountTables) -> DataFrame:
    """Count the rows that violate each declared constraint, including zero counts.

    As in SQL, nulls violate only primary key and not-null constraints. Keys are pre-aggregated
    before they are joined or compared, so a hot key shuffles only one row per task.
    """

    def audit_table(table: str, rows: DataFrame) -> DataFrame:
        results = [_audit_primary_key(rows), _audit_values(table, rows)]
        if table in model.UNIQUE_COLUMNS:
            results.append(_audit_unique(rows, model.UNIQUE_COLUMNS[table]))
        if table in model.FOREIGN_KEYS:
            results.append(_audit_foreign_key(table, tables))
        return union_all(results)

    return union_with_label(
        {table: audit_table(table, rows) for table, rows in tables.by_name().items()}
    )


def broken_references(tables: AccountTables) -> DataFrame:
    """Return orphaned rows, and credentials that are not referenced by exactly one user."""
    parent_ids = {parent: IdSet(tables[parent]) for parent in model.PARENT_TABLES}

    def find_orphans(table: str) -> DataFrame:
        column, parent = model.FOREIGN_KEYS[table]
        problem = first_matching_label(
            {"null_reference": F.isnull(column)}, "dangling_reference"
        )
        orphans = parent_ids[parent].exclude(tables[table], column)
        return orphans.select(
            "id", problem.alias("problem"), F.col(column).alias("missing_id")
        )

    user_counts = count_by(tables.users, "auth_id", "holders").withColumnRenamed(
        "auth_id", "id"
    )
    auth_problem = first_matching_label(
        {"unused": F.isnull("holders"), "shared": F.col("holders") > 1}
    )
    credentials = tables.auth.join(user_counts, "id", "left").select(
        "id",
        auth_problem.alias("problem"),
        F.lit(None).cast("bigint").alias("missing_id"),
    )
    orphans_by_table = {table: find_orphans(table) for table in model.FOREIGN_KEYS}
    return union_with_label(
        {"auth": credentials.filter("problem IS NOT NULL"), **orphans_by_table}
    )


def timestamp_audit(tables: AccountTables, now: datetime) -> DataFrame:
    """Report missing and invalid timestamps, which can make deduplication keep the wrong row."""
    created_at = F.col("created_at")
    now_ts = timestamp_literal(now)

    def audit_table(table: str, rows: DataFrame) -> DataFrame:
        checks = {
            "missing_created_at": created_at.isNull(),
            "in_future": created_at > now_ts,
        }
        if "updated_at" in rows.columns:
            checks["in_future"] |= F.col("updated_at") > now_ts
            checks["updated_before_created"] = F.col("updated_at") < created_at
        if table in model.FOREIGN_KEYS:
            column, parent = model.FOREIGN_KEYS[table]
            parents = tables[parent].selectExpr(
                f"id AS {column}", "created_at AS parent_created"
            )
            rows = salted_join(rows, parents, [column], "left")
            checks["before_parent"] = created_at < F.col("parent_created")
        return rows.select(
            "id", F.explode(all_matching_labels(checks)).alias("problem")
        )

    return union_with_label(
        {table: audit_table(table, rows) for table, rows in tables.by_name().items()}
    )
