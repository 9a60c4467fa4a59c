"""Tests for the cleaning rules on a small synthetic dataset that can be verified by hand."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest

from tests.support import to_multiset
from tidyroster import load_tables
from tidyroster.model import CHILD_TABLES, LABEL_COLUMNS, SCHEMAS, AccountTables
from tidyroster.operators import cleaning, profiles, profiling, removals, validation
from tidyroster.operators.constraints import constraint_audit
from tidyroster.sources.scratch import materialize

TODAY = date(2025, 1, 1)
EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 1, 1, 0, 0, 0, 1)

AUTH = [
    (1, "a@x.example", EARLY),
    (2, "  B@X.EXAMPLE ", EARLY),
    (3, "A@x.example", LATE),
    (4, "nope", EARLY),
    (5, "c@x.example\n", EARLY),
    (6, "d@x.example", EARLY),
    (7, "d@x.example", EARLY),
    (8, None, EARLY),
]
USERS = [
    (
        1,
        1,
        " Ann \t Lee ",
        " ANN ",
        date(1900, 1, 1),
        " hi ",
        "+99 911-2222-3333",
        EARLY,
    ),
    (2, 2, "Ann Two", "ann", None, None, None, LATE),
    (3, 3, "Cy", "cy", date(2025, 1, 2), "  ", "12345", EARLY),
    (4, 4, "Di", "di", None, None, None, EARLY),
    (5, None, "Ed", "ed", None, None, None, EARLY),
    (6, 6, "\t", "flo", None, None, None, EARLY),
    (7, 7, "Flo", "flo", None, None, None, LATE),
    (8, 6, "Gus", "gus", date(1899, 12, 31), "\t", "1234567890123456", EARLY),
    (9, 7, "Gus B", "gus", date(2025, 1, 1), None, "12345+67890", EARLY),
    (10, 2, "Gus C", "gus", None, None, "", None),
]
CHILDREN = {
    "user_roles": [
        (1, 1, " Admin ", EARLY),
        (2, 1, "admin", LATE),
        (3, 1, "user", EARLY),
        (4, 2, "user", EARLY),
        (5, None, "user", EARLY),
        (6, None, "user", LATE),
        (7, 3, " ", EARLY),
    ],
    "user_divisions": [
        (1, 1, "Tech", LATE),
        (2, 1, " Tech ", EARLY),
        (3, 1, "tech", EARLY),
        (4, 3, "\t", EARLY),
        (5, 99, "HR", EARLY),
    ],
    "user_logs": [
        (1, 1, " LOGIN ", EARLY),
        (2, 1, "login", LATE),
        (3, 4, "login", EARLY),
        (4, 1, None, EARLY),
        (5, None, "ping", EARLY),
    ],
}


def rows_to_dicts(columns, rows):
    return [dict(zip(columns, row)) for row in rows]


def values(df, *columns):
    return sorted(to_multiset(df.select(*columns)).elements())


def ids(df):
    return [row_id for (row_id,) in values(df, "id")]


@pytest.fixture(scope="module")
def raw(spark, make_export):
    user_columns = (
        "id auth_id full_name username birth_date bio phone_number created_at".split()
    )
    export = make_export(
        auth=rows_to_dicts(("id", "email", "created_at"), AUTH),
        users=rows_to_dicts(user_columns, USERS),
        **{
            table: rows_to_dicts(SCHEMAS[table].names, rows)
            for table, rows in CHILDREN.items()
        },
    )
    return load_tables(spark, export)


@pytest.fixture(scope="module")
def cleaned(raw):
    tables = cleaning.clean_tables(raw, TODAY)
    return AccountTables.from_reader(lambda table: materialize(tables[table]))


def test_cleaning_preserves_schemas(cleaned):
    assert all(df.schema == SCHEMAS[table] for table, df in cleaned.by_name().items())


def test_auth_deduplication_keeps_all_rows_tied_for_oldest(cleaned):
    assert values(cleaned.auth, "id", "email") == [
        (1, "a@x.example"),
        (2, "b@x.example"),
        (6, "d@x.example"),
        (7, "d@x.example"),
    ]


def test_users_are_standardized_and_filtered(cleaned):
    columns = ("id", "full_name", "username", "birth_date", "bio", "phone_number")
    assert values(cleaned.users, *columns) == [
        (1, "Ann Lee", "ann", date(1900, 1, 1), "hi", "+9991122223333"),
        (3, "Cy", "cy", None, None, None),
        (8, "Gus", "gus", None, "\t", "1234567890123456"),
        (9, "Gus B", "gus", date(2025, 1, 1), None, "12345+67890"),
        (10, "Gus C", "gus", None, None, None),
    ]


def test_users_are_deduplicated_before_incomplete_rows_are_dropped(raw):
    reasons = dict(values(removals.classify_users(raw.users, raw.auth), "id", "reason"))
    assert (reasons[6], reasons[7]) == ("incomplete", "duplicate")


@pytest.mark.parametrize(
    ("table", "kept"),
    [
        ("user_roles", [(1, "admin"), (3, "user"), (5, "user"), (6, "user")]),
        ("user_divisions", [(2, "Tech"), (3, "tech"), (4, "")]),
        ("user_logs", [(1, "login"), (2, "login"), (5, "ping")]),
    ],
)
def test_child_rows_are_standardized_and_filtered(cleaned, table, kept):
    assert values(cleaned[table], "id", LABEL_COLUMNS[table]) == kept


def test_null_user_id_rows_are_dropped_only_when_no_users_remain(raw):
    invalid_auth_tables = replace(raw, auth=raw.auth.filter("email = 'nope'"))
    cleaned_tables = cleaning.clean_tables(invalid_auth_tables, TODAY)
    assert [cleaned_tables[table].count() for table in CHILD_TABLES] == [0, 0, 0]
    removed_df = removals.removed_rows(invalid_auth_tables)["user_logs"]
    assert (5, "unknown_user") in values(removed_df, "id", "reason")


def test_second_cleaning_pass_removes_more_rows(cleaned):
    assert ids(profiling.orphan_users(cleaned.users, cleaned.auth)) == [3]
    second_pass = cleaning.clean_tables(cleaned, TODAY)
    assert (ids(second_pass.users), ids(second_pass.user_divisions)) == (
        [1, 8, 9, 10],
        [2, 3],
    )


def test_user_standardization_and_auth_cleaning_are_idempotent(spark, awkward_export):
    tables = load_tables(spark, awkward_export)
    users = cleaning.standardize_user_fields(tables.users, TODAY)
    auth = cleaning.clean_auth(tables.auth)
    assert to_multiset(cleaning.standardize_user_fields(users, TODAY)) == to_multiset(
        users
    )
    assert to_multiset(cleaning.clean_auth(auth)) == to_multiset(auth)


def test_defect_reports_on_raw_tables(raw):
    reports = profiling.defect_reports(raw.users, raw.auth, TODAY)
    assert values(reports["null_profile"], "*") == [("users", 10, 1, 0, 0, 6, 6, 1)]
    assert values(reports["duplicate_usernames"], "*") == [("flo", 2), ("gus", 3)]
    assert values(reports["duplicate_emails"], "*") == [
        ("  B@X.EXAMPLE ", 2),
        ("d@x.example", 4),
    ]
    assert ids(reports["invalid_emails"]) == [2, 4, 10]
    assert ids(reports["invalid_phones"]) == [1, 3, 8, 9, 10]
    assert ids(reports["invalid_birth_dates"]) == [3, 8]
    assert ids(reports["orphan_users"]) == [5]


def test_overlong_phones_and_tied_duplicates_remain_after_cleaning(cleaned):
    report = validation.final_quality_report(cleaned.users, TODAY)
    assert values(report, "*") == [("FINAL REPORT", "users", 5, 0, 0, 0, 2, 0)]
    duplicates = validation.count_remaining_duplicates(cleaned.users, cleaned.auth)
    assert values(duplicates, "count") == [(1,), (1,)]


@pytest.mark.parametrize(
    "profile",
    [
        profiles.user_profile,
        lambda tables, user_id: profiles.user_profiles(tables).filter(
            f"id = {user_id}"
        ),
        lambda tables, user_id: profiles.user_profiles_correlated(tables).filter(
            f"id = {user_id}"
        ),
    ],
    ids=["one user", "all users", "correlated"],
)
def test_profile_has_one_row_per_role_and_division(raw, profile):
    def get_profile_rows(user_id, *columns):
        return to_multiset(profile(raw, user_id).select(*columns))

    counts = ("log_count", "role_count", "division_count")
    assert get_profile_rows(1, "email", *counts) == {("a@x.example", 3, 3, 3): 9}
    assert get_profile_rows(5, "email", "role", "division_name", *counts) == {
        (None, None, None, 0, 0, 0): 1
    }
    assert get_profile_rows(99, "id") == {}


def test_latest_division_uses_insertion_order_not_timestamp(raw):
    latest_df = profiles.user_latest_division(
        raw.users, raw.auth, raw.user_roles, raw.user_divisions
    )
    assert to_multiset(latest_df.filter("id = 1").select("division_name")) == {
        ("tech",): 3
    }


def test_audit_detects_duplicate_and_null_primary_keys(raw):
    invalid_keys_df = raw.auth.filter("id <= 2").selectExpr(
        "nullif(id, 2) AS id", "* EXCEPT (id)"
    )
    audit = constraint_audit(replace(raw, auth=raw.auth.union(invalid_keys_df)))
    violation_counts = {row[:3]: row[3] for row in to_multiset(audit)}
    assert violation_counts["auth", "id", "primary_key"] == 3
    assert violation_counts["users", "auth_id", "one_to_one"] == 6
