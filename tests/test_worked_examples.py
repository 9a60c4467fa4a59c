"""Report and lookup tests on small synthetic datasets with hand-computed expected results."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tests.support import to_multiset, get_file_mtimes, to_local_path, write_rows
from tidyroster.queries import audits, feeds, lookups, workforce

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1) for month in (1, 2, 3))
ONE_MICROSECOND = timedelta(microseconds=1)

ASSIGNMENTS = [
    (1, "HR", JANUARY),
    (1, " HR\t", JANUARY + timedelta(days=9)),
    (1, "Ops", FEBRUARY),
    (1, "Tech", FEBRUARY),
    (1, "\t", FEBRUARY + timedelta(days=9)),
    (1, "HR", MARCH),
    (2, "Ops", None),
    (None, "Ops", JANUARY),
]


def make_rows_with_ids(columns, rows):
    return [
        {"id": row_id, **dict(zip(columns.split(), row))}
        for row_id, row in enumerate(rows)
    ]


def test_session_ends_after_gap_over_30_minutes(either_spark, make_export):
    start = JANUARY - timedelta(minutes=10)
    timeout = timedelta(minutes=30)
    next_start = start + 2 * timeout + ONE_MICROSECOND
    events = [(1, next_start), (1, start), (1, start), (1, start + timeout), (2, start)]
    events += [(None, start), (1, None)]
    export = make_export(user_logs=make_rows_with_ids("user_id created_at", events))
    assert to_multiset(workforce.user_sessions(either_spark, export)) == to_multiset(
        [
            (1, start, start + timeout, 3),
            (1, next_start, next_start, 1),
            (2, start, start, 1),
        ]
    )


def test_division_history_merges_repeats_and_splits_on_change(
    either_spark, make_export
):
    export = make_export(
        user_divisions=make_rows_with_ids(
            "user_id division_name created_at", ASSIGNMENTS
        )
    )
    assert to_multiset(workforce.division_history(either_spark, export)) == to_multiset(
        [
            (1, JANUARY, FEBRUARY, "HR"),
            (1, FEBRUARY, MARCH, "Tech"),
            (1, MARCH, None, "HR"),
        ]
    )


def test_activity_is_attributed_to_division_at_event_time(either_spark, make_export):
    events = [
        (1, JANUARY - ONE_MICROSECOND),
        (1, FEBRUARY - ONE_MICROSECOND),
        (1, FEBRUARY),
        (1, MARCH - ONE_MICROSECOND),
    ]
    events += [(2, MARCH), (None, MARCH), (1, None)]
    export = make_export(
        user_divisions=make_rows_with_ids(
            "user_id division_name created_at", ASSIGNMENTS
        ),
        user_logs=make_rows_with_ids("user_id created_at", events),
    )
    assert to_multiset(
        workforce.activity_by_division_at_time(either_spark, export)
    ) == to_multiset(
        [
            ("2023-12", "", 1, 1),
            ("2024-01", "HR", 1, 1),
            ("2024-02", "Tech", 2, 1),
            ("2024-03", "", 2, 1),
        ]
    )


def test_user_lookup_returns_latest_division(spark, make_export):
    export = make_export(
        users=[{"id": 1}, {"id": 2}],
        user_roles=make_rows_with_ids(
            "user_id role", [(1, "user"), (1, "admin"), (2, "user")]
        ),
        user_divisions=make_rows_with_ids(
            "user_id division_name", [(1, "Ops"), (1, "HR"), (2, "Tech")]
        ),
    )
    result_df = lookups.user_latest_division(spark, export, user_id=1)
    actual_df = result_df.select("id", "role", "division_name")
    assert to_multiset(actual_df) == to_multiset(
        [(1, "user", "HR"), (1, "admin", "HR")]
    )


def test_stored_profiles_are_rewritten_only_when_the_export_changes(
    spark, make_export, tmp_path
):
    export = make_export(users=[{"id": 1, "username": "old"}])

    def get_username():
        profile_df = lookups.stored_profile_lookup(
            spark, export, 1, str(tmp_path), "served"
        )
        return profile_df.first().username

    assert get_username() == "old"
    initial_mtimes = get_file_mtimes(tmp_path)
    assert get_username() == "old" and get_file_mtimes(tmp_path) == initial_mtimes
    write_rows(
        to_local_path(export) / "users.parquet", "users", [{"id": 1, "username": "new"}]
    )
    assert get_username() == "new"


@pytest.mark.parametrize(
    ("key", "value", "kind"),
    [
        ("n", "1" * 1001, "number"),
        ("k" * 50_001, "null", "null"),
        ("a", "[" * 1000 + "]" * 1000, "array"),
    ],
    ids=["long number", "long key", "deep nesting"],
)
def test_audits_and_feeds_accept_json_exceeding_parser_limits(
    spark, make_export, key, value, kind
):
    profile_json = f'{{"{key}": {value}, "preferences": {{"theme": "d\\u0061rk"}}}}'
    fields = (
        '"email": "a@x.example", "password": "p", "full_name": "N", "username": "u"'
    )
    export = make_export(
        users=[{"id": 1, "profile_json": profile_json}],
        signups=[{"request_id": 1, "payload": f'{{{fields}, "{key}": {value}}}'}],
    )
    assert to_multiset(audits.flatten_profile_json(spark, export)) == {
        (1, "ok", None, "dark"): 1
    }
    assert to_multiset(audits.profile_json_census(spark, export)) == to_multiset(
        [
            (key, kind, 1),
            ("preferences", "object", 1),
            ("preferences.theme", "string", 1),
        ]
    )
    audit_df = audits.constraint_audit(spark, export).filter(
        "column_name = 'profile_json'"
    )
    assert audit_df.first().violation_count == 0
    assert feeds.admit_signups(spark, export).first().outcome == "accepted"
    assert feeds.append_signups_with_defaults(spark, export).first().username == "u"
