"""Brute-force reference implementations of queries that need more than one SQL statement.

Each function named after a query takes an export path and returns that query's expected rows.
"""

from __future__ import annotations

import json
import re
import tempfile
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from datetime import date, datetime
from itertools import combinations, count
from pathlib import Path

from tests.support import (
    CLEANING_STATEMENTS,
    get_expected_rows,
    read_rows,
    write_export,
)

INVALID = object()
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def parse_json(text: str | None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def json_paths(value, keys: tuple = ()) -> Iterator[tuple[str, str]]:
    for key, child in value.items() if isinstance(value, dict) else ():
        yield ".".join((*keys, key)), JSON_TYPES[type(child)]
        yield from json_paths(child, (*keys, key))


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(row[-1] + 1, prev[j + 1] + 1, prev[j] + (left_char != right_char))
            )
    return row[-1]


def components(nodes: Iterable[int], edges: Iterable[tuple[int, int]]) -> list[tuple]:
    """Return ``(node, minimum id, size)`` describing each node's connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return [(node, min(group), len(group)) for node, group in groups.items()]


def profile_json_census(export: str) -> list[tuple]:
    documents = (
        parse_json(user["profile_json"]) for user in read_rows(export, "users")
    )
    counts = Counter(
        path for document in documents for path in set(json_paths(document))
    )
    return [(*path, user_count) for path, user_count in counts.items()]


def flatten_profile_json(export: str) -> Iterator[tuple]:
    def extract_string(value, *keys: str) -> str | None:
        for key in keys:
            value = value.get(key) if isinstance(value, dict) else None
        return value if isinstance(value, str) else None

    for user in read_rows(export, "users"):
        document = parse_json(user["profile_json"])
        status = "ok" if isinstance(document, dict) else "not_object"
        if document is INVALID:
            status = "missing" if user["profile_json"] is None else "invalid"
        instagram = extract_string(document, "social_media", "instagram")
        yield user["id"], status, instagram, extract_string(
            document, "preferences", "theme"
        )


def _parse_signup_requests(export: str) -> list[tuple[int, object]]:
    payloads = {
        row["request_id"]: row["payload"] for row in read_rows(export, "signups")
    }
    return [
        (request_id, parse_json(payloads[request_id]))
        for request_id in sorted(payloads)
    ]


def admit_signups(export: str) -> Iterator[tuple]:
    emails = {row["email"] for row in read_rows(export, "auth")}
    usernames = {row["username"] for row in read_rows(export, "users")}
    limits = {
        "email": 100,
        "password": 255,
        "full_name": 100,
        "username": 50,
        "phone_number": 20,
    }

    def process_signup(payload) -> str:
        if not isinstance(payload, dict):
            return "malformed"
        string_fields = {
            key: payload[key] for key in limits if isinstance(payload.get(key), str)
        }
        if limits.keys() - string_fields.keys() - {"phone_number"}:
            return "missing_value"
        if any(len(text) > limits[key] for key, text in string_fields.items()):
            return "too_long"
        if payload["email"] in emails:
            return "email_taken"
        if payload["username"] in usernames:
            return "username_taken"
        emails.add(payload["email"])
        usernames.add(payload["username"])
        return "accepted"

    for request_id, payload in _parse_signup_requests(export):
        yield request_id, process_signup(payload)


def append_signups_with_defaults(export: str) -> Iterator[tuple]:
    def cast(text, dtype):
        if text is None:
            return None
        value = text if dtype is str else dtype.fromisoformat(text)
        if str(value) != text or getattr(value, "microsecond", 0):
            raise ValueError(text)
        return value

    schema = {"email": str, "full_name": str, "username": str, "birth_date": date}
    schema |= {
        "phone_number": str,
        "created_at": datetime,
        "updated_at": datetime,
        "password": str,
    }
    defaults = dict.fromkeys(("created_at", "updated_at"), "2025-01-01 00:00:00")
    user_ids, auth_ids = (
        count(max((row["id"] for row in read_rows(export, table)), default=0) + 1)
        for table in ("users", "auth")
    )
    for request_id, payload in _parse_signup_requests(export):
        try:
            *values, _ = (
                cast((defaults | payload).get(key), dtype)
                for key, dtype in schema.items()
            )
        except (TypeError, ValueError):
            continue
        yield request_id, next(user_ids), next(auth_ids), *values


def near_duplicate_users(export: str) -> Iterator[tuple]:
    users_by_birth_date = defaultdict(list)
    for user in read_rows(export, "users"):
        name = (
            re.sub(r"\s+", " ", user["full_name"] or "", flags=re.ASCII)
            .strip(" ")
            .lower()
        )
        if name and user["birth_date"]:
            users_by_birth_date[user["birth_date"]].append((user["id"], name))
    for birth_date, users in users_by_birth_date.items():
        for (id_a, name_a), (id_b, name_b) in combinations(sorted(users), 2):
            if (distance := edit_distance(name_a, name_b)) <= 2:
                yield id_a, id_b, birth_date, distance


def identity_clusters(export: str) -> list[tuple]:
    users = read_rows(export, "users")
    emails = {
        row["id"]: row["email"]
        for row in get_expected_rows(export, "drop_invalid_emails")
    }
    first_user_ids, edges = {}, []
    for user in users:
        digits = re.sub("[^0-9]", "", user["phone_number"] or "")
        identifiers = [
            (user["username"] or "").strip(" ").lower(),
            emails.get(user["auth_id"]),
            digits if len(digits) >= 10 and digits.strip("0") else None,
        ]
        for id_type, value in enumerate(identifiers):
            if value:
                edges.append(
                    (
                        first_user_ids.setdefault((id_type, value), user["id"]),
                        user["id"],
                    )
                )
    return components((user["id"] for user in users), edges)


def _clean_tables(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    with tempfile.TemporaryDirectory() as folder:
        export = write_export(Path(folder), tables)
        return {
            table: get_expected_rows(export, CLEANING_STATEMENTS[table])
            for table in tables
        }


def _index_by_id(rows: list[dict]) -> dict[int, dict]:
    return {row["id"]: row for row in rows}


def clean_until_stable(export: str) -> Iterator[tuple]:
    tables = {table: read_rows(export, table) for table in CLEANING_STATEMENTS}
    for iteration in count(1):
        previous_tables = tables
        tables = _clean_tables(tables)
        converged = True
        for table, rows in tables.items():
            previous_rows = _index_by_id(previous_tables[table])
            removed_count = len(previous_rows) - len(rows)
            changed_count = sum(row != previous_rows[row["id"]] for row in rows)
            converged &= not removed_count and not changed_count
            yield iteration, table, removed_count, changed_count, len(rows)
        if converged:
            return


def reclean_after_updates(export: str) -> Iterator[tuple]:
    merged = get_expected_rows(export, "merge_profile_updates")
    old = _index_by_id(get_expected_rows(export, "clean_users"))
    new = _index_by_id(
        _clean_tables({"users": merged, "auth": read_rows(export, "auth")})["users"]
    )
    for user_id in old.keys() | new.keys():
        before = old.get(user_id, {})
        after = new.get(user_id, {})
        if before != after:
            change_type = (
                "changed" if before and after else "removed" if before else "added"
            )
            yield user_id, change_type, before.get("username"), after.get("username")


def enforce_declared_constraints(export: str) -> Iterator[tuple]:
    limits = {"email": 100, "password": 255, "full_name": 100, "username": 50}
    limits |= {"role": 50, "division_name": 100, "action": 100}
    unique_constraints = {
        "email": "unique",
        "username": "unique",
        "auth_id": "one_to_one",
    }
    valid_ids = {}

    def find_row_violation(row: dict) -> str | None:
        string_fields = {column: row[column] for column in limits if column in row}
        if None in string_fields.values():
            return "not_null"
        if any(len(text) > limits[column] for column, text in string_fields.items()):
            return "max_length"
        foreign_keys = {"auth": row.get("auth_id"), "users": row.get("user_id")}
        if any(
            fk is not None and fk not in valid_ids[parent]
            for parent, fk in foreign_keys.items()
        ):
            return "foreign_key"
        return None

    def has_invalid_optional_field(row: dict) -> bool:
        profile = row.get("profile_json")
        phone = row.get("phone_number") or ""
        return len(phone) > 20 or (
            profile is not None and parse_json(profile) is INVALID
        )

    for table, statement in CLEANING_STATEMENTS.items():
        rows = get_expected_rows(export, statement)
        rows.sort(key=lambda row: (row["created_at"] or datetime.max, row["id"]))
        violations = {row["id"]: find_row_violation(row) for row in rows}
        for column, constraint in unique_constraints.items():
            first_id_by_value = {}
            for row in rows:
                if row.get(column) is not None and not violations[row["id"]]:
                    is_first = (
                        first_id_by_value.setdefault(row[column], row["id"])
                        == row["id"]
                    )
                    violations[row["id"]] = None if is_first else constraint
        valid_ids[table] = {
            row_id for row_id, violation in violations.items() if not violation
        }
        for row in rows:
            if violations[row["id"]] or has_invalid_optional_field(row):
                yield table, row["id"], violations[row["id"]] or "field_cleared"


def load_feeds_and_reclean(export: str) -> Iterator[tuple]:
    raw = {table: read_rows(export, table) for table in CLEANING_STATEMENTS}
    loaded = {table: list(rows) for table, rows in raw.items()}
    loaded["users"] = get_expected_rows(export, "merge_profile_updates")

    signups = read_rows(export, "signups")
    payloads = dict(_parse_signup_requests(export))
    fields = (
        "email full_name username birth_date phone_number created_at updated_at".split()
    )
    with tempfile.TemporaryDirectory() as folder:
        outcomes = dict(
            admit_signups(write_export(Path(folder), {**loaded, "signups": signups}))
        )
        accepted = [row for row in signups if outcomes[row["request_id"]] == "accepted"]
        write_export(Path(folder), {**loaded, "signups": accepted})
        for request_id, user_id, auth_id, *values in append_signups_with_defaults(
            folder
        ):
            row = dict(
                zip(fields, values),
                auth_id=auth_id,
                password=payloads[request_id]["password"],
            )
            loaded["auth"].append({**row, "id": auth_id})
            loaded["users"].append({**row, "id": user_id})
    lines = get_expected_rows(export, "ingest_log_files")
    loaded["user_logs"] += [line for line in lines if line["outcome"] == "inserted"]

    for version, tables in enumerate([raw, loaded], 1):
        for table, rows in _clean_tables(tables).items():
            cells = [cell for row in rows for cell in row.values()]
            totals = cells.count(None), sum(
                len(cell) for cell in cells if isinstance(cell, str)
            )
            yield version, table, len(tables[table]), len(rows), *totals, len(
                raw[table]
            )
