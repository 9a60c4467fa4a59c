"""Schemas and declared constraints for the user account tables.

Constraints are audited, never enforced on read. Raw exports violate all of them except the primary
keys, so every field is nullable.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_PROFILE_FIELDS = {
    "auth_id": _ID,
    "full_name": _TEXT,
    "username": _TEXT,
    "birth_date": _DATE,
    "bio": _TEXT,
    "long_bio": _TEXT,
    "profile_json": _TEXT,
    "address": _TEXT,
    "phone_number": _TEXT,
    "created_at": _TIME,
    "updated_at": _TIME,
}

SCHEMAS = {
    # The five account tables.
    "auth": _schema(
        id=_ID, email=_TEXT, password=_TEXT, created_at=_TIME, updated_at=_TIME
    ),
    "users": _schema(id=_ID, **_PROFILE_FIELDS),
    "user_roles": _schema(id=_ID, user_id=_ID, role=_TEXT, created_at=_TIME),
    "user_divisions": _schema(
        id=_ID, user_id=_ID, division_name=_TEXT, created_at=_TIME
    ),
    "user_logs": _schema(id=_ID, user_id=_ID, action=_TEXT, created_at=_TIME),
    # Feeds pending ingestion.
    "profile_updates": _schema(
        change_id=_ID, change_type=_TEXT, user_id=_ID, **_PROFILE_FIELDS
    ),
    "signups": _schema(request_id=_ID, received_at=_TIME, payload=_TEXT),
    "log_lines": _schema(line_id=_ID, file_name=_TEXT, line_text=_TEXT),
    # Manual review decisions on whether two accounts belong to the same person.
    "match_reviews": _schema(
        review_id=_ID,
        user_id_a=_ID,
        user_id_b=_ID,
        same_person=BooleanType(),
        reviewed_at=_TIME,
    ),
}

PARENT_TABLES = ("auth", "users")
CHILD_TABLES = ("user_roles", "user_divisions", "user_logs")
TABLE_NAMES = PARENT_TABLES + CHILD_TABLES

# Each child table's only text column, and the column name for its per-user row count.
LABEL_COLUMNS = {
    "user_roles": "role",
    "user_divisions": "division_name",
    "user_logs": "action",
}
COUNT_COLUMNS = {
    "user_logs": "log_count",
    "user_roles": "role_count",
    "user_divisions": "division_count",
}

# Divisions supported by the application. Others occur in the data, and cleaning keeps them.
SUPPORTED_DIVISIONS = ("HR", "Tech", "Finance", "Ops")


class ForeignKey(NamedTuple):
    """A column that references the ``id`` of the ``parent`` table."""

    column: str
    parent: str


# Declared constraints, by table. The primary key of every table is ``id``.
UNIQUE_COLUMNS = {"auth": "email", "users": "username"}
ONE_TO_ONE_COLUMNS = {"users": "auth_id"}
JSON_COLUMNS = {"users": "profile_json"}
REQUIRED_COLUMNS = {
    "auth": ("email", "password"),
    "users": ("full_name", "username"),
    "user_roles": ("role",),
    "user_divisions": ("division_name",),
    "user_logs": ("action",),
}
MAX_LENGTHS = {
    "auth": {"email": 100, "password": 255},
    "users": {"full_name": 100, "username": 50, "phone_number": 20},
    "user_roles": {"role": 50},
    "user_divisions": {"division_name": 100},
    "user_logs": {"action": 100},
}
FOREIGN_KEYS = {
    "users": ForeignKey("auth_id", "auth"),
    **{child: ForeignKey("user_id", "users") for child in CHILD_TABLES},
}


@dataclass(frozen=True)
class AccountTables:
    """Container for the five account tables."""

    auth: DataFrame
    users: DataFrame
    user_roles: DataFrame
    user_divisions: DataFrame
    user_logs: DataFrame

    @classmethod
    def from_reader(cls, read_table: Callable[[str], DataFrame]) -> AccountTables:
        """Build an instance by calling ``read_table(name)`` for each table."""
        return cls(*(read_table(name) for name in TABLE_NAMES))

    @property
    def spark(self) -> SparkSession:
        return self.users.sparkSession

    def __getitem__(self, name: str) -> DataFrame:
        return self.by_name()[name]

    def by_name(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name, with parent tables first."""
        return {name: getattr(self, name) for name in TABLE_NAMES}
