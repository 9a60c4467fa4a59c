"""Data quality, cleaning and analytics for user-account tables, as Spark jobs."""

from tidyroster.model import AccountTables
from tidyroster.session import build_session
from tidyroster.sources.parquet import load_tables
from tidyroster.sources.store import TableStore

__all__ = ["AccountTables", "TableStore", "build_session", "load_tables"]
