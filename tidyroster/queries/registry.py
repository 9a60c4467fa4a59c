"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tidyroster.queries import (
    audits,
    cleaned_tables,
    cleaning_steps,
    column_statistics,
    commands,
    defects,
    duplicates,
    feeds,
    lookups,
    predictions,
    storage,
    streams,
    workforce,
)

_MODULES = (
    commands,
    defects,
    audits,
    cleaned_tables,
    cleaning_steps,
    duplicates,
    lookups,
    workforce,
    feeds,
    streams,
    storage,
    column_statistics,
    predictions,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
