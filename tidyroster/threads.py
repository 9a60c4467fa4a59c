"""Helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, keys: Iterable[Key], action: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Run ``action`` concurrently for each key and return ``{key: action(key)}``.

    Executors left idle during one job's final stage can start on the next job. Actions inherit the
    caller's job group and tags. If one fails, its error is raised after the others finish.
    """
    keys = list(keys)
    if len(keys) < 2:
        return {key: action(key) for key in keys}
    with ThreadPoolExecutor(len(keys)) as pool:
        # Wrap each call separately so every thread gets its own copy of the caller's local properties.
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action), key)
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent actions concurrently. See ``map_concurrently``."""
    map_concurrently(spark, actions, lambda action: action())
