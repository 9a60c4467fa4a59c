"""SparkSession setup for the CLI commands, and library-specific settings."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer Spark setting that tunes partitioning without affecting results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: keys with more rows than this are split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.tidyroster.hotKeyRows", 20_000)

# Maximum number of rows an iterative operator may hold in memory per task.
TASK_ROWS = Setting("spark.tidyroster.taskRows", 250_000)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, applying ``settings`` on top of the ``spark-submit`` config.

    Results do not depend on this configuration: every job also runs in a caller-provided session,
    in any time zone.
    """
    defaults = {
        "spark.app.name": "tidyroster",
        "spark.ui.enabled": "false",
        # Streaming state holds one row per user, which is too large for the executor heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        # A job has several hundred stages, and loops and streams reuse their generated code.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording the Python call site of every column makes plans much slower to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return SparkSession.builder.config(
        map={**defaults, **(settings or {})}
    ).getOrCreate()
