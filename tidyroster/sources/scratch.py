"""Working space in the shared folder that ``spark.checkpoint.dir`` names, or else in the warehouse.

Each application works in a folder named after its id. Lazy results may still read what is there, so
nothing goes unless the application asks for it with ``discard_steps``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tidyroster.sources.files import Folder, join_path

# Intermediate result directories created by this process, keyed by application ID.
_steps: dict[str, list[str]] = defaultdict(list)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return join_path(warehouse_dir, "tidyroster-scratch")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path that is accessible to all executors."""
    app_dir = f"tidyroster-{spark.sparkContext.applicationId}"
    return join_path(_scratch_root(spark), app_dir, f"{prefix}-{uuid4().hex}")


def intermediate_folder(spark: SparkSession) -> str:
    """Return a scratch path for an intermediate result, tracked for ``discard_steps`` cleanup."""
    path = scratch_folder(spark, "step")
    _steps[spark.sparkContext.applicationId].append(path)
    return path


@contextmanager
def discard_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete intermediate results created in the block, since some contain passwords.

    Outputs and backups are kept. The block must enclose all concurrent work in the application,
    and lazy results must be consumed before it exits.
    """
    intermediate_dirs = _steps[spark.sparkContext.applicationId]
    initial_count = len(intermediate_dirs)
    try:
        yield
    finally:
        while len(intermediate_dirs) > initial_count:
            Folder(spark, intermediate_dirs.pop()).remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space as Parquet and return a DataFrame that reads it back.

    Like a checkpoint, this truncates the lineage and survives executor loss. Unlike a checkpoint,
    the data is columnar and gives Spark an accurate size for planning downstream joins.
    """
    spark = df.sparkSession
    path = intermediate_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
