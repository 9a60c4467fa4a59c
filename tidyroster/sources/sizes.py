"""DataFrame size estimates that do not execute the query."""

from __future__ import annotations

import math
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame

_MAX_FOOTER_READS = 16


def _get_plan_leaves(rows: DataFrame) -> list:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


def input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the plan's inputs, based on file listings."""
    return sum(leaf.stats().sizeInBytes() for leaf in _get_plan_leaves(rows))


def estimate_max_input_rows(rows: DataFrame) -> float:
    """Estimate the row count of the plan's largest input.

    Return infinity if it cannot be determined from the plan or from a few Parquet footers.
    """
    spark = rows.sparkSession
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def read_row_count(uri: str) -> int:
        with closing(
            reader_class.open(hadoop_conf, path_class(unquote(uri)))
        ) as reader:
            return reader.getRecordCount()

    def estimate_leaf_rows(leaf) -> float:
        if (max_rows := leaf.maxRows()).isDefined():
            return max_rows.get()
        if leaf.nodeName() != "LogicalRelation" or str(leaf.relation()) != "parquet":
            return math.inf
        files = leaf.relation().inputFiles()
        return (
            sum(map(read_row_count, files))
            if len(files) <= _MAX_FOOTER_READS
            else math.inf
        )

    return max(map(estimate_leaf_rows, _get_plan_leaves(rows)))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
