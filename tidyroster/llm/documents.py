"""Helpers for joining narrow tables of findings back to their source documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key() -> Column:
    """Build the join key ``key``: a struct of the document id and a checksum of its text.

    The checksum ensures that a row joins to its own findings even if its id is null or reused for
    a different text. Duplicate rows share a key.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("checksum")).alias("key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_findings(documents: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left-join ``findings`` (one row per ``key``) as a struct; return the result and column name."""
    name = unique_column_name(documents, "findings")
    nested_findings = findings.select(F.struct("*").alias(name))
    return (
        documents.join(nested_findings, document_key() == F.col(f"{name}.key"), "left"),
        name,
    )
