"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the full output of the previous stage, and is written as Parquet before the next
one reads it. Run it with ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.

Every stage reads texts without truncation, returns empty output for empty input, and passes null
ids through. All but the last preserve the input columns, regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyroster import build_session
from tidyroster.llm import language, leaks, personal_data, simhash
from tidyroster.llm.queries import read_corpus_table, build_training_pieces
from tidyroster.queries.defaults import resolve_output_folder
from tidyroster.sources.files import join_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the documents' labels and drop low-confidence texts.

    Ties, null texts and texts without letters are dropped. Rows with a null ``lang`` are classified
    but excluded from training, so an unlabelled corpus produces no rows. Duplicate rows are either
    all kept or all dropped.
    """
    return language.drop_unidentified(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of similar SimHash fingerprints.

    Exact duplicates are reduced to one row. Null and empty texts form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing at least half of a benchmark item. Null and empty texts are kept."""
    return leaks.drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` if present.

    No rows are dropped, and null texts remain null.
    """
    redacted_df = personal_data.redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into sequences of 1,024 tokens.

    Every row is packed. A null or empty text produces only the end-of-document token.
    """
    return build_training_pieces(docs)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("pii_redaction", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes to a subfolder of ``output``, which defaults to a new folder in the shared
    working directory.
    """
    output = resolve_output_folder(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(join_path(output, name))
        docs = spark.read.parquet(join_path(output, name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output)
