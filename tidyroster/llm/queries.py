"""Predefined ``(spark, folder)`` queries that apply each operator to a full table.

The folder contains one ``<table>.parquet`` for each of ``documents``, ``labels``, ``benchmark``,
``embeddings`` and ``pages``. Large outputs such as texts and token ids are reported as digests.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyroster.llm import language, page_archive, quality, resharding
from tidyroster.llm.leaks import find_leaks
from tidyroster.llm.neighbours import nearest_neighbours
from tidyroster.llm.packing import pack_documents
from tidyroster.llm.personal_data import find_personal_data
from tidyroster.llm.simhash import near_duplicate_groups
from tidyroster.llm.span_labelers import PII_TYPES, PII_PATTERNS
from tidyroster.llm.substrings import remove_repeated_passages
from tidyroster.llm.text_statistics import text_statistics
from tidyroster.llm.tokens import read_tokenizer
from tidyroster.queries.defaults import NOW, resolve_output_folder
from tidyroster.sources.parquet import table_path
from tidyroster.sources.scratch import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0

# DuckDB reference implementations of two queries, used by the tests to verify their results.
SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(digest, i // 4 * 5 + 1, 5))::BIGINT >> (15 - i % 4 * 5)) % 32
           ] FOR i IN range(32)
       ], '') AS payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
"""


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``folder`` using its stored schema."""
    return spark.read.parquet(table_path(folder, table_name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string maps to ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search for the top 20 neighbours of every 20th vector by inner product, excluding itself."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def balanced_shards(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Reshard ``documents`` into eight shards balanced by byte size and read them back."""
    layout = resharding.get_file_layout(spark, table_path(folder, "documents"))
    capacities = layout.even_capacities(8)
    layout = resharding.reshard(
        spark, layout, capacities, resolve_output_folder(spark, output)
    )
    sharded_df = resharding.read_layout(spark, layout).select(
        "row.doc_id", "row.text", "shard", "slot"
    )
    return sharded_df.select(
        "doc_id",
        resharding.text_size_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels from training."""
    held_out = in_fold(1, 3)
    statistics = materialize(
        text_statistics(read_corpus_table(spark, folder, "documents"))
    )
    labels = read_corpus_table(spark, folder, "labels").filter(~held_out)
    scores = quality.score_quality(
        statistics, quality.train_quality_model(statistics, labels)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and text digests."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, folder, "documents"), min_words=50
    )
    text = F.coalesce("text", F.lit(""))
    irregular_whitespace_pattern = r"\s(?:\s++|(?<! ))"
    digest = F.sha2(
        F.trim(F.regexp_replace(text, irregular_whitespace_pattern, " ")), 256
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def build_training_pieces(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and add a checksum of each chunk's token ids."""
    tokenizer = read_tokenizer(TOKENIZER_FILE, tokenizer_folder)
    return pack_documents(documents, tokenizer, END_OF_DOCUMENT_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    documents = read_corpus_table(spark, folder, "documents")
    return build_training_pieces(documents, tokenizer_folder).drop("token_ids")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as text, plus counts and a digest of ``certain`` spans."""

    def serialize_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            type_rank = F.array_position(F.lit(list(PII_TYPES)), span["kind"])
            label = F.concat_ws(":", span["kind"], span["start"], span["end"])
            return F.struct(type_rank, span["start"], label.alias("label"))

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["label"], ","
        )

    def count_spans(pii_type: str) -> Column:
        return F.size(
            F.filter(certain_spans, lambda span: span["kind"] == pii_type)
        ).cast("bigint")

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            count_spans(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in PII_PATTERNS
            if pattern.certain
        ),
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    held_out = in_fold(2, 4)
    documents = read_corpus_table(spark, folder, "documents")
    model = language.train_language_model(documents.filter(~held_out))
    return language.identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and group (Hamming distance up to 3)."""
    documents = read_corpus_table(spark, folder, "documents")
    groups = near_duplicate_groups(documents, shingle_words=3, max_distance=3)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item and count the matching tiles."""
    documents = read_corpus_table(spark, folder, "documents")
    leaks = find_leaks(documents, read_corpus_table(spark, folder, "benchmark"))
    return leaks.withColumn(
        "n_tiles", F.coalesce(F.array_size("tiles"), F.lit(0))
    ).drop("tiles")


def warc_round_trip(
    spark: SparkSession, folder: str, output: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Write ``pages`` to WARC archives, read them back and return each page's record metadata."""
    archive_folder = resolve_output_folder(spark, output)
    page_archive.archive_pages(
        read_corpus_table(spark, folder, "pages"), archive_folder, now
    )
    return page_archive.read_pages(
        spark,
        archive_folder,
        payload_bytes=F.length("payload").cast("bigint"),
        payload_digest=page_archive.sha1_base32("payload"),
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
