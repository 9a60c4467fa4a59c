"""Archive crawled pages as WARC records, deduplicating identical payloads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyroster.llm.warc import read_warc, write_warc
from tidyroster.operators.skew import salted_join
from tidyroster.sources.scratch import materialize

_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# The base-32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column | str) -> Column:
    """Return the SHA-1 of a binary value as 32 Base32 characters, as used in WARC digests."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    return F.translate(F.array_join(digits, ""), _SPARK_DIGITS, _BASE32_DIGITS)


def archive_pages(
    pages: DataFrame, path: str, fetched_at: datetime, *, min_revisit_bytes: int = 0
) -> None:
    """Write a WARC record for each row of ``pages (page_id, url, html)``; ``fetched_at`` is in UTC.

    The payload is ``html`` encoded as UTF-8, or empty if it is null. Among identical payloads of at
    least ``min_revisit_bytes``, the page with the largest id is a ``response`` and the others are
    ``revisit`` records that refer to it. Null ids sort lowest, and rows tied for the largest id are
    all responses. The header for a null id or url is omitted, other columns are ignored, and empty
    input produces an empty directory.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    key = F.struct("page_id", F.unhex(F.sha2(payload, 256)).alias("content"))
    keyed_pages = pages.select(key.alias("key"), "url", payload.alias("payload"))

    # Detect duplicates from digests alone, and keep only the revisit pages for the join.
    keys = materialize(
        keyed_pages.filter(F.length("payload") >= min_revisit_bytes).select("key.*")
    )
    originals = keys.groupBy("content").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")
    )
    revisits = materialize(
        salted_join(
            keys, originals.filter("n > 1"), ["content"], "inner", row_key=["page_id"]
        )
        .filter("page_id IS DISTINCT FROM original")
        .select(F.struct("page_id", "content").alias("key"), "original")
        .distinct()
    )

    def build_record_id(id_column: str) -> Column:
        digest = F.md5(F.concat_ws(":", F.col(id_column), F.hex("key.content")))
        uuid = F.regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
        )
        return F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))

    is_revisit = F.isnotnull("original")
    records = keyed_pages.join(revisits, "key", "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        build_record_id("key.page_id").alias("record_id"),
        F.lit(f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), sha1_base32("payload")).alias("payload_digest"),
        F.when(is_revisit, build_record_id("original")).alias("refers_to"),
        F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        "key.page_id",
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit(_HTTP_HEADER_PREFIX), F.length("payload")).alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, path)


def read_pages(spark: SparkSession, path: str, **payload_exprs: Column) -> DataFrame:
    """Read ``archive_pages`` output as ``(page_id, url, record_type, refers_to, html)`` rows.

    A revisit resolves to the html of its response, with that page's id as ``refers_to``.
    ``payload_exprs`` are optional named expressions over the binary ``payload`` column. If given,
    they replace ``html`` and no payloads are shuffled.
    """
    payload_exprs = payload_exprs or {"html": F.col("payload").cast("string")}
    page_columns = [
        F.col("page_id").cast("bigint"),
        F.col("target_uri").alias("url"),
        "record_type",
    ]

    def read_records(record_type: str, *extra_columns: str) -> DataFrame:
        columns = ["record_type", "page_id", "target_uri", *extra_columns]
        return read_warc(spark, path, columns, F.col("record_type") == record_type)

    responses = materialize(
        read_records("response", "record_id", "payload").select(
            *page_columns,
            "record_id",
            *(expr.alias(name) for name, expr in payload_exprs.items()),
        )
    )
    revisits = materialize(
        read_records("revisit", "refers_to").select(
            *page_columns, F.col("refers_to").alias("record_id")
        )
    )
    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), *payload_exprs
    )
    resolved = salted_join(
        revisits, originals.distinct(), ["record_id"], "left", row_key=["page_id"]
    )
    records = resolved.unionByName(responses, allowMissingColumns=True)
    return records.select("page_id", "url", "record_type", "refers_to", *payload_exprs)
