"""Round-trip tests for the WARC data source. All pages and archives are synthetic."""

from __future__ import annotations

import gzip
import io
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.datasource import EqualTo
from pyspark.sql.types import StructType

from tests.llm.corpora import run_corpus_sql, generate_text
from tests.support import to_multiset, create_df, create_session
from tidyroster.llm.page_archive import archive_pages, read_pages
from tidyroster.llm.queries import WARC_ROUND_TRIP_SQL, warc_round_trip
from tidyroster.llm.warc import WarcReader, read_warc, register, write_warc
from tidyroster.llm.warc_records import encode_record, read_records

FETCHED_AT = datetime(2024, 5, 6)
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length: 4\r\nNote: two\r\n lines\r\n\r\n"
    + b"info\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 12\r\n\r\n\r\n\r\nWARC/1.0\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


def create_pages_df(spark, rows):
    pages_df = create_df(spark, "page_id bigint, url string, html string", rows)
    return pages_df.selectExpr(
        "*", "1 AS payload", "2 AS key", "3 AS original"
    ).repartition(2)


@pytest.mark.parametrize(
    "archive",
    [
        b"".join(THIRD_PARTY_RECORDS),
        gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
    ],
    ids=["plain", "one member", "a member per record"],
)
def test_reads_third_party_archives(archive):
    blocks = [read_block() for _, read_block in read_records(io.BytesIO(archive))]
    assert blocks == [b"info", b"\r\n\r\nWARC/1.0", b""]
    notes = [headers.get("note") for headers, _ in read_records(io.BytesIO(archive))]
    assert notes == ["two lines", None, None]


def read_blocks_by_split(archive, split_bytes):
    file = io.BytesIO(archive)
    offsets = range(0, len(archive), split_bytes)
    return [
        [
            read_block()
            for _, read_block in read_records(file, offset, offset + split_bytes)
        ]
        for offset in offsets
    ]


def as_foreign(member):
    return gzip.compress(gzip.decompress(member), compresslevel=0)


@pytest.mark.parametrize("stretch_bytes", [1, 7, 100, 10_000])
def test_reads_each_record_once_regardless_of_split_boundaries(stretch_bytes):
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        *(generate_text(n, n).encode() for n in range(12)),
    ]
    members = [
        encode_record({}, block, level % 4) for level, block in enumerate(blocks, 3)
    ]
    uncompressed = b"".join(map(gzip.decompress, members))
    archives = [
        b"".join(members),
        b"".join(map(as_foreign, members)),
        b"".join(
            gzip.compress(uncompressed[offset : offset + 50])
            for offset in range(0, len(uncompressed) + 50, 50)
        ),
        gzip.compress(uncompressed),
        uncompressed,
    ]
    for archive in archives:
        assert sum(read_blocks_by_split(archive, stretch_bytes), []) == blocks


@pytest.mark.parametrize("stored_as", [bytes, as_foreign, gzip.decompress])
def test_nested_archive_records_are_not_read_as_top_level_records(stored_as):
    nested_records = [
        encode_record({}, random.Random(n).randbytes(3_000), 3) for n in range(60)
    ]
    blocks = [
        b"first",
        b"".join(nested_records),
        b"middle",
        nested_records[0],
        b"".join(nested_records[:9]),
    ]
    archive = b"".join(stored_as(encode_record({}, block, 0)) for block in blocks)
    assert archive.count(nested_records[0]) == 3
    assert sum(read_blocks_by_split(archive, 5_000), []) == blocks


def test_split_reads_detect_corruption():
    # Deliberately corrupt one record's checksum.
    members = [as_foreign(encode_record({}, bytes(5_000), 3)) for _ in range(60)]
    members[30] = members[30][:-8] + bytes(8)
    with pytest.raises(gzip.BadGzipFile):
        read_blocks_by_split(b"".join(members), 4_000)


def test_large_archive_is_split_across_tasks(spark, tmp_path):
    blocks = [random.Random(n).randbytes(1_000) for n in range(400)]
    members = (as_foreign(encode_record({}, block, 3)) for block in blocks)
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    session = create_session(spark, {"spark.sql.files.maxPartitionBytes": "50000"})
    records_df = read_warc(session, str(tmp_path), ["payload"])
    rows = records_df.selectExpr("payload", "spark_partition_id() AS task").collect()
    assert sorted(row.payload for row in rows) == sorted(blocks)
    assert max(Counter(row.task for row in rows).values()) < len(blocks) / 6


@pytest.mark.parametrize("known_to_active", [False, True])
def test_reads_and_writes_with_non_active_session(spark, tmp_path, known_to_active):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    session = spark.newSession()
    active_session = spark.newSession()
    jvm_session_cls = spark._jvm.SparkSession
    jvm_session_cls.setActiveSession(active_session._jsparkSession)
    try:
        if known_to_active:
            register(active_session)
        records_df = read_warc(
            session, f"{tmp_path}/a.warc", ["record_type", "payload"]
        )
        output_df = records_df.selectExpr(
            "*", "'<urn:1>' AS record_id", "'2024-05-06T00:00:00Z' AS date"
        )
        write_warc(output_df, f"{tmp_path}/copy")
        copied_rows = read_warc(session, f"{tmp_path}/copy", ["payload"]).collect()
        assert sorted(row.payload for row in copied_rows) == [
            b"",
            b"\r\n\r\nWARC/1.0",
            b"info",
        ]
        assert (
            jvm_session_cls.getActiveSession()
            .get()
            .equals(active_session._jsparkSession)
        )
    finally:
        jvm_session_cls.setActiveSession(spark._jsparkSession)


def test_encode_record_writes_standard_gzip_and_prevents_header_injection():
    member = encode_record({"WARC-Target-URI": "a\r\nWARC-Type: b"}, b"xyz", 3)
    expected_header = (
        b"WARC/1.1\r\nWARC-Target-URI: a%0D%0AWARC-Type: b\r\nContent-Length: 3"
    )
    assert gzip.decompress(member) == expected_header + b"\r\n\r\nxyz\r\n\r\n"


@pytest.mark.parametrize(
    "damaged",
    [
        THIRD_PARTY_RECORDS[1][:-9],
        encode_record({}, b"x" * 50, 3)[:-5],
        b"<html>\r\n\r\n",
    ],
)
def test_raises_on_corrupt_archive(damaged):
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(damaged)))


def test_predicate_pushdown_skips_payloads_of_non_matching_records(spark, tmp_path):
    # The video's checksum is deliberately corrupted, so fully decompressing it fails.
    video = encode_record(
        {"WARC-Type": "resource"}, random.Random(0).randbytes(50_000), 3
    )
    en, fr = (
        encode_record({"WARC-Type": "metadata", "Lang": lang}, b"n", 3)
        for lang in ("en", "fr")
    )
    no_lang = encode_record({"WARC-Type": "metadata"}, b"bare", 3)
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join([en, video[:-8] + bytes(8), fr, no_lang])
    )

    def read_languages(
        where, columns=("record_type", "lang", "content_length", "payload")
    ):
        records_df = read_warc(spark, str(tmp_path), columns, where)
        return sorted(row.lang or "" for row in records_df.collect())

    assert read_languages("record_type = 'metadata' AND NOT lang <=> 'en'") == [
        "",
        "fr",
    ]
    assert read_languages(
        "lang NOT IN ('fr', 'de') AND content_length < 9 AND payload = X'6E'"
    ) == ["en"]
    assert read_languages(None, ["lang"]) == ["", "", "en", "fr"]
    with pytest.raises(Exception, match="cannot read .*a.warc.gz"):
        read_languages(None)


@pytest.mark.parametrize(
    ("where", "count"), [(None, 3), ("record_type != 'metadata'", 2)]
)
def test_filters_do_not_leak_between_queries(spark, tmp_path, where, count):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    records_df = read_warc(spark, str(tmp_path), where=where)
    assert records_df.filter("record_type = 'resource'").count() == 1
    assert records_df.count() == count


def test_files_roll_over_and_are_assigned_to_partitions(spark, tmp_path):
    date = "2024-05-06T00:00:00Z"
    rows = [
        ("resource", f"<urn:{n}>", date, generate_text(n, 50).encode())
        for n in range(40)
    ]
    schema_ddl = "record_type string, record_id string, date string, payload binary"
    records_df = create_df(spark, schema_ddl, rows)
    write_warc(records_df.coalesce(1), str(tmp_path), file_bytes=1000)
    (tmp_path / "failed-attempt.warc.gz.draft").write_bytes(b"half")
    assert to_multiset(
        read_warc(spark, str(tmp_path), records_df.columns)
    ) == to_multiset(rows)

    options = {"path": str(tmp_path), "partition_bytes": "4000", "push_filters": "true"}
    reader = WarcReader(StructType(), options)
    partition_paths = [
        [split.path for split in partition.stretches]
        for partition in reader.partitions()
    ]
    assert sorted(sum(partition_paths, [])) == sorted(
        map(str, tmp_path.glob("*.warc.gz"))
    )
    assert 1 < len(partition_paths) < len(sum(partition_paths, []))
    payload_filter = EqualTo(("payload",), b"")
    assert reader.pushFilters(
        [EqualTo(("record_type",), "resource"), payload_filter]
    ) == [payload_filter]


def test_round_trips_edge_case_pages_and_deduplicates_payloads(either_spark, tmp_path):
    edge_case_html = "é\r\n\r\nWARC/1.1\r\n\x00"
    long_html = generate_text("long", 200_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "ü", edge_case_html),
        (None, "n", edge_case_html),
        (4, "l", long_html),
    ]
    rows += [(page_id, "c", "copy") for page_id in [*range(10, 40), 10, 39]]
    archive_pages(
        create_pages_df(either_spark, rows), f"file:{tmp_path}/an archive", FETCHED_AT
    )

    original_ids = {"": 2, edge_case_html: 3, long_html: 4, "copy": 39}
    expected = [
        (
            (page_id, url, "response", None, html or "")
            if page_id == original_id
            else (page_id, url, "revisit", original_id, html or "")
        )
        for page_id, url, html in rows
        for original_id in [original_ids[html or ""]]
    ]
    assert to_multiset(
        read_pages(either_spark, f"{tmp_path}/an archive")
    ) == to_multiset(expected)


@pytest.mark.parametrize("rows", [[], [(1, "a", "tiny"), (2, "b", "tiny")]])
def test_writes_no_revisit_records_for_empty_input_or_small_payloads(
    spark, tmp_path, rows
):
    archive_pages(
        create_pages_df(spark, rows), str(tmp_path), FETCHED_AT, min_revisit_bytes=5
    )
    assert read_warc(spark, str(tmp_path), ["record_type"]).collect() == [
        ("response",)
    ] * len(rows)


def test_query_matches_reference_sql(spark, sample_export):
    result_df = warc_round_trip(spark, sample_export)
    columns, rows = run_corpus_sql(sample_export, "pages", WARC_ROUND_TRIP_SQL)
    assert (result_df.columns, to_multiset(result_df)) == (columns, to_multiset(rows))
