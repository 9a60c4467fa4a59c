"""Spark data source for reading and writing web archive (WARC) files.

Each record maps to one row. The columns in ``HEADERS`` hold its standard headers, and any other
string column holds the header of that name, with ``_`` in place of ``-``. ``http_head`` holds the
HTTP start line and headers, if present, and ``payload`` holds the rest of the block as stored.
``file`` is the archive path. Missing headers are null.

Predicates on headers are pushed down and evaluated before the content block is read. Blocks are
skipped entirely if the schema has neither ``payload`` nor ``http_head``. Paths must be supported by
``pyarrow.fs`` and accessible from all executors.

Small archives are packed into one partition, and large gzipped archives are split across several.
"""

from __future__ import annotations

import io
import operator
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple
from urllib.parse import quote, urlparse
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs as fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidyroster.llm.arrays import split_batches_by_rows
from tidyroster.llm.warc_records import BLANK_LINE, encode_record, read_records

HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
BLOCK_COLUMNS = ("http_head", "payload")
COLUMNS = (*HEADERS, *BLOCK_COLUMNS, "file")

_TYPES = {"content_length": "bigint", "payload": "binary"}
_SUFFIXES = (".warc", ".warc.gz")
_BATCH_BYTES = 4 << 20
_FILE_BYTES = 128 << 20
_MIN_SPLIT_BYTES = 4 << 20
_GZIP_LEVEL = 3

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


@contextmanager
def _active_session(spark: SparkSession) -> Iterator[None]:
    """Temporarily make ``spark`` the thread's active session, which resolves Python formats."""
    session_class = spark._jvm.SparkSession
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        yield
    finally:
        if previous_session.isDefined():
            session_class.setActiveSession(previous_session.get())
        else:
            session_class.clearActiveSession()


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    with _active_session(spark):
        spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = COLUMNS,
    where: Column | str | None = None,
) -> DataFrame:
    """Read records from one archive, or all ``.warc`` and ``.warc.gz`` files under a directory.

    Only ``where`` is pushed down; filters added later are not. Spark 4.1 reuses the filters last
    pushed into a Python source for all queries on that DataFrame, which would drop rows. For the
    same reason, using the format directly requires the ``push_filters`` option to enable pushdown.
    """
    register(spark)
    records = (
        spark.read.format("warc")
        .schema(_schema(columns))
        .load(
            path,
            partition_bytes=spark._jsparkSession.sessionState()
            .conf()
            .filesMaxPartitionBytes(),
            min_partitions=spark.sparkContext.defaultParallelism,
            push_filters=where is not None,
        )
    )
    # The nondeterministic filter is a barrier that prevents pushdown of later filters.
    return (
        records
        if where is None
        else records.where(where).where(F.spark_partition_id() >= 0)
    )


def write_warc(
    records: DataFrame,
    path: str,
    *,
    file_bytes: int = _FILE_BYTES,
    level: int = _GZIP_LEVEL,
) -> None:
    """Append gzipped archives of about ``file_bytes`` to a directory, committing after all tasks.

    ``record_type``, ``record_id`` and ``date`` are required. A null payload is written as empty.
    """
    register(records.sparkSession)
    with _active_session(records.sparkSession):
        records.write.format("warc").mode("append").save(
            path, file_bytes=file_bytes, level=level
        )


def _schema(columns: Iterable[str]) -> str:
    return ", ".join(f"`{name}` {_TYPES.get(name, 'string')}" for name in columns)


def _column_to_header(column: str) -> str:
    return HEADERS.get(column) or column.replace("_", "-").title()


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if urlparse(path).scheme:
        return fs.FileSystem.from_uri(quote(path, safe="/:@"))
    return fs.LocalFileSystem(), os.path.abspath(path)


class WarcDataSource(datasource.DataSource):
    """Data source for the ``warc`` format; see ``read_warc`` and ``write_warc`` for its options."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _schema(COLUMNS)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to; use the mode 'append'")
        return WarcWriter(self.options)


class FileSplit(NamedTuple):
    """A byte range of an archive, covering the records that start within it."""

    path: str
    start: int
    stop: int

    @property
    def size(self) -> int:
        return self.stop - self.start


@dataclass
class WarcPartition(datasource.InputPartition):
    """The file splits read by one task."""

    stretches: list[FileSplit]


def _split_archive(archive: fs.FileInfo, split_bytes: float) -> list[FileSplit]:
    """Divide a gzipped archive into equal splits.

    Uncompressed archives are not split, as record boundaries can't be told apart from payload data.
    """
    num_splits = (
        max(1, round(archive.size / split_bytes)) if archive.extension == "gz" else 1
    )
    offsets = [archive.size * i // num_splits for i in range(num_splits + 1)]
    return [FileSplit(archive.path, start, stop) for start, stop in pairwise(offsets)]


def _evaluate_predicate(
    predicate: datasource.Filter, row: Mapping[str, object]
) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where ``None`` means unknown."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (datasource.IsNull, datasource.IsNotNull)):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    if isinstance(predicate, datasource.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, datasource.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)


class WarcReader(datasource.DataSourceReader):
    """Plans evenly sized partitions and reads the records that match the pushed-down predicates."""

    def __init__(self, schema: StructType, options: Mapping[str, str]) -> None:
        self._schema = schema
        self._path = options["path"]
        self._partition_bytes = int(options.get("partition_bytes", _FILE_BYTES))
        self._min_partitions = int(options.get("min_partitions", 1))
        self._push_filters = options.get("push_filters", "").lower() == "true"
        self._predicates: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        residual_filters = []
        for predicate in filters:
            leaf = (
                predicate.child if isinstance(predicate, datasource.Not) else predicate
            )
            can_push = self._push_filters and leaf.attribute[0] not in BLOCK_COLUMNS
            (self._predicates if can_push else residual_filters).append(predicate)
        return residual_filters

    def partitions(self) -> list[WarcPartition]:
        filesystem, path = _resolve_filesystem(self._path)
        archives = [filesystem.get_file_info(path)]
        if not archives[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            archives = [
                info
                for info in entries
                if info.is_file and info.path.endswith(_SUFFIXES)
            ]

        target_bytes = min(
            self._partition_bytes,
            sum(info.size for info in archives) / self._min_partitions,
        )
        split_bytes = min(self._partition_bytes, max(target_bytes, _MIN_SPLIT_BYTES))
        splits = [
            split
            for archive in archives
            for split in _split_archive(archive, split_bytes)
        ]
        partitions, current_bytes = [WarcPartition([])], 0
        for split in sorted(splits, key=lambda s: (-s.size, s)):
            if current_bytes and current_bytes + split.size > target_bytes:
                partitions.append(WarcPartition([]))
                current_bytes = 0
            partitions[-1].stretches.append(split)
            current_bytes += split.size
        return partitions

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.stretches)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b"")) + 1024
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, split: FileSplit) -> Iterator[dict[str, object]]:
        path, start, stop = split
        columns = self._schema.names
        header_by_column = {
            name: _column_to_header(name).lower()
            for name in columns
            if name not in BLOCK_COLUMNS
        }
        with io.BufferedReader(
            _resolve_filesystem(self._path)[0].open_input_file(path), 1 << 16
        ) as file:
            try:
                for headers, read_block in read_records(file, start, stop):
                    row = {
                        name: headers.get(header)
                        for name, header in header_by_column.items()
                    }
                    row.update(file=path, content_length=int(headers["content-length"]))
                    if all(
                        _evaluate_predicate(predicate, row)
                        for predicate in self._predicates
                    ):
                        if len(header_by_column) < len(columns):
                            row.update(_split_block(headers, read_block()))
                        yield row
            except Exception as error:
                raise ValueError(
                    f"cannot read {path} near byte {file.tell()}: {error}"
                ) from error


def _split_block(headers: Mapping[str, str], block: bytes) -> dict[str, object]:
    if not headers.get("content-type", "").startswith("application/http"):
        return {"http_head": None, "payload": block}
    head, _, payload = block.partition(BLANK_LINE)
    return {"http_head": head.decode("latin-1"), "payload": payload}


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    """The staging files written by one task, which readers ignore until they are committed."""

    paths: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes separate staging files per task attempt and renames only the committed ones."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self._path = options["path"]
        self._file_bytes = int(options.get("file_bytes", _FILE_BYTES))
        self._level = int(options.get("level", _GZIP_LEVEL))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches_by_rows(iterator, 256)
        )
        records = map(self._encode, rows)
        staging_paths = []
        for first_record in records:
            name = f"{TaskContext.get().partitionId():06d}-{uuid4().hex}"
            staging_paths.append(f"{output_dir}/{name}.warc.gz.draft")
            with filesystem.open_output_stream(
                staging_paths[-1], buffer_size=1 << 20
            ) as file:
                bytes_written = 0
                for record in chain([first_record], records):
                    bytes_written += file.write(record)
                    if bytes_written >= self._file_bytes:
                        break
        return WarcCommitMessage(staging_paths)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        for staging_path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(staging_path, staging_path.removesuffix(".draft"))

    def _encode(self, row: dict[str, object]) -> bytes:
        if None in (row.get("record_type"), row.get("record_id"), row.get("date")):
            raise ValueError("every record needs a record_type, a record_id and a date")
        http_head = row.pop("http_head", None)
        block = row.pop("payload", None) or b""
        if http_head is not None:
            block = http_head.encode("latin-1") + BLANK_LINE + block
        row.pop("file", None)
        headers = {
            _column_to_header(name): str(value)
            for name, value in row.items()
            if value is not None
        }
        return encode_record(headers, block, self._level)
