"""The ``warc`` data source, for reading and writing web archives.

The reader evaluates pushed-down predicates on WARC headers first, then on HTTP headers. It decodes
a payload only if the record matches and the schema includes it. Otherwise it seeks past the
payload, or decompresses and discards it if the gzip member does not declare its length.
"""

import io
import json
import operator
import os
import posixpath
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import responses
from itertools import chain, pairwise
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.llm.warc_format import (
    DamagedArchiveError,
    Record,
    encode_record,
    encode_gzip_member,
    read_records,
)

_BATCH_BYTES = 2**22
_SPLIT_BYTES = 2**22
_CONCURRENT_MOVES = 32

# Columns containing raw header values. Any extra column maps to the header with the same name.
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
_DERIVED_COLUMNS: dict[str, tuple[str, Callable[[Record], Any]]] = {
    "date": (
        "timestamp",
        lambda record: _parse_timestamp(record.headers.get("warc-date", "")),
    ),
    "content_length": ("long", lambda record: record.content_length),
    "headers": ("map<string, string>", lambda record: list(record.headers.items())),
    "file": ("string", lambda record: record.file_name),
    "http_status": ("int", lambda record: record.http[0]),
    "http_content_type": ("string", lambda record: record.http[1].get("content-type")),
    "payload": ("binary", lambda record: record.payload),
}
COLUMNS = (*_HEADERS, *_DERIVED_COLUMNS)

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, in_list: value in in_list
    or (None if None in in_list else False),
}


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format with the session and enable predicate pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves Python data sources in the thread's active session, not the calling session.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = COLUMNS,
    where: Column | str = "true",
    **options: object,
) -> DataFrame:
    """Read a WARC file, or all ``.warc`` and ``.warc.gz`` files under a directory.

    Predicates in ``where`` are pushed down to the reader. Spark does not prune columns for Python
    data sources, so request only those you need. A column not in :data:`COLUMNS`, such as
    ``warc_ip_address``, reads the matching header. ``partition_bytes`` is the target size per task.

    Missing headers are null, and a directory without archives yields no rows. A corrupt file fails
    the job unless ``skip_damaged`` is true, in which case the rest of the split is skipped.
    """
    register(spark)
    records_df = spark.read.load(
        path, "warc", _schema(columns), push_filters=True, **options
    )
    # Spark 4.1 shares one reader across all queries on a loaded DataFrame, so pushed filters would
    # leak between them. The non-deterministic condition blocks pushdown of any later predicate.
    return records_df.where(where).where(F.spark_partition_id() >= 0)


class WarcDataSource(ds.DataSource):
    """Data source for web archives on any Arrow filesystem accessible from all cluster nodes.

    Enable ``push_filters`` only if every query on the loaded DataFrame pushes down the same
    filters. :func:`read_warc` guarantees this.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _schema(COLUMNS)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives can only be appended to")
        return WarcWriter(self.options)


@dataclass
class FileRanges(ds.InputPartition):
    """The ``(path, start, end)`` byte ranges read by one task."""

    ranges: list[tuple[str, int, int]]


class WarcReader(ds.DataSourceReader):
    """Reader that splits files at the offsets saved by the writer and combines small files."""

    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self.schema = to_arrow_schema(schema)
        self.path = options["path"]
        self.partition_bytes = int(options.get("partition_bytes", 2**25))
        self.skip_damaged = options.get("skip_damaged", "false").lower() == "true"
        self.push_filters = options.get("push_filters", "false").lower() == "true"
        self.filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        if not self.push_filters:
            return filters
        header_filters = [f for f in filters if _get_predicate_column(f) != "payload"]
        self.filters = sorted(
            header_filters, key=lambda f: _get_predicate_column(f).startswith("http_")
        )
        return [f for f in filters if _get_predicate_column(f) == "payload"]

    def partitions(self) -> list[FileRanges]:
        filesystem, root = _open_filesystem(self.path)
        partitions, n_bytes = [FileRanges([])], 0
        for file in _list_archives(filesystem, root):
            offsets = (
                _read_split_offsets(filesystem, file.path)
                if file.size > self.partition_bytes
                else []
            )
            for start, end in pairwise([0, *offsets, file.size]):
                if n_bytes and n_bytes + end - start > self.partition_bytes:
                    partitions.append(FileRanges([]))
                    n_bytes = 0
                partitions[-1].ranges.append((file.path, start, end))
                n_bytes += end - start
        return partitions

    def read(self, partition: FileRanges) -> Iterator[pa.RecordBatch]:
        has_payload = "payload" in self.schema.names
        rows, n_bytes = [], 0
        for row, record in self._rows(partition):
            rows.append(row)
            n_bytes += 512 + (len(record.payload) if has_payload else 0)
            if n_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), self.schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), self.schema)

    def _rows(self, partition: FileRanges) -> Iterator[tuple[list, Record]]:
        predicates = [
            (f, _make_column_getter(_get_predicate_column(f))) for f in self.filters
        ]
        getters = [_make_column_getter(name) for name in self.schema.names]
        filesystem, _ = _open_filesystem(self.path)
        for path, start, end in partition.ranges:
            with io.BufferedReader(filesystem.open_input_file(path), 2**18) as file:
                try:
                    for record in read_records(file, path, start, end):
                        if all(
                            _evaluate_predicate(predicate, getter(record))
                            for predicate, getter in predicates
                        ):
                            yield [getter(record) for getter in getters], record
                except DamagedArchiveError as error:
                    if not self.skip_damaged:
                        raise DamagedArchiveError(f"{path}: {error}") from error


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    path: str | None


class WarcWriter(ds.DataSourceArrowWriter):
    """Writer that stages one hidden file per task and publishes them when the job commits.

    Accepts the reader's schema. Missing IDs and dates are generated, and rows with an
    ``http_status`` are wrapped as HTTP responses. Set ``gzip_level`` to 0 to disable compression.
    """

    def __init__(self, options: Mapping[str, str]):
        self.path = options["path"]
        self.gzip_level = int(options.get("gzip_level", 4))
        self.split_bytes = int(options.get("split_bytes", _SPLIT_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        chunks = (
            batch[i : i + 256] for batch in iterator for i in range(0, len(batch), 256)
        )
        records = (_encode_row(row) for chunk in chunks for row in chunk.to_pylist())
        if (first_record := next(records, None)) is None:
            return _WarcCommitMessage(None)
        filesystem, root = _open_filesystem(self.path)
        filesystem.create_dir(root)
        path = f"{root}/{uuid4().hex}.warc{'.gz' if self.gzip_level else ''}"
        offsets, bytes_written = [0], 0
        with filesystem.open_output_stream(
            _sidecar_path(path, "draft"), None, 2**20
        ) as file:
            for record in chain([first_record], records):
                if bytes_written - offsets[-1] >= self.split_bytes:
                    offsets.append(bytes_written)
                data = (
                    encode_gzip_member(record, self.gzip_level)
                    if self.gzip_level
                    else record
                )
                bytes_written += file.write(data)
        if offsets[1:]:
            with filesystem.open_output_stream(_sidecar_path(path, "offsets")) as file:
                file.write(json.dumps(offsets[1:]).encode())
        return _WarcCommitMessage(path)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, root = _open_filesystem(self.path)
        filesystem.create_dir(root)
        paths = [message.path for message in messages if message.path]
        with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
            list(
                pool.map(
                    lambda path: filesystem.move(_sidecar_path(path, "draft"), path),
                    paths,
                )
            )


def _schema(columns: Sequence[str]) -> str:
    return ", ".join(
        f"`{name}` {_DERIVED_COLUMNS.get(name, ['string'])[0]}" for name in columns
    )


def _column_to_header(column: str) -> str:
    return _HEADERS.get(column) or column.replace("_", "-").title()


def _make_column_getter(column: str) -> Callable[[Record], Any]:
    header = _column_to_header(column).lower()
    return (
        _DERIVED_COLUMNS[column][1]
        if column in _DERIVED_COLUMNS
        else lambda record: record.headers.get(header)
    )


def _parse_timestamp(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_predicate_column(predicate: ds.Filter) -> str:
    return (
        _get_predicate_column(predicate.child)
        if isinstance(predicate, ds.Not)
        else predicate.attribute[0]
    )


def _evaluate_predicate(predicate: ds.Filter, value: Any) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    match predicate:
        case ds.Not(child):
            result = _evaluate_predicate(child, value)
            return None if result is None else not result
        case ds.IsNull():
            return value is None
        case ds.IsNotNull():
            return value is not None
        case ds.EqualNullSafe():
            return value == predicate.value
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


def _encode_row(row: dict[str, Any]) -> bytes:
    fields = {name: value for name, value in row.items() if value is not None}
    date = (fields.get("date") or datetime.now(UTC)).astimezone(UTC)
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": fields.get("record_id") or f"<{uuid4().urn}>",
        "WARC-Date": date.isoformat().replace("+00:00", "Z"),
    }
    headers |= {
        _column_to_header(name): str(fields[name])
        for name in fields
        if name not in _DERIVED_COLUMNS
    }
    block = fields.get("payload", b"")
    if status := fields.get("http_status"):
        lines = [f"HTTP/1.1 {status} {responses.get(status, '')}"]
        if "http_content_type" in fields:
            lines.append(
                f"Content-Type: {' '.join(fields['http_content_type'].split())}"
            )
        if headers["WARC-Type"] != "revisit":
            lines.append(f"Content-Length: {len(block)}")
        block = "\r\n".join([*lines, "", ""]).encode() + block
        headers["Content-Type"] = "application/http; msgtype=response"
    return encode_record(headers, block)


def _open_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    filesystem, root = fs.FileSystem.from_uri(
        path if ":/" in path else os.path.abspath(path)
    )
    return filesystem, root.rstrip("/")


def _list_archives(filesystem: fs.FileSystem, root: str) -> list[fs.FileInfo]:
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    archives = [
        info
        for info in entries
        if info.is_file and info.path.endswith((".warc", ".warc.gz"))
    ]
    return sorted(archives, key=lambda info: info.path)


def _sidecar_path(path: str, suffix: str) -> str:
    directory, name = posixpath.split(path)
    return f"{directory}/_{name}.{suffix}"


def _read_split_offsets(filesystem: fs.FileSystem, path: str) -> list[int]:
    """Read split offsets from the archive's sidecar file, if it exists.

    Scanning for record boundaries is unsafe because a payload can itself be an archive.
    """
    if not filesystem.get_file_info(_sidecar_path(path, "offsets")).is_file:
        return []
    with filesystem.open_input_stream(_sidecar_path(path, "offsets")) as file:
        return json.loads(file.read())
