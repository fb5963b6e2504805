"""The ``warc`` data source, which exposes web archives as a table with one row per record.

    read_warc(spark, directory).where("record_type = 'response'")
    write_warc(records, directory)

The reader packs whole files into partitions of about ``partitionBytes``. It parses each record's
headers first and evaluates the pushed-down filters on header columns. The content block is read
and decoded only for matching records, and only if the schema requires it. Columns outside
:data:`RECORD_SCHEMA` map to the header of the same name, with underscores replaced by hyphens.

Paths are opened by PyArrow, so ``file:``, ``hdfs:``, ``s3:`` and ``gs:`` URIs are supported.
"""

import io
import operator
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from hotleg.llm.warc_format import (
    Record,
    build_http_response,
    compress_record,
    parse_http,
    scan_records,
)
from hotleg.sources.storage import AtomicDirectory

RECORD_SCHEMA = """
    record_type string, record_id string, date string, target_uri string, content_type string,
    content_length bigint, payload_digest string, refers_to string, headers map<string, string>,
    file string, http_status int, http_headers map<string, string>, payload binary"""

# Standard WARC headers that are exposed under a shorter column name.
_HEADER_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "refers_to_target_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "profile": "WARC-Profile",
}
_BLOCK_COLUMNS = {"http_status", "http_headers", "payload"}
_NON_HEADER_COLUMNS = {"headers", "file", *_BLOCK_COLUMNS}
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringContains: operator.contains,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}
_NULL_SAFE_FILTERS = (ds.IsNull, ds.IsNotNull, ds.EqualNullSafe)
_WARCINFO_RECORD = {
    "record_type": "warcinfo",
    "content_type": "application/warc-fields",
    "payload": b"software: hotleg\r\nformat: WARC File Format 1.1\r\n",
}
_BATCH_BYTES = 4 * 2**20
_ROW_BYTES = 1024

Row = dict[str, object]


def read_warc(
    spark: SparkSession, path: str, schema: str = RECORD_SCHEMA, **options: object
) -> DataFrame:
    """Read records that have the mandatory type header. The schema must include ``record_type``.

    Spark 4.1 caches the filters last pushed down to a Python data source until new ones replace
    them. The not-null filter on ``record_type`` ensures that every query replaces them. A query
    that scans the archives twice with different filters should call this function twice.
    """
    _register(spark)
    reader = spark.read.format("warc").schema(schema).options(**options)
    return reader.load(AtomicDirectory(spark, path).address()).where(
        "record_type IS NOT NULL"
    )


def write_warc(records: DataFrame, directory: str, **options: object) -> None:
    """Append the records to the directory as WARC files."""
    _register(records.sparkSession)
    writer = records.write.format("warc").mode("append").options(**options)
    writer.save(AtomicDirectory(records.sparkSession, directory).address())


def warc_date(timestamp: datetime | None = None) -> str:
    """Format a timestamp for WARC headers, defaulting to the current time."""
    return (
        (timestamp or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )


class WarcSource(ds.DataSource):
    """Spark data source for WARC files.

    Options: ``partitionBytes`` for reading; ``fileBytes`` and gzip ``level`` for writing.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partitionBytes", 64 * 2**20))
        return WarcReader(self.options["path"], schema, partition_bytes)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever added to; write with mode('append')"
            )
        file_bytes = int(self.options.get("fileBytes", 2**28))
        level = int(self.options.get("level", 3))
        return WarcWriter(self.options["path"], file_bytes, level)


class WarcReader(ds.DataSourceReader):
    """Reads a single archive, or all ``.warc`` and ``.warc.gz`` files under a directory.

    Missing headers are read as null. A corrupt file raises an error that includes its path.
    """

    def __init__(self, path: str, schema: StructType, partition_bytes: int) -> None:
        self._path = path
        self._schema = schema
        self._partition_bytes = partition_bytes
        self._header_columns = {
            field.name: (
                _header_name(field.name).lower(),
                isinstance(field.dataType, IntegralType),
            )
            for field in schema
            if field.name not in _NON_HEADER_COLUMNS
        }
        self._block_columns = _BLOCK_COLUMNS.intersection(schema.names)
        self._filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        """Push down supported filters on header columns and return the rest to Spark."""
        self._filters = [
            predicate for predicate in filters if self._can_test(predicate)
        ]
        return [predicate for predicate in filters if not self._can_test(predicate)]

    def partitions(self) -> Sequence[ds.InputPartition]:
        """Bin-pack whole files into partitions, largest first."""
        fs, path = FileSystem.from_uri(self._path)
        file_infos = [fs.get_file_info(path)]
        if not file_infos[0].is_file:
            listing = fs.get_file_info(FileSelector(path, recursive=True))
            file_infos = [
                info for info in listing if info.path.endswith((".warc", ".warc.gz"))
            ]
        file_groups = [[]]
        remaining_bytes = self._partition_bytes
        for info in sorted(file_infos, key=lambda info: (-info.size, info.path)):
            if file_groups[-1] and info.size > remaining_bytes:
                file_groups.append([])
                remaining_bytes = self._partition_bytes
            file_groups[-1].append(info.path)
            remaining_bytes -= info.size
        return [ds.InputPartition(paths) for paths in file_groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield the partition's matching records in batches of a few megabytes."""
        schema = to_arrow_schema(self._schema)
        rows = []
        buffered_bytes = 0
        for path in partition.value:
            for row in self._rows(path):
                rows.append(row)
                buffered_bytes += _ROW_BYTES + len(row.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _can_test(self, predicate: ds.Filter) -> bool:
        if isinstance(predicate, ds.Not):
            return self._can_test(predicate.child)
        is_supported = isinstance(predicate, (*_COMPARISONS, *_NULL_SAFE_FILTERS))
        return is_supported and ".".join(predicate.attribute) in self._header_columns

    def _rows(self, path: str) -> Iterator[Row]:
        fs, _ = FileSystem.from_uri(self._path)
        with io.BufferedReader(fs.open_input_file(path), 2**16) as file:
            try:
                for record in scan_records(file):
                    row = self._from_headers(record.headers)
                    if all(
                        _evaluate_filter(predicate, row) for predicate in self._filters
                    ):
                        yield row | {"file": path} | self._from_block(record)
            except (ValueError, EOFError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error

    def _from_headers(self, headers: dict[str, str]) -> Row:
        return {"headers": headers} | {
            column: _as_number(headers.get(name)) if is_integral else headers.get(name)
            for column, (name, is_integral) in self._header_columns.items()
        }

    def _from_block(self, record: Record) -> Row:
        if not self._block_columns:
            return {}
        if not record.headers.get("content-type", "").startswith("application/http"):
            return {"payload": record.block()}
        message = parse_http(record.block())
        payload = message.payload() if "payload" in self._block_columns else b""
        return {
            "http_status": message.status,
            "http_headers": message.headers,
            "payload": payload,
        }


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    paths: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Appends ``.warc.gz`` files to a directory. Omits null headers; ID and date have defaults.

    Tasks write temporary files that readers ignore. Only files from task attempts that Spark
    accepted are renamed on commit, so losing an executor does not produce duplicate records.
    """

    def __init__(self, path: str, file_bytes: int, level: int) -> None:
        self._path = path
        self._file_bytes = file_bytes
        self._level = level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        """Write a task's records to temporary files, rolling over at the file size limit."""
        fs, directory = FileSystem.from_uri(self._path)
        fs.create_dir(directory)
        chunks = (
            batch[i : i + 256] for batch in iterator for i in range(0, len(batch), 256)
        )
        records = (self._record(row) for chunk in chunks for row in chunk.to_pylist())
        paths = []
        for first_record in records:
            paths.append(f"{directory}/part-{uuid.uuid4().hex}.warc.gz.open")
            with fs.open_output_stream(paths[-1], None, buffer_size=2**20) as file:
                bytes_written = file.write(self._record(_WARCINFO_RECORD))
                for record in chain([first_record], records):
                    bytes_written += file.write(record)
                    if bytes_written >= self._file_bytes:
                        break
        return _WarcCommitMessage(paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        """Rename the temporary files to their final paths."""
        fs, directory = FileSystem.from_uri(self._path)
        fs.create_dir(directory)
        for path in (path for message in messages for path in message.paths):
            fs.move(path, path.removesuffix(".open"))

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        """Delete the temporary files listed in the commit messages."""
        fs, _ = FileSystem.from_uri(self._path)
        for path in (path for message in messages if message for path in message.paths):
            fs.delete_file(path)

    def _record(self, row: Row) -> bytes:
        block = row.get("payload") or b""
        if row.get("http_status") is not None:
            block = build_http_response(
                row["http_status"],
                _strip_encoding_headers(row.get("http_headers") or []),
                block,
            )
        row = row | {
            "record_type": row.get("record_type") or "resource",
            "record_id": row.get("record_id") or f"<{uuid.uuid4().urn}>",
            "date": row.get("date") or warc_date(),
        }
        column_headers = {
            _header_name(name): row[name]
            for name in row
            if name not in _NON_HEADER_COLUMNS
        }
        reserved = {"content-length", *map(str.lower, column_headers)}
        extra_headers = dict(
            field
            for field in row.get("headers") or []
            if field[0].lower() not in reserved
        )
        return compress_record(column_headers | extra_headers, block, self._level)


def _register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves Python data sources in the thread's active session, not the querying session.
    spark._jvm.org.apache.spark.sql.classic.SparkSession.setActiveSession(
        spark._jsparkSession
    )
    spark.dataSource.register(WarcSource)


def _header_name(column: str) -> str:
    return _HEADER_NAMES.get(column) or column.replace("_", "-").title()


def _as_number(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None


def _strip_encoding_headers(headers: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Drop HTTP headers for encodings the reader already decoded, and any stale Content-Length."""
    encodings = {
        "transfer-encoding": ("chunked",),
        "content-encoding": ("gzip", "deflate"),
    }
    filtered = [
        (name, value)
        for name, value in headers
        if value not in encodings.get(name.lower(), ())
    ]
    was_decoded = len(filtered) < len(headers)
    return [
        field
        for field in filtered
        if not was_decoded or field[0].lower() != "content-length"
    ]


def _evaluate_filter(predicate: ds.Filter, row: Row) -> bool | None:
    """Evaluate a filter with SQL three-valued logic, where a comparison with null is unknown."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[".".join(predicate.attribute)]
    if isinstance(predicate, ds.EqualNullSafe):
        return value == predicate.value
    if isinstance(predicate, _NULL_SAFE_FILTERS):
        return (value is None) == isinstance(predicate, ds.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )
