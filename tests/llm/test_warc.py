"""Tests for WARC reads and writes. All pages and records, including corrupt ones, are synthetic."""

import gzip
import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from hotleg.llm.warc_format import compress_record
from hotleg.llm.warc_source import RECORD_SCHEMA, WarcReader, WarcWriter, read_warc
from hotleg.llm.web_archive import archive_pages, read_archived_pages
from tests.llm.corpus import pages, make_random_text

RESOURCE_FILTER = ds.EqualTo(("record_type",), "resource")


def make_third_party_records():
    compressed = gzip.compress(b"<p>packed</p>", mtime=0)
    chunked_body = b"5\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    http_headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    warc_header_prefix = (
        b"Content-Type: application/http\r\nwarc-target-uri:\r\n http://a.example/"
    )
    return [
        b"WARC/1.0\r\nWARC-Type: %b\r\n%b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (record_type, headers, len(block), block)
        for record_type, headers, block in [
            (b"request", warc_header_prefix + b"1", b"GET /1 HTTP/1.1\r\n\r\n"),
            (b"response", warc_header_prefix + b"1", http_headers + chunked_body),
            (b"resource", b"Crawl-Depth: 3", b"WARC/1.0\r\n\r\nnot a record"),
            (
                b"response",
                warc_header_prefix + b"2",
                b"HTTP/1.1 404 Not Found\r\n\r\ngone",
            ),
        ]
    ]


def read_locally(path, *filters, schema=RECORD_SCHEMA):
    reader = WarcReader(str(path), StructType.fromDDL(schema), 2**20)
    assert not reader.pushFilters(list(filters))
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [row for batch in batches for row in batch.to_pylist()]


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path):
    duplicate_html = "é" * 50
    short_html = "x" * 99
    long_html = make_random_text(1, 50_000)
    rows = [
        (5, "http://a/5", duplicate_html),
        (3, "http://a/3", duplicate_html),
        (3, "http://a/3", duplicate_html),
    ]
    rows += [
        (None, None, duplicate_html),
        (6, "u", short_html),
        (7, "u", short_html),
        (8, "u", None),
        (9, "u", ""),
    ]
    rows += [
        (-1, "http://a/\r\nWARC-Type: revisit", long_html),
        (2, "ü", "\r\n\r\nWARC/1.1\r\n\0"),
    ]
    archive_pages(pages(spark, rows), str(tmp_path / "an archive"))

    def build_expected_row(page_id, url, html):
        payload = (html or "").encode()
        url = url and url.replace("\r\n", "%0D%0A")
        common_fields = page_id, len(payload), hashlib.sha256(payload).hexdigest()
        if page_id in (5, None):
            return *common_fields, "revisit", 3, url, None
        return *common_fields, "response", None, url, html or ""

    actual = read_archived_pages(spark, str(tmp_path / "an archive")).collect()
    assert Counter(map(tuple, actual)) == Counter(
        build_expected_row(*row) for row in rows
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Type: revisit\r\n") == 2


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive_pages(pages(spark, []), str(tmp_path / "archive"))
    assert read_archived_pages(spark, str(tmp_path / "archive")).count() == 0


def test_header_predicates_are_pushed_down_for_plain_and_gzip_archives(spark, tmp_path):
    records = make_third_party_records()
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    records_df = read_warc(spark, str(tmp_path))
    filtered_df = records_df.where("record_type = 'response' AND target_uri LIKE '%/1'")
    actual = [(row.http_status, row.payload) for row in filtered_df.collect()]
    assert actual == [(200, b"<p>packed</p>")] * 3
    assert "Filter (" not in filtered_df._jdf.queryExecution().executedPlan().toString()
    assert records_df.count() == 12


@pytest.mark.parametrize(
    ("test", "kinds"),
    [
        (ds.In(("record_type",), ("request", "resource")), ["request", "resource"]),
        (ds.Not(ds.In(("record_type",), ("request", None))), []),
        (ds.Not(ds.StringEndsWith(("target_uri",), "1")), ["response"]),
        (ds.IsNull(("target_uri",)), ["resource"]),
        (ds.GreaterThan(("crawl_depth",), 2), ["resource"]),
    ],
)
def test_pushed_predicates_follow_sql_null_semantics(spark, tmp_path, test, kinds):
    (tmp_path / "plain.warc").write_bytes(b"".join(make_third_party_records()))
    schema = "record_type string, target_uri string, crawl_depth int"
    assert [
        row["record_type"] for row in read_locally(tmp_path, test, schema=schema)
    ] == kinds


def test_filtered_or_pruned_payload_is_not_decompressed(spark, tmp_path):
    corrupt_record = bytearray(
        compress_record(
            {"WARC-Type": "metadata"}, make_random_text(1, 9000).encode(), 6
        )
    )
    corrupt_record[-2000:] = bytes(2000)
    valid_record = compress_record({"WARC-Type": "resource"}, b"wanted", 6)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + valid_record)
    assert read_locally(tmp_path, RESOURCE_FILTER)[0]["payload"] == b"wanted"
    assert len(read_locally(tmp_path, schema="record_type string")) == 2
    with pytest.raises(ValueError, match="a.warc.gz is damaged"):
        read_locally(tmp_path)


@pytest.mark.parametrize("is_packed", [False, True])
def test_truncated_archive_raises(spark, tmp_path, is_packed):
    record = (
        compress_record({}, b"abc" * 99, 0)
        if is_packed
        else make_third_party_records()[1]
    )
    (tmp_path / "a.warc").write_bytes(record[:-20])
    with pytest.raises(ValueError, match="ends within a record"):
        read_locally(tmp_path, schema="record_type string")


def test_reader_skips_uncommitted_attempts_and_coalesces_small_files(spark, tmp_path):
    writer = WarcWriter(str(tmp_path), file_bytes=1, level=0)
    batch = pa.record_batch({"payload": [bytes([i]) * 5000 for i in range(6)]})
    writer.write(iter([batch]))
    writer.commit([writer.write(iter([batch]))])
    rows = read_locally(tmp_path, RESOURCE_FILTER)
    assert sorted(row["payload"] for row in rows) == batch["payload"].to_pylist()
    partitions = WarcReader(
        str(tmp_path), StructType.fromDDL(RECORD_SCHEMA), 12_000
    ).partitions()
    assert [len(partition.value) for partition in partitions] == [2, 2, 2]


def test_read_warc_supports_multiple_sessions_on_one_thread(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        compress_record({"WARC-Type": "resource"}, b"wanted", 6)
    )
    for session in (spark.newSession(), spark.newSession(), spark):
        assert read_warc(session, str(tmp_path)).count() == 1
