"""Write crawled pages to WARC files with payload deduplication, and read them back."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    to_json,
    when,
    zeroifnull,
)

from hotleg.llm.warc_source import read_warc, warc_date, write_warc
from hotleg.operators.joins import skew_join
from hotleg.sources.storage import AtomicDirectory, staged

RESPONSE, REVISIT = "response", "revisit"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_DIGEST_PREFIX = "sha256:"
_PAGE_RECORD_SCHEMA = """
    page_id bigint, target_uri string, record_type string, refers_to_page bigint,
    payload_digest string, http_headers map<string, string>, payload binary"""


def archive_pages(
    pages: DataFrame,
    directory: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Append one WARC record per row of ``page_id``, ``url`` and ``html`` to the directory.

    The payload is the full HTML in UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes a response record
    and the others become revisit records that refer to it. Null IDs sort last and the URL breaks
    ties; duplicate rows produce identical records. The header for a null ID or URL is omitted.
    Other columns are ignored, and an empty DataFrame writes no files.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    page_id = col("page_id").cast("bigint").alias("page_id")
    page_key = struct(col("page_id").isNull().alias("lacks_id"), page_id, "url")
    rows = pages.select(page_key.alias("page"), payload.alias("payload"))
    rows = rows.withColumn("digest", sha2("payload", 256))
    canonical_pages = staged(
        rows.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    weight = 1 + zeroifnull(length("original.url")) / 100
    rows = skew_join(
        rows, canonical_pages, ["digest"], "copies", spread_by="page", weight=weight
    )

    date = lit(warc_date(captured_at))
    is_revisit = col("original") != col("page")
    http_headers = map_from_arrays(
        lit(["Content-Type", "Content-Length"]),
        array(lit("text/html; charset=utf-8"), length("payload").cast("string")),
    )
    records = rows.select(
        when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        _record_id("page", date).alias("record_id"),
        date.alias("date"),
        col("page.url").alias("target_uri"),
        concat(lit(_DIGEST_PREFIX), "digest").alias("payload_digest"),
        when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        when(is_revisit, _record_id("original", date)).alias("refers_to"),
        when(is_revisit, col("original.url")).alias("refers_to_target_uri"),
        when(is_revisit, date).alias("refers_to_date"),
        "page.page_id",
        when(is_revisit, col("original.page_id")).alias("refers_to_page"),
        lit("application/http; msgtype=response").alias("content_type"),
        lit(200).alias("http_status"),
        http_headers.alias("http_headers"),
        when(is_revisit, b"").otherwise(col("payload")).alias("payload"),
    )
    write_warc(records, directory)


def read_archived_pages(spark: SparkSession, directory: str) -> DataFrame:
    """Read the page records written by :func:`archive_pages`.

    Returns:
        ``page_id``; ``payload_bytes`` and the hex SHA-256 ``payload_digest``, computed for
        responses and read from the headers for revisits; ``record_type``; ``refers_to``, the
        canonical page's ID (revisits only); ``url``; and ``html`` (responses only).
    """
    bytes_per_task = AtomicDirectory(spark, directory).size() // (
        2 * spark.sparkContext.defaultParallelism
    )
    records = read_warc(
        spark,
        directory,
        _PAGE_RECORD_SCHEMA,
        partitionBytes=min(bytes_per_task, 64 * 2**20),
    )

    is_response = col("record_type") == RESPONSE
    declared_bytes = col("http_headers")["content-length"].try_cast("bigint")
    declared_digest = substring_index("payload_digest", _DIGEST_PREFIX, -1)
    return records.where(col("record_type").isin(RESPONSE, REVISIT)).select(
        "page_id",
        when(is_response, length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, sha2("payload", 256))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        col("refers_to_page").alias("refers_to"),
        col("target_uri").alias("url"),
        when(is_response, col("payload").cast("string")).alias("html"),
    )


def _record_id(page_col: str, date: Column) -> Column:
    """Build a deterministic UUID so that a revisit can reference its response without a lookup."""
    capture_hash = sha2(concat_ws(" ", to_json(page_col), "digest", date), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(capture_hash, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")
