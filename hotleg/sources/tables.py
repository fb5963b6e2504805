"""Reading and writing Parquet tables. Schemas are always declared, never inferred."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hotleg.schema import TABLE_SCHEMAS
from hotleg.session import BATCH_BYTES, get_shuffle_partitions
from hotleg.sources.storage import AtomicDirectory

DAY = "day"
_SMALLEST_RANGE_BYTES = 2**16
_LARGEST_RANGE_BYTES = 2**27


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its schema from :data:`hotleg.schema.TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as an unordered stream that also picks up new files.

    A large table is split into several micro-batches to limit reprocessing after a failure.
    """
    return _read_file_stream(
        spark, data_dir, name, maxBytesPerTrigger=BATCH_BYTES.of(spark)
    )


def stream_in_order(
    spark: SparkSession, data_dir: str, name: str, folder: str
) -> DataFrame:
    """Read an input table as a stream whose first column increases across micro-batches.

    Source files are unsorted, so a table larger than one micro-batch is first range-partitioned
    into staging files under the job's ``folder``, and each trigger reads a few of them. Later calls
    append new rows to the staging directory. A restarted job keeps its original mode, staged or
    direct.
    """
    job_dir = AtomicDirectory(spark, folder)
    max_batch_bytes = BATCH_BYTES.of(spark)
    table_bytes = AtomicDirectory(spark, get_table_path(data_dir, name)).size()
    if not job_dir.has("inbox") and (
        table_bytes <= max_batch_bytes or job_dir.has("checkpoint")
    ):
        return _read_file_stream(spark, data_dir, name)

    staging_dir = AtomicDirectory(spark, job_dir.child("inbox"))
    source_df = read_table(spark, data_dir, name)
    staging_dir.create()
    order_col = col(source_df.columns[0])
    staged_df = spark.read.schema(source_df.schema).parquet(
        staging_dir.path, recursiveFileLookup=True
    )
    (high_water_mark,) = staged_df.agg(F.max(order_col)).first()
    new_df = (
        source_df
        if high_water_mark is None
        else source_df.where(order_col > high_water_mark)
    )
    num_partitions = math.ceil(table_bytes / min(max_batch_bytes, _LARGEST_RANGE_BYTES))
    num_partitions = min(
        num_partitions,
        max(get_shuffle_partitions(spark), table_bytes // _SMALLEST_RANGE_BYTES),
    )
    temp_dir = staging_dir.draft(
        new_df.repartitionByRange(num_partitions, order_col).write.format("parquet")
    )
    staging_dir.date_files(temp_dir)
    staging_dir.reveal(temp_dir, f"{len(staging_dir.names()):06d}")
    reader = spark.readStream.schema(source_df.schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(staging_dir.path, recursiveFileLookup=True)


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new table and read it back. Fails if the path already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return _stored(rows, path)


def replace_days(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite only the ``day`` partitions present in ``rows`` and return the whole table.

    The rebalance hint writes a small partition as one file and splits a large one across tasks.
    """
    writer = rows.hint("rebalance", DAY).write.partitionBy(DAY)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return _stored(rows, path)


def _read_file_stream(
    spark: SparkSession, data_dir: str, name: str, **options: int
) -> DataFrame:
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(**options)
    # The file source treats a plain path as a directory; a glob also matches a single file.
    return reader.parquet(get_table_path(data_dir, f"{{{name}}}"))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return (
        stored_df
        if stored_df.columns == rows.columns
        else stored_df.select(*rows.columns)
    )
