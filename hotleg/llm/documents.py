"""Helpers for reading corpus tables and for keying and filtering their documents.

Operators read only the ``doc_id`` and ``text`` columns and build their own rows from them, so other
columns may have any name. Null text is treated as empty. Ids should be unique and non-null; when
they are not, documents are distinguished and ordered by :func:`document_key`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    row_number,
    struct,
    xxhash64,
)

from hotleg.session import BROADCAST_ROWS
from hotleg.sources.storage import AtomicDirectory, staged
from hotleg.sources.tables import get_table_path

ID = "doc_id"
TEXT = "text"
DOCUMENT_KEY = "identity"

_SMALL_BYTES_PER_CORE = 4 * 2**20


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table, repartitioning it if its files are too small to use all cores."""
    path = get_table_path(data_dir, name)
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = AtomicDirectory(spark, path).size() < num_cores * _SMALL_BYTES_PER_CORE
    return df.repartition(num_cores) if is_small else df


def document_id() -> Column:
    """Return the document id cast to bigint."""
    return col(ID).cast("bigint").alias(ID)


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(TEXT).cast("string"), lit("")).alias(TEXT)


def document_key() -> Column:
    """Build a document key that sorts by id (nulls last), with the text hash as tiebreaker."""
    return struct(
        col(ID).isNull().alias("lacks_id"),
        document_id(),
        xxhash64(text_or_empty()).alias("text_hash"),
    ).alias(DOCUMENT_KEY)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the id string's CRC-32 modulo ``num_folds`` equals ``fold``; false for null ids."""
    return coalesce(crc32(col(ID).cast("string")) % num_folds == fold, lit(False))


def keep_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each document key in ``keys``, preserving all columns."""
    keyed_docs = docs.select(struct("*").alias("row"), document_key())
    dedup_window = Window.partitionBy(DOCUMENT_KEY).orderBy(
        xxhash64(col("row").cast("string"))
    )
    return (
        keyed_docs.join(
            keys.select(DOCUMENT_KEY).hint("shuffle_hash"), DOCUMENT_KEY, "left_semi"
        )
        .withColumn("place", row_number().over(dedup_window))
        .where(col("place") == 1)
        .select("row.*")
    )


def drop_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``keys``, shuffling only if there are too many keys to broadcast."""
    excluded_keys = staged(keys.select(DOCUMENT_KEY))
    if excluded_keys.count() <= BROADCAST_ROWS.of(docs.sparkSession):
        excluded_keys = broadcast(excluded_keys)
    keyed_docs = docs.select(struct("*").alias("row"), document_key())
    return keyed_docs.join(excluded_keys, DOCUMENT_KEY, "left_anti").select("row.*")
