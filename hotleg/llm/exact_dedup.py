"""Sort-based exact deduplication on the full text, using only built-in Spark functions.

1. The normalised bytes are range-partitioned using sampled bounds, with one partition per task.
2. Spark's external sort orders each partition by content and id, making duplicates adjacent.
3. Each text is compared in full with the previous one; the first row of a run has the smallest id.

A range bound concatenates a text prefix, a digest of the text and a hash of the document key. Its
size is therefore independent of text length, and partitions stay balanced when many texts share a
prefix or are duplicates. When a duplicate group spans partitions, its first rows from each
partition are sorted and compared in a second pass. Equality is never decided by a hash alone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    lag,
    lit,
    lpad,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from hotleg.llm.documents import (
    ID,
    DOCUMENT_KEY,
    document_key,
    keep_documents,
    text_or_empty,
)
from hotleg.session import get_shuffle_partitions
from hotleg.sources.storage import staged

# Matches runs of ASCII whitespace, except a single space, which needs no replacement.
_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_LEAD_BYTES, _DIGEST_BYTES, _TIE_BYTES = 16, 8, 4
_KEY_BYTES = _LEAD_BYTES + _DIGEST_BYTES + _TIE_BYTES
_SAMPLES_PER_RANGE = 24


def find_duplicates(docs: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Group documents whose texts are equal after collapsing each whitespace run to one space.

    Null and empty texts are equal; texts are compared in full and are not trimmed. Null ids sort
    last. Repeated rows each count towards the group size, and only one of them can be kept. Other
    columns are ignored, and an empty table yields an empty result.

    Args:
        num_partitions: the number of range partitions; defaults to the session's shuffle partition
            count. About 24 short sample keys per partition are collected to the driver.

    Returns:
        One row per input row: ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``,
        ``kept``, ``text_sha256`` of the normalised text, and the document key ``identity``.
    """
    num_partitions = num_partitions or get_shuffle_partitions(docs.sparkSession)
    bounds = _sample_range_bounds(docs, num_partitions)
    min_suffix, max_suffix = (lit(fill * _TIE_BYTES) for fill in (b"\x00", b"\xff"))
    keyed_docs = _with_dedup_keys(docs).select(
        DOCUMENT_KEY,
        "content",
        "text_sha256",
        lit(1).alias("copies"),
        _range_partition_id(col("tie"), bounds).alias("range"),
        (
            _range_partition_id(min_suffix, bounds)
            != _range_partition_id(max_suffix, bounds)
        ).alias("is_cut"),
    )
    runs = staged(
        _group_sorted_duplicates(
            keyed_docs.repartitionById(num_partitions, "range"), "range"
        )
    )

    run_key = struct("range", "run").alias("part")
    split_runs = runs.where(col("content").isNotNull()).select(
        run_key,
        DOCUMENT_KEY,
        "content",
        "text_sha256",
        "is_cut",
        col("group_size").alias("copies"),
    )
    dedup_result = struct("keep_id", "group_size", "kept")
    # Safe to broadcast: each partition has at most two split groups, one at each boundary.
    merged = broadcast(
        _group_sorted_duplicates(split_runs, "text_sha256").select(
            "part", dedup_result.alias("whole")
        )
    )
    final_result = coalesce("whole", dedup_result)
    return (
        runs.withColumn("part", run_key)
        .join(merged, "part", "left")
        .select(
            col(DOCUMENT_KEY)[ID].alias(ID),
            final_result["keep_id"].alias("keep_id"),
            final_result["group_size"].alias("group_size"),
            (col("kept") & final_result["kept"]).alias("kept"),
            "text_sha256",
            DOCUMENT_KEY,
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the rows that :func:`find_duplicates` keeps, unchanged and with all columns."""
    return keep_documents(docs, find_duplicates(docs, num_partitions).where("kept"))


def _with_dedup_keys(docs: DataFrame) -> DataFrame:
    """Compute the normalised bytes, the ``stem`` key shared by duplicates and a tiebreaker ``tie``."""
    content = regexp_replace(text_or_empty(), _WHITESPACE_PATTERN, " ").cast("binary")
    prefix = rpad("content", _LEAD_BYTES, lit(b"\x00"))
    return (
        docs.select(document_key(), content.alias("content"))
        .withColumn("text_sha256", sha2("content", 256))
        .withColumn(
            "stem", concat(prefix, substring(unhex("text_sha256"), 1, _DIGEST_BYTES))
        )
        .withColumn(
            "tie", unhex(lpad(F.hex(xxhash64(DOCUMENT_KEY)), 2 * _TIE_BYTES, "0"))
        )
    )


def _sample_range_bounds(docs: DataFrame, num_partitions: int) -> list[bytes]:
    """Return up to ``num_partitions - 1`` ascending range bounds that split a sample evenly."""
    fraction = min(1.0, num_partitions * _SAMPLES_PER_RANGE / max(docs.count(), 1))
    sample = _with_dedup_keys(docs.sample(fraction, seed=0)).select(
        concat("stem", "tie")
    )
    keys = sorted(bytes(key) for (key,) in sample.collect())
    return sorted(
        {
            keys[len(keys) * i // num_partitions]
            for i in range(1, num_partitions)
            if keys
        }
    )


def _range_partition_id(tiebreaker: Column, bounds: list[bytes]) -> Column:
    """Count the bounds at or below the row's key (``stem`` plus tiebreaker) by binary search."""
    key = concat("stem", tiebreaker)
    packed_bounds = lit(b"".join(bounds))

    def advance(index: Column, step: Column) -> Column:
        bound = packed_bounds.substr(
            (index + step - 1) * _KEY_BYTES + 1, lit(_KEY_BYTES)
        )
        can_advance = (index + step <= len(bounds)) & (bound <= key)
        return when(can_advance, index + step).otherwise(index)

    steps = [2**power for power in range(len(bounds).bit_length(), -1, -1)]
    return aggregate(lit(steps), lit(0), advance)


def _group_sorted_duplicates(rows: DataFrame, partition_col: str) -> DataFrame:
    """Sort by content and add the run number, smallest id and size of each run of duplicates.

    The first row of each run is marked ``kept``. After the comparison, ``content`` is set to null
    except on the first row of a run whose group may span partitions (``is_cut``).
    """
    content_window = Window.partitionBy(partition_col).orderBy("content", DOCUMENT_KEY)
    flagged = rows.withColumns(
        {
            "kept": ~col("content").eqNullSafe(lag("content").over(content_window)),
            "place": row_number().over(content_window),
        }
    ).withColumn("content", when(col("kept") & col("is_cut"), col("content")))
    cumulative_window = (
        Window.partitionBy(partition_col)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_window = Window.partitionBy(partition_col, "run")
    return flagged.withColumn(
        "run", count_if("kept").over(cumulative_window)
    ).withColumns(
        {
            "keep_id": F.min(col(DOCUMENT_KEY)[ID]).over(run_window),
            "group_size": F.sum("copies").over(run_window),
        }
    )
