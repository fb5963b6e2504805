"""Document scoring with a context-mixing model trained on the corpus.

All training texts are used, regardless of size. Their n-grams are counted in a shuffle, and the
counts are aggregated into a table of bit counters that is partitioned by context and grows with the
corpus. The mixer and map are trained online on shards of the n-grams, and their parameters are
averaged. Each distinct n-gram to be scored is then joined to its counters, and its cost is computed
once. Scoring does not update the model, so a text's score depends neither on the other scored texts
nor on the partitioning, and held-out texts do not leak into training.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftleft,
    shiftright,
    xxhash64,
    zeroifnull,
)

from hotleg.llm.arrays import (
    block_spans,
    byte_view,
    list_array,
    struct_array,
    make_text_udf,
)
from hotleg.llm.context_mixing import (
    CONTEXT_BYTES,
    GRAM_BITS,
    code_lengths,
    count_bits,
    extract_ngrams,
    initial_parameters,
    train_online,
)
from hotleg.llm.documents import ID, TEXT, document_id, text_or_empty
from hotleg.llm.unigrams import Unigrams, top_k_predicate
from hotleg.session import BROADCAST_ROWS, session_settings, get_shuffle_partitions
from hotleg.sources.storage import staged

_GRAMS_PER_SHARD = 100_000
# An n-gram and its cost are packed into one integer, so this many take a broadcast row's memory.
_GRAMS_PER_ROW = 8
_CACHE_BITS = 21
_COST_BITS = 64 - GRAM_BITS
# Costs are quantized to this many integer steps per bit, which makes their sums exact.
_STEPS_PER_BIT = 256
# Sentinel for an n-gram whose cost is not broadcast. It exceeds the cost of any byte.
_RARE_COST = 2**_COST_BITS - 1
_COUNTERS_SCHEMA = (
    "order int, context bigint, byte bigint, count bigint, uses bigint, seen binary"
)
# The JVM and Python each hold off-heap copies of a batch of texts. The limit never splits a text.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 4 * 2**20}

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class GramCosts:
    """Staged table of the n-grams to score, with their frequency (``uses``) and cost (``steps``).

    A bounded number of the most frequent n-grams are broadcast for a map-side lookup. Only the rest
    are joined to their costs, which avoids skewed join keys.
    """

    costs: DataFrame
    is_common: Column

    @classmethod
    def of(cls, docs: DataFrame, training: DataFrame) -> "GramCosts":
        """Fit on every byte of ``training``. If it is empty, each bit has probability 0.5."""
        partial_counts = _partial_gram_counts(training, "count").unionByName(
            _partial_gram_counts(docs, "uses"), allowMissingColumns=True
        )
        counters = staged(
            _build_counters(partial_counts.groupBy("gram").agg(*_totals()))
        )
        num_distinct = counters.where(f"order = {CONTEXT_BYTES} and count > 0").count()
        grams = _grams_with_counters(counters)
        parameters = _fit_parameters(grams.where("count > 0"), num_distinct)
        cost_fn = partial(_compute_gram_costs, parameters=parameters)
        used = grams.where("uses > 0")
        costs = staged(
            used.mapInArrow(cost_fn, "gram bigint, uses bigint, steps bigint")
        )
        max_broadcast_grams = BROADCAST_ROWS.of(docs.sparkSession) * _GRAMS_PER_ROW
        return cls(costs, top_k_predicate(costs, "uses", max_broadcast_grams))

    def look_up(self, text: Column) -> Column:
        """Return the total cost of a text's common n-grams (``steps``) and its ``rare`` n-grams.

        The text must be one of those the table was built for. Its end-of-text marker is included.
        """
        common = self.costs.where(self.is_common).select("gram", "steps").toArrow()
        entries = _as_uint64(common["gram"]) << _COST_BITS | _as_uint64(common["steps"])
        # A max-value sentinel keeps the binary search in bounds and assigns no n-gram a cost.
        entries = np.append(np.sort(entries), np.uint64(2**64 - 1))
        scorer = _CachedScorer(self.costs.sparkSession.sparkContext.broadcast(entries))
        return make_text_udf(scorer.look_up, "steps bigint, rare array<bigint>")(text)

    def with_bits(self, rows: DataFrame, lookup_col: str) -> DataFrame:
        """Replace ``lookup_col``, the output of :meth:`look_up`, with the code length ``bits``."""
        # Materialize the nondeterministic row IDs so that a task retry cannot reassign them.
        rows = staged(rows.withColumn("row", monotonically_increasing_id()))
        rare_costs = (
            rows.select("row", explode(f"{lookup_col}.rare").alias("gram"))
            .join(self.costs.where(~self.is_common), "gram")
            .groupBy("row")
            .agg(F.sum("steps").alias("rare_steps"))
        )
        bits = col("bits") + zeroifnull("rare_steps") / _STEPS_PER_BIT
        rows = rows.withColumn(
            "bits", col(f"{lookup_col}.steps") / _STEPS_PER_BIT
        ).drop(lookup_col)
        return (
            rows.join(rare_costs, "row", "left")
            .withColumn("bits", bits)
            .drop("row", "rare_steps")
        )


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score each full text, with A-Z lowercased, using models fitted on ``training``.

    A null text is treated as empty and still has an end-of-text marker. All training rows are used,
    including duplicates, and every row of ``docs`` is scored, even if its ID is null or duplicated.
    Other columns are ignored. If ``training`` is empty, each byte costs 8 bits; if ``docs`` is
    empty, so is the result.

    Returns:
        ``doc_id``; ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` of the unigram
        baseline; ``score``, the mixing model's log10 probability of the text; and
        ``bits_per_byte``, with the end-of-text marker counted as a byte.
    """
    with session_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        unigrams = Unigrams.of(training)
        costs = GramCosts.of(docs, training)
        grams = costs.look_up(text_or_empty())
        size = octet_length(text_or_empty()) + 1
        rows = unigrams.score(
            docs, document_id(), grams.alias("grams"), size.alias("size")
        )
    return costs.with_bits(rows, "grams").select(
        ID,
        "n_tokens",
        "n_known",
        lit(unigrams.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        (col("bits") * -math.log10(2)).alias("score"),
        (col("bits") / col("size")).alias("bits_per_byte"),
    )


class _CachedScorer:
    """Sums code lengths per text, caching recent lookups because most n-grams repeat."""

    def __init__(self, common: Broadcast) -> None:
        self._common = common

    @cached_property
    def _recent(self) -> np.ndarray:
        """Cache of n-grams with their cost in the low bits, initialized so every lookup misses."""
        entries = np.zeros(2**_CACHE_BITS, np.uint64)
        entries[0] = 1 << _COST_BITS
        return entries

    def look_up(self, texts: pa.Array) -> pa.Array:
        grams, starts = extract_ngrams(texts)
        slots = _cache_slots(grams)
        entries = self._recent.take(slots)
        misses = np.flatnonzero(entries >> _COST_BITS != grams)
        miss_keys, inverse = np.unique(grams[misses] << _COST_BITS, return_inverse=True)
        candidates = self._common.value.take(self._common.value.searchsorted(miss_keys))
        new_entries = np.minimum(candidates, miss_keys | _RARE_COST)
        self._recent[slots[misses]] = entries[misses] = new_entries[inverse]

        steps = (entries & (2**_COST_BITS - 1)).view(np.int64)
        rare = np.flatnonzero(steps == _RARE_COST)
        steps[rare] = 0
        sizes = np.diff(rare.searchsorted(starts), append=len(rare))
        return struct_array(
            steps=np.add.reduceat(steps, starts),
            rare=list_array(grams[rare].view(np.int64), sizes),
        )


def _cache_slots(grams: np.ndarray) -> np.ndarray:
    return (grams * 0x9E3779B97F4A7C15 >> 64 - _CACHE_BITS).view(np.int64)


def _partial_gram_counts(texts: DataFrame, count_col: str) -> DataFrame:
    counts = texts.select(text_or_empty()).mapInArrow(
        _count_grams, "gram bigint, count bigint"
    )
    return counts.toDF("gram", count_col)


def _count_grams(batches: Batches) -> Batches:
    """Yield partial n-gram counts from a fixed-size hash table, counting collisions separately."""
    slot_keys = np.zeros(2**_CACHE_BITS, np.uint64)
    counts = np.zeros(2**_CACHE_BITS, np.int64)
    for batch in batches:
        texts, overflow = batch[TEXT], []
        for span in block_spans(texts):
            grams, _ = extract_ngrams(texts[span])
            slots = _cache_slots(grams)
            misses = np.flatnonzero(slot_keys.take(slots) != grams)
            to_insert = misses[counts[slots[misses]] == 0]
            slot_keys[slots[to_insert]] = grams[to_insert]
            is_hit = slot_keys.take(slots) == grams
            np.add.at(counts, slots[is_hit], 1)
            overflow.append(grams[~is_hit].view(np.int64))
            if sum(map(len, overflow)) > len(counts) // 2 or span.stop == len(texts):
                overflow_counts = np.unique(
                    np.concatenate(overflow), return_counts=True
                )
                yield pa.record_batch(list(overflow_counts), ["gram", "count"])
                overflow = []
    occupied = counts > 0
    yield pa.record_batch(
        [slot_keys[occupied].view(np.int64), counts[occupied]], ["gram", "count"]
    )


def _totals() -> list[Column]:
    """Sum the frequencies in the training texts (``count``) and the texts to score (``uses``)."""
    return [zeroifnull(F.sum(name)).alias(name) for name in ("count", "uses")]


def _build_counters(grams: DataFrame) -> DataFrame:
    """Build the bit counts (``seen``) for each ``byte`` after a ``context`` of ``order`` bytes."""
    width = 8 * CONTEXT_BYTES
    context = expr(f"shiftright(gram & {2**width - 1}, {width} - 8 * order)").alias(
        "context"
    )
    return (
        grams.withColumn("order", explode(lit(list(range(CONTEXT_BYTES + 1)))))
        .groupBy("order", context, shiftright("gram", width).alias("byte"))
        .agg(*_totals())
        .repartition("order", "context")
        .sortWithinPartitions("order", "context", "byte")
        .mapInArrow(_count_bits, _COUNTERS_SCHEMA)
    )


def _count_bits(batches: Batches) -> Batches:
    for rows in _rebatch_by_context(batches):
        counts = count_bits(
            _context_keys(rows), rows["byte"].to_numpy(), rows["count"].to_numpy()
        )
        buffer = pa.py_buffer(counts)
        packed = pa.Array.from_buffers(
            pa.binary(counts[0].nbytes), len(rows), [None, buffer]
        )
        yield rows.append_column("seen", packed.cast(pa.binary()))


def _rebatch_by_context(batches: Batches) -> Batches:
    """Rebatch sorted rows so that no context spans batches. A context has at most 256 rows."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        contexts = _context_keys(rows)
        last_context_start = int(contexts.searchsorted(contexts[-1]))
        pending = [rows[last_context_start:]]
        if last_context_start:
            yield rows[:last_context_start]
    yield from pending


def _context_keys(rows: pa.RecordBatch) -> np.ndarray:
    return (
        rows["order"].to_numpy().astype(np.int64) << GRAM_BITS
        | rows["context"].to_numpy()
    )


def _grams_with_counters(counters: DataFrame) -> DataFrame:
    """Join each n-gram to its bit counts for every context order, concatenated in ``seen``.

    Each join extends the context by one byte, so no join key has more than 256 rows.
    """
    rows = counters.where("order = 0")
    for order in range(1, CONTEXT_BYTES + 1):
        lower_df = rows.select(
            col("context").alias("end"), "byte", col("seen").alias("lower")
        )
        rows = (
            counters.where(col("order") == order)
            .withColumn("end", shiftright("context", 8))
            .join(lower_df.hint("merge"), ["end", "byte"])
            .select(
                "context",
                "byte",
                "count",
                "uses",
                concat("lower", "seen").alias("seen"),
            )
        )
    gram = shiftleft("byte", 8 * CONTEXT_BYTES) + col("context")
    return rows.select(gram.alias("gram"), "count", "uses", "seen")


def _fit_parameters(grams: DataFrame, num_distinct: int) -> np.ndarray:
    """Fit and average mixer and map parameters over shards of the ``num_distinct`` n-grams."""
    if not num_distinct:
        return initial_parameters()
    shard = pmod(xxhash64("gram"), lit(math.ceil(num_distinct / _GRAMS_PER_SHARD)))
    num_partitions = get_shuffle_partitions(grams.sparkSession)
    shards = grams.withColumn("shard", shard).repartition(num_partitions, "shard")
    shard_parameters = shards.groupBy("shard").applyInArrow(
        _learn, "place bigint, value float"
    )
    # Staging the means truncates the lineage, which frees the wide upstream shuffles.
    means = staged(shard_parameters.groupBy("place").agg(avg("value").alias("value")))
    return means.toArrow().sort_by("place")["value"].to_numpy().astype(np.float32)


def _learn(shard: pa.Table) -> pa.Table:
    bit_counts = np.concatenate(
        [_unpack_bit_counts(chunk) for chunk in shard["seen"].chunks]
    )
    parameters = train_online(
        bit_counts, _as_uint64(shard["gram"]), shard["count"].to_numpy()
    )
    return pa.table({"place": np.arange(len(parameters)), "value": parameters})


def _compute_gram_costs(batches: Batches, parameters: np.ndarray) -> Batches:
    for batch in batches:
        costs = code_lengths(
            _as_uint64(batch["gram"]), _unpack_bit_counts(batch["seen"]), parameters
        )
        steps = np.rint(costs * _STEPS_PER_BIT).astype(np.int64)
        yield batch.select(["gram", "uses"]).append_column("steps", pa.array(steps))


def _unpack_bit_counts(packed: pa.Array) -> np.ndarray:
    return byte_view(packed)[0].view(np.float32).reshape(-1, CONTEXT_BYTES + 1, 8, 2)


def _as_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)
