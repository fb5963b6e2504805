"""Exact corpus word counts and a baseline unigram model with add-one (Laplace) smoothing.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from hotleg.llm.arrays import (
    block_spans,
    list_array,
    sizes_to_parent_indices,
    struct_array,
    make_text_udf,
)
from hotleg.llm.documents import TEXT, text_or_empty
from hotleg.llm.words import LOWER_CASE, Words
from hotleg.session import BROADCAST_ROWS
from hotleg.sources.storage import staged

_LONGEST_COMMON_WORD = 64
# Each lookup rebuilds the hash table of common words, so use large blocks to amortize the cost.
_LOOKUP_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Unigrams:
    """Materialized word counts and totals for a training corpus.

    Attributes:
        ends: the number of end tokens, one per training text.
        tokens: the total number of words and end tokens.
        distinct: the number of distinct tokens.
    """

    counts: DataFrame
    ends: int
    tokens: int
    distinct: int

    @classmethod
    def of(cls, train_df: DataFrame) -> "Unigrams":
        """Build the model by counting all words in the training texts."""
        partial_counts = train_df.select(text_or_empty()).mapInArrow(
            _count_words, "word binary, count bigint"
        )
        counts = staged(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        num_words, num_distinct = counts.agg(F.sum("count"), count("*")).first()
        num_docs = train_df.count()
        return cls(
            counts, num_docs, (num_words or 0) + num_docs, num_distinct + (num_docs > 0)
        )

    def score(self, docs: DataFrame, *columns: Column) -> DataFrame:
        """Return the given columns plus ``n_tokens``, ``n_known`` and ``base_score`` for each row.

        The score is the sum of ``log10((count + 1) / (tokens + distinct + 1))`` over the tokens.
        A bounded number of the most frequent words is broadcast for a map-side lookup. Only the
        remaining words are joined to their counts, which avoids skewed join keys.
        """
        is_common = self._is_common()
        common = docs.sparkSession.sparkContext.broadcast(
            self.counts.where(is_common).toArrow().combine_chunks()
        )
        lookup_schema = "words bigint, common bigint, logs double, rare array<binary>"
        lookup_udf = make_text_udf(
            partial(_look_up_words, common=common), lookup_schema, _LOOKUP_BYTES
        )
        rows = docs.select(
            struct(*columns).alias("given"), lookup_udf(text_or_empty()).alias("found")
        )
        # Materialize the nondeterministic row IDs so that a task retry cannot reassign them.
        rows = staged(
            rows.select("given", "found.*", monotonically_increasing_id().alias("row"))
        )
        rare_word_stats = (
            rows.select("row", explode("rare").alias("word"))
            .join(self.counts.where(~is_common).hint("shuffle_hash"), "word")
            .groupBy("row")
            .agg(
                count("*").alias("known"),
                F.sum(log10(col("count") + 1)).alias("rare_logs"),
            )
        )
        num_tokens = col("words") + 1
        num_known = col("common") + zeroifnull("known") + int(self.ends > 0)
        log_count_sum = (
            col("logs") + zeroifnull("rare_logs") + math.log10(self.ends + 1)
        )
        return rows.join(rare_word_stats, "row", "left").select(
            "given.*",
            num_tokens.alias("n_tokens"),
            num_known.alias("n_known"),
            (
                log_count_sum - num_tokens * math.log10(self.tokens + self.distinct + 1)
            ).alias("base_score"),
        )

    def _is_common(self) -> Column:
        """Return a predicate matching the most frequent short words, up to the broadcast limit."""
        is_short = length("word") <= _LONGEST_COMMON_WORD
        max_rows = BROADCAST_ROWS.of(self.counts.sparkSession)
        return is_short & top_k_predicate(
            self.counts.where(is_short), "count", max_rows
        )


def top_k_predicate(rows: DataFrame, count_col: str, limit: int) -> Column:
    """Return a predicate matching at most ``limit`` rows with the highest ``count_col``."""
    bucket = floor(log2(count_col) * 8)
    for bucket_id, bucket_size in sorted(
        rows.groupBy(bucket).count().collect(), reverse=True
    ):
        limit -= bucket_size
        if limit < 0:
            return bucket > bucket_id
    return lit(True)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch[TEXT]
        words = [
            Words.of(texts[span], LOWER_CASE).spaced() for span in block_spans(texts)
        ]
        yield pa.record_batch(
            pa.chunked_array(words).value_counts().flatten(), ["word", "count"]
        )


def _look_up_words(texts: pa.Array, common: Broadcast) -> pa.Array:
    """Return each text's word count, common-word count and log-count sum, and rare words."""
    words = Words.of(texts, LOWER_CASE)
    tokens = words.spaced()
    text_indices = sizes_to_parent_indices(words.counts)
    vocab_indices = pc.index_in(tokens, common.value["word"]).fill_null(-1).to_numpy()
    log_counts = np.log10(np.append(common.value["count"].to_numpy(), 0) + 1)
    rare_counts = np.bincount(text_indices[vocab_indices < 0], minlength=len(texts))
    return struct_array(
        words=words.counts,
        common=words.counts - rare_counts,
        logs=np.bincount(text_indices, log_counts[vocab_indices], len(texts)).astype(
            float
        ),
        rare=list_array(tokens.filter(vocab_indices < 0), rare_counts),
    )
