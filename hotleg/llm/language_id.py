"""Language identification with a byte-level bidirectional recurrent network.

The network is trained on a bounded sample of labelled documents. Inference runs map-side and
classifies every byte of every text; a document's probabilities are the mean over its bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from hotleg.llm import gru
from hotleg.llm.arrays import byte_view, struct_array, make_text_udf
from hotleg.llm.documents import TEXT, document_id, text_or_empty

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_WINDOW_BYTES = 64
_SNIPPET_BYTES = 4 * _WINDOW_BYTES
_WINDOWS_PER_BATCH = 768


@dataclass(frozen=True)
class LanguageModel:
    """Network weights and their output language labels. ``languages`` is empty if untrained."""

    languages: tuple[str, ...] = ()
    weights: gru.Weights | None = None

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, mean-pooled over all its bytes."""
        data, offsets = byte_view(texts)
        symbols, text_indices = gru.make_windows(data, offsets, _WINDOW_BYTES)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            probs = gru.predict_proba(
                self.weights, symbols[:, batch].astype(np.intp, order="C")
            )
            np.add.at(totals, text_indices[batch], probs.sum(axis=1).T)
        return totals / np.maximum(np.diff(offsets), 1)[:, None]

    def verdict(self, text: Column) -> Column:
        """Return a struct of the top language (``lang_pred``) and its probability (``score``)."""
        unknown = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        if not self.languages:
            return unknown
        predict_udf = make_text_udf(self._likeliest, "lang_pred string, score double")
        return when(text.rlike(_LETTER), predict_udf(text)).otherwise(unknown)

    def _likeliest(self, texts: pa.Array) -> pa.Array:
        probs = self.pooled(texts)
        labels = pa.array(self.languages).take(probs.argmax(axis=1))
        return struct_array(
            lang_pred=labels, score=probs.max(axis=1).round(5).clip(0, 1)
        )


def fit_languages(
    labelled_df: DataFrame,
    label_col: str = "lang",
    sample_rows: int = 12_000,
    max_languages: int = 256,
    hidden_size: int = 16,
    updates: int = 200,
) -> LanguageModel:
    """Train the network on a stratified sample, reading only the ``text`` and label columns.

    Rows with a null label or no letters are skipped, and duplicates count once. Sampling is based
    on text hashes, so the model is independent of row order and partitioning.

    Args:
        sample_rows: maximum sample size, split evenly across languages where they have enough
            rows. A 256-byte snippet is collected from each row at an offset derived from its hash.
        max_languages: number of most frequent labels to train on.
        hidden_size: size of the hidden state in each direction.
        updates: number of gradient steps.
    """
    df = labelled_df.select(
        col(label_col).cast("string").alias("label"), text_or_empty()
    )
    df = df.where(col("label").isNotNull())
    counts = (
        df.groupBy("label").count().orderBy(desc("count"), "label").take(max_languages)
    )
    if not counts:
        return LanguageModel()
    fractions = map_from_arrays(
        lit([label for label, _ in counts]),
        lit([sample_rows / len(counts) / count for _, count in counts]),
    )
    uniform_hash = pmod(xxhash64(TEXT), lit(2**53)) / 2**53
    n_offsets = greatest(octet_length(TEXT) - _SNIPPET_BYTES + 1, lit(1))
    start = pmod(F.hash(TEXT), n_offsets) + 1
    snippet = col(TEXT).cast("binary").substr(start, lit(_SNIPPET_BYTES))
    sample = (
        df.where((uniform_hash < fractions[col("label")]) & col(TEXT).rlike(_LETTER))
        .select("label", snippet.alias("snippet"))
        .distinct()
        .orderBy(xxhash64("snippet"), "label")
        .take(sample_rows)
    )
    if not sample:
        return LanguageModel()
    languages, labels = np.unique([row.label for row in sample], return_inverse=True)
    snippets = pa.array([bytes(row.snippet) for row in sample], pa.binary())
    symbols, text_indices = gru.make_windows(*byte_view(snippets), _WINDOW_BYTES)
    weights = gru.train(symbols, labels[text_indices], hidden_size, updates)
    return LanguageModel(tuple(languages.tolist()), weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language using only its full text.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model is
    untrained. Ties are broken by language name. Every input row produces an output row, even with a
    null or duplicate ID. Other columns are ignored, and empty input gives an empty result.

    Returns:
        ``doc_id``, ``lang_pred`` and ``score`` (from 0 to 1).
    """
    prediction = model.verdict(text_or_empty()).alias("verdict")
    return docs.select(document_id(), prediction).select(document_id(), "verdict.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows with an identified language scoring at least ``min_score``, with all columns."""
    score = model.verdict(text_or_empty())["score"]
    return docs.where((score > 0) & (score >= min_score))
