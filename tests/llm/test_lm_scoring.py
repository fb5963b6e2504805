"""Tests for the context-mixing language model and the unigram baseline."""

import math
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hotleg.llm import context_mixing
from hotleg.llm.lm_scoring import score_documents
from hotleg.session import BROADCAST_ROWS, session_settings
from tests.llm.corpus import (
    by_id,
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
)


def bit_contexts(gram):
    """Return ((byte context, bit prefix), bit) for each context order and bit position."""
    *history, byte = int(gram).to_bytes(6, "little")
    bits = f"{byte:08b}"
    contexts = [bytes(history[5 - order :]) for order in range(6)]
    return [((context, bits[:i]), bits[i]) for context in contexts for i in range(8)]


def lookup_context_counts(ngrams, context_counts):
    counts = [
        context_counts[key, bit]
        for gram in ngrams
        for key, _ in bit_contexts(gram)
        for bit in "01"
    ]
    return np.array(counts, np.float32).reshape(-1, 6, 8, 2)


def train_local_model(texts):
    ngrams, counts = np.unique(
        context_mixing.extract_ngrams(pa.array(texts))[0], return_counts=True
    )
    context_counts = Counter()
    for gram, count in zip(ngrams, counts.tolist()):
        context_counts.update(dict.fromkeys(bit_contexts(gram), count))
    return context_counts, context_mixing.train_online(
        lookup_context_counts(ngrams, context_counts), ngrams, counts
    )


def code_lengths(ngrams, context_counts, parameters):
    ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return context_mixing.code_lengths(
        ngrams, lookup_context_counts(ngrams, context_counts), parameters
    )[inverse]


def bits_per_byte(text, context_counts, parameters):
    ngrams, _ = context_mixing.extract_ngrams(pa.array([text]))
    return code_lengths(ngrams, context_counts, parameters).mean()


@pytest.fixture(scope="module")
def model():
    return train_local_model([make_random_text(seed, 300) for seed in range(20)])


@pytest.mark.parametrize("context", [b"kalom", b"\xff" * 5, b"never"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)]
    bit_costs = code_lengths(np.array(ngrams, np.uint64), *model)
    assert (2**-bit_costs).sum() == pytest.approx(1, abs=1e-4)


def test_online_training_reduces_bits_per_byte_on_held_out_text(model):
    context_counts, trained_params = model
    text = make_random_text(99, 500)
    untrained_bpb = bits_per_byte(
        text, context_counts, context_mixing.initial_parameters()
    )
    assert bits_per_byte(text, context_counts, trained_params) < untrained_bpb < 2
    assert bits_per_byte(text[::-1], context_counts, trained_params) > 3 * untrained_bpb


def test_scores_match_local_reference(spark):
    train_rows = make_edge_case_documents() + [
        (i, make_random_text(i, 200)) for i in range(10)
    ]
    rows = train_rows + [
        (20, "words that were never seen"),
        (21, make_random_text(50, 80).title()),
    ]
    tokens_by_text = {
        text: [*(text or "").encode().lower().split(), None] for _, text in rows
    }
    counts = Counter(token for _, text in train_rows for token in tokens_by_text[text])
    total = counts.total()
    model = train_local_model([text or "" for _, text in train_rows])

    def build_expected_row(doc_id, text):
        tokens = tokens_by_text[text]
        num_bytes = len((text or "").encode()) + 1
        unigram_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        bpb = bits_per_byte(text or "", *model)
        # The job rounds each byte's cost to 1/256 of a bit.
        return (
            *(doc_id, len(tokens), sum(token in counts for token in tokens), total),
            pytest.approx(unigram_score),
            pytest.approx(-bpb * num_bytes * math.log10(2), abs=num_bytes / 1000),
            pytest.approx(bpb, abs=1 / 500),
        )

    def sort_results(results):
        return sorted(results, key=lambda row: (by_id(row), row[1]))

    with session_settings(spark, {BROADCAST_ROWS.setting: 30}):
        actual = score_documents(
            make_documents_df(spark, rows), make_documents_df(spark, train_rows)
        ).collect()
    assert sort_results(map(tuple, actual)) == sort_results(
        build_expected_row(*row) for row in rows
    )


def test_unseen_context_has_zero_counts_in_large_model(spark):
    # Synthetic data: train on random letters and score shuffled digits.
    rng = random.Random(0)
    train_rows = [(0, "".join(rng.choices(string.ascii_lowercase, k=60_000)))]
    rows = [(i, "#" + "".join(rng.sample(string.digits * 5, 50))) for i in range(20)]
    actual = score_documents(
        make_documents_df(spark, rows), make_documents_df(spark, train_rows)
    ).collect()
    # Only the order-0 context of each digit was seen in training, so shuffling cannot affect scores.
    assert [row.score for row in actual] == [actual[0].score] * len(rows)


def test_scores_are_independent_of_join_strategy_and_other_documents(spark):
    train_df = make_documents_df(
        spark, [(i, make_random_text(i, 100)) for i in range(5)]
    )
    rows = [(i, make_random_text(i, 100)) for i in range(3, 12)]
    settings = {
        BROADCAST_ROWS.setting: 0,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with session_settings(spark, settings):
        join_results = score_documents(
            make_documents_df(spark, rows), train_df
        ).collect()
    broadcast_results = score_documents(
        make_documents_df(spark, rows[:4]), train_df
    ).collect()
    assert [row.score for row in sorted(join_results)[:4]] == [
        row.score for row in sorted(broadcast_results)
    ]


def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    (row,) = score_documents(make_documents_df(spark, [(1, "a b")]), empty_df).collect()
    assert row[:5] + row[6:] == (1, 3, 0, 0, 0.0, 8.0)
    assert score_documents(empty_df, empty_df).count() == 0
