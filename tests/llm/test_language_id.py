"""Test GRU gradients, and language identification on held-out and edge-case documents."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hotleg.llm import gru
from hotleg.llm.arrays import byte_view
from hotleg.llm.jobs import document_languages
from hotleg.llm.language_id import drop_unidentified, fit_languages, identify_languages
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
)

# Two synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {"xa": ("abc", "def", "gh"), "xb": ("cba", "fed", "hg")}
LABELLED_SCHEMA = "text string, lang string"


def make_training_examples():
    rows = [
        (make_random_text(seed, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(30)
    ]
    return rows + [(None, "xc"), ("123", "xd"), ("unlabelled", None)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        spark.createDataFrame(make_training_examples(), LABELLED_SCHEMA), updates=60
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = gru.Weights(
        *(param.astype(float) for param in gru.initial_weights(4, 3, rng))
    )
    symbols, labels = gru.make_windows(
        *byte_view(pa.array(["abcabcab", "ba", "cabé"])), 6
    )

    def compute_loss(perturbed_weights):
        label_probs = gru.predict_proba(perturbed_weights, symbols)[
            labels, :, np.arange(len(labels))
        ]
        return -np.log(label_probs[symbols.T != gru.PADDING]).mean()

    for name, gradient in (
        gru.compute_gradients(weights, symbols, labels)._asdict().items()
    ):
        delta = rng.normal(0, 1e-6, gradient.shape)
        weights_plus, weights_minus = (
            weights._replace(**{name: getattr(weights, name) + d})
            for d in (delta, -delta)
        )
        assert (
            compute_loss(weights_plus) - compute_loss(weights_minus)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labelled_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = (
        document_languages(spark, sample_dir)
        .join(labelled_df, "doc_id")
        .where("held_out")
        .collect()
    )
    assert len(rows) > 200
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.97


def test_prediction_uses_full_text_not_just_prefix(model):
    text = f"{make_random_text(100, 3_000, SYLLABLES['xa'])} {make_random_text(101, 9_000, SYLLABLES['xb'])}"
    assert model.languages == ("xa", "xb")
    assert model.pooled(pa.array([text]))[0] == pytest.approx([0.25, 0.75], abs=0.05)


def test_training_is_invariant_to_row_order_and_duplicates(spark):
    training_dfs = [
        spark.createDataFrame(rows, LABELLED_SCHEMA)
        for rows in (make_training_examples(), make_training_examples()[::-1] * 2)
    ]
    first_model, second_model = (fit_languages(df, updates=2) for df in training_dfs)
    assert all(map(np.array_equal, first_model.weights, second_model.weights))


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = make_edge_case_documents()
    rows_with_letters = [row for row in rows if any(map(str.isalpha, row[1] or ""))]
    docs = make_documents_df(spark, rows)
    predictions = identify_languages(docs, model).collect()
    assert Counter(
        (r.doc_id, r.lang_pred != "und", 0 < r.score <= 1) for r in predictions
    ) == Counter(
        (row[0], row in rows_with_letters, row in rows_with_letters) for row in rows
    )
    identified_df = drop_unidentified(docs, model)
    assert identified_df.columns == docs.columns
    assert Counter(row[:2] for row in identified_df.collect()) == Counter(
        rows_with_letters
    )


def test_drops_low_confidence_documents(spark, model):
    monolingual_text = make_random_text(102, 200, SYLLABLES["xa"])
    docs = make_documents_df(
        spark,
        [
            (1, monolingual_text),
            (2, f"{monolingual_text} {make_random_text(103, 200, SYLLABLES['xb'])}"),
        ],
    )
    assert [
        row.doc_id for row in drop_unidentified(docs, model, min_score=0.7).collect()
    ] == [1]


def test_handles_unlabelled_training_data_and_empty_input(spark, model):
    untrained_model = fit_languages(
        spark.createDataFrame([("text", None)], LABELLED_SCHEMA)
    )
    assert identify_languages(
        make_documents_df(spark, [(1, "text")]), untrained_model
    ).first() == (1, "und", 0.0)
    assert identify_languages(make_documents_df(spark, []), model).count() == 0
