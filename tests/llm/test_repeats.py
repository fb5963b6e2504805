"""Tests for byte- and word-level substring deduplication against a brute-force reference."""

from collections import Counter
from itertools import groupby

import pytest

from hotleg.llm.repeats import ANCHOR_ROWS, SHARD_BYTES
from hotleg.llm.substring_dedup import remove_repeated_words
from hotleg.llm.suffix_dedup import remove_repeated_bytes
from hotleg.session import BROADCAST_ROWS, session_settings
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    make_overlapping_documents,
    make_random_text,
)

# Low enough to create many shards and trigger skew handling for some anchors but not others.
LOW_THRESHOLD_SETTINGS = {
    ANCHOR_ROWS.setting: 12,
    SHARD_BYTES.setting: 20_000,
    BROADCAST_ROWS.setting: 40,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
}


def make_corpus():
    periodic_text = "xyz" * 3_000
    repetitive_docs = [
        (9100, periodic_text),
        (9101, periodic_text[1:] + "!"),
        (9102, f"<{'q' * 101}>"),
    ]
    return (
        make_overlapping_documents(11, 120)
        + make_edge_case_documents()
        + repetitive_docs
    )


def build_expected_result(tokens, removed):
    spans = [
        list(span)
        for is_removed, span in groupby(range(len(tokens)), removed.__contains__)
        if is_removed
    ]
    retained = [token for i, token in enumerate(tokens) if i not in removed]
    return len(tokens), tuple((span[0], span[-1] + 1) for span in spans), retained


def remove_repeated_bytes_locally(rows, size):
    seen, results = set(), {}
    for doc_id, text in sorted(dict.fromkeys(rows), key=lambda row: row[0] or 0):
        data, removed = (text or "").encode(), set()
        for start in range(len(data) - size + 1) if doc_id is not None else []:
            if data[start : start + size] in seen:
                removed.update(range(start, start + size))
            seen.add(data[start : start + size])
        length, spans, retained = build_expected_result(data, removed)
        results[doc_id, text] = (doc_id, length, spans, bytes(retained))
    return Counter(results[row] for row in rows)


def remove_repeated_words_locally(rows, size):
    first_doc_by_ngram, results = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: row[0] or 0):
        words = (text or "").encode().split()
        removed = set()
        for start in range(len(words) - size + 1) if doc_id is not None else []:
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + size]), doc_id
                )
                < doc_id
            ):
                removed.update(range(start, start + size))
        length, spans, retained = build_expected_result(words, removed)
        results[doc_id, length, spans, b" ".join(retained).decode()] += 1
    return results


def collect_results(result_df):
    rows = result_df.collect()
    return Counter(
        (doc_id, size, tuple(map(tuple, spans)), retained)
        for doc_id, size, spans, retained in rows
    )


def test_repeated_bytes_match_brute_force(spark):
    rows = make_corpus()
    with session_settings(spark, LOW_THRESHOLD_SETTINGS):
        actual = collect_results(remove_repeated_bytes(make_documents_df(spark, rows)))
    # A hash breaks the tie between the two texts that share an ID, so accept either order.
    assert actual in (
        remove_repeated_bytes_locally(rows, 100),
        remove_repeated_bytes_locally(rows[::-1], 100),
    )


def test_repeated_words_match_brute_force(spark):
    rows = make_corpus() + [(9200, "ab " * 30), (9201, "ab " * 12)]
    with session_settings(spark, LOW_THRESHOLD_SETTINGS):
        actual = collect_results(remove_repeated_words(make_documents_df(spark, rows)))
    assert actual == remove_repeated_words_locally(rows, 13)


def test_short_windows(spark):
    rows = [(i, make_random_text(i, i)) for i in range(40)]
    docs_df = make_documents_df(spark, rows)
    assert collect_results(
        remove_repeated_bytes(docs_df, 9)
    ) == remove_repeated_bytes_locally(rows, 9)
    assert collect_results(
        remove_repeated_words(docs_df, 2)
    ) == remove_repeated_words_locally(rows, 2)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(make_documents_df(spark, [])).count() == 0
