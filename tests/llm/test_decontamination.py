"""Test winnowing-based decontamination against a brute-force n-gram search."""

import re
from collections import Counter, defaultdict

import pytest

from hotleg.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    make_overlapping_documents,
    make_random_text,
    with_conflicting_columns,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_expected(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    expected = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for size in range(1, 11):
            for start in range(len(words) - size + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    item_ids.update(map(str, matched_ids - {None}))
        expected[
            doc_id,
            len(words),
            tuple(sorted(hit_positions)),
            tuple(sorted(item_ids)),
            bool(hit_positions),
        ] += 1
    return expected


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


@pytest.mark.parametrize("plans", ["spark", "large_scale_plans"])
def test_hits_match_brute_force(request, spark, plans):
    request.getfixturevalue(plans)
    overlapping_docs = make_overlapping_documents(7, 90)
    rows = overlapping_docs[:80] + make_edge_case_documents()
    items = overlapping_docs[80:] + [
        (2, "AB, ab; " * 9),
        (2, "1234"),
        (10, "kaka-lo mi"),
        (11, "テキスト 😀"),
    ]
    items += [
        (None, make_random_text(5, 12)),
        (12, None),
        (13, "?!"),
        (14, make_random_text(1, 9)),
        (14, make_random_text(1, 9)),
    ]
    actual = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).collect()
    assert 20 < sum(row.contaminated for row in actual) < len(rows)
    assert compute_expected(rows, items) == Counter(
        (r.doc_id, r.n_words, tuple(r.hit_words), tuple(r.item_ids), r.contaminated)
        for r in actual
    )


def test_drops_document_with_ten_word_overlap_but_not_nine(spark):
    item_words = make_random_text(3, 30).split()
    rows = [
        (1, " ".join(item_words[5:15])),
        (1, " ".join(item_words[5:14])),
        (None, None),
        (None, None),
    ]
    docs = make_documents_df(spark, rows)
    clean_df = drop_contaminated(
        docs, make_benchmark_df(spark, [(1, " ".join(item_words))])
    )
    assert clean_df.columns == docs.columns
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(rows[1:])


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "a")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
