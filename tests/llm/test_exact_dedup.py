"""Test exact deduplication against a pure-Python group-by."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from hotleg.llm.exact_dedup import drop_exact_duplicates, find_duplicates
from tests.llm.corpus import (
    by_id,
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
)


def compute_expected(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(rows, key=by_id):
        ids_by_text[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    return Counter(
        (
            doc_id,
            ids[0],
            len(ids),
            index == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for index, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize("ranges", [1, 13])
def test_duplicate_groups_are_independent_of_range_partitioning(spark, ranges):
    common_prefix = "the same long opening line of many documents "
    rows = make_edge_case_documents() + [
        (n, f"one\t{' ' * (n % 3)}text") for n in range(5, 200)
    ]
    rows += [
        (200 + n, common_prefix + make_random_text(n % 150, 5)) for n in range(300)
    ]
    actual = find_duplicates(make_documents_df(spark, rows), ranges).drop("identity")
    assert Counter(map(tuple, actual.collect())) == compute_expected(rows)


def test_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (3, "a b"),
        (2, "a\nb"),
        (2, "a\nb"),
        (None, "a b"),
        (4, "a b "),
        (None, None),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[1], rows[4], rows[5]]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).count() == 0
