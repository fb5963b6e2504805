"""Test induced sorting against a naive suffix sort."""

import os
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hotleg.llm.induced_sort import MemoryBudget, sort_suffixes
from tests.llm.corpus import make_random_text


def assert_sorted(text, max_lcp, budget):
    expected_order = sorted(range(len(text)), key=lambda start: text[start:])
    prefixes = [b"", *(text[start : start + max_lcp] for start in expected_order)]
    suffix_array, lcp_array = sort_suffixes(
        np.frombuffer(text, np.uint8), max_lcp, space=budget
    )
    assert suffix_array.tolist() == expected_order
    assert lcp_array.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.text("abc", max_size=25),
    st.integers(1, 5),
    st.integers(1, 30),
    st.integers(1, 40),
)
def test_sorts_small_texts(pattern, repeats, max_lcp, batch_size):
    for last_level in (0, 1000):
        budget = MemoryBudget(batch=batch_size, last_level=last_level)
        assert_sorted((pattern * repeats + pattern[::2]).encode(), max_lcp, budget)


def fibonacci_word(steps):
    previous, current = b"b", b"a"
    for _ in range(steps):
        previous, current = current, current + previous
    return current


EDGE_CASE_TEXTS = {
    "run": b"\0" * 300,
    "period": b"\xff\0" * 200,
    "all bytes": bytes(range(256)) * 2,
    "deep recursion": fibonacci_word(15),
    "prose": make_random_text(1, 300).encode() * 3,
}


@pytest.mark.parametrize("name", EDGE_CASE_TEXTS)
@pytest.mark.parametrize("last_level", [0, 1000])
def test_sorts_edge_case_texts_when_spilling_to_disk(name, last_level):
    assert_sorted(
        EDGE_CASE_TEXTS[name],
        300,
        MemoryBudget(64, array_bytes=0, last_level=last_level),
    )


def test_peak_memory_stays_below_input_size():
    text = np.random.default_rng(0).integers(0, 4, 400_000, dtype=np.uint8)
    tracemalloc.start()
    suffix_array, _ = sort_suffixes(
        text, 100, space=MemoryBudget(1024, array_bytes=4096, last_level=1024)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < len(text)
    assert np.array_equal(np.sort(suffix_array), np.arange(len(text)))
