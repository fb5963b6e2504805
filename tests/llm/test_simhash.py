"""Tests for SimHash near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from hotleg.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    find_near_duplicates,
    find_similarity_edges,
)
from tests.llm.corpus import (
    by_id,
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
)

ALL_BITS = 2**64 - 1


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def group_by_hamming_distance(fingerprints, radius=3):
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        (p for p in pairs if ((p[0] ^ p[1]) & ALL_BITS).bit_count() <= radius),
    )


def test_components_match_brute_force(spark, large_scale_plans):
    rows = make_edge_case_documents() + [(1, "one"), (2, "One two")]
    rows += [
        (10 + n, f"{make_random_text(n % 4, 300)} {make_random_text(100 + n, n % 7)}")
        for n in range(60)
    ]
    fingerprints = {text: fingerprint(text) for _, text in rows}
    components = group_by_hamming_distance(fingerprints.values())
    min_doc_ids = {
        components[fingerprints[text]]: doc_id
        for doc_id, text in sorted(rows, key=by_id, reverse=True)
    }
    assert max(map(len, components.values())) > 3

    actual = find_near_duplicates(make_documents_df(spark, rows)).collect()
    assert Counter(
        (r.doc_id, r.fingerprint & ALL_BITS, r.component_id) for r in actual
    ) == Counter(
        (doc_id, fingerprints[text], min_doc_ids[components[fingerprints[text]]])
        for doc_id, text in rows
    )


@pytest.mark.parametrize(("bucket_rows", "tile_rows"), [(10_000, 1_000), (50, 4)])
def test_bucketing_and_tiling_preserve_connected_components(
    spark, bucket_rows, tile_rows
):
    rng = random.Random(0)
    fingerprints = [0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(60))]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(((rng.choice(fingerprints) + 2**63) ^ flip_mask) - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in set(fingerprints)], "fingerprint bigint"
    )
    edges = find_similarity_edges(fingerprints_df, 3, bucket_rows, tile_rows).collect()
    assert find_connected_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints
    )


@pytest.mark.parametrize("buckets", [1, 2, 10**4, 10**7])
def test_any_three_bits_are_excluded_by_at_least_one_mask(buckets):
    masks = bucket_masks(3, buckets)
    for bits in combinations(range(64), 3):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


def test_deduplication_keeps_one_full_row_per_component(spark):
    rows = [
        (2, "A b c d"),
        (2, "A b c d"),
        (5, "a B c\nd"),
        (None, "other"),
        (7, None),
        (8, ""),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[0], rows[3], rows[4]]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0
