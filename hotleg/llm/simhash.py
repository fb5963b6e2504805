"""Cluster near-duplicate documents using SimHash and an exact Hamming distance search.

Distinct fingerprints are grouped into tiles by popcount, and each pair of tiles is compared with
vectorised XOR and bit counts. The popcount difference is a lower bound on the Hamming distance, so
tile pairs whose popcounts differ by more than the radius are pruned.

Pruning alone is still quadratic. A large corpus is therefore first bucketed by several subsets of
the fingerprint bits, so that any pair within the radius shares a bucket (Manku, Jain and Das Sarma,
"Detecting Near-Duplicates for Web Crawling", 2007). No match is missed at any corpus size.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from hotleg.llm.arrays import sizes_to_parent_indices, concat_ranges, make_text_udf
from hotleg.llm.documents import (
    ID,
    DOCUMENT_KEY,
    document_key,
    keep_documents,
    text_or_empty,
)
from hotleg.llm.words import LOWER_CASE, Words
from hotleg.operators.components import connected_components
from hotleg.operators.joins import skew_join
from hotleg.session import get_shuffle_partitions
from hotleg.sources.storage import staged

FINGERPRINT = "fingerprint"
_BITS = 64
_SEED = 42
_CELLS_PER_BATCH = 2**15


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Transitively cluster documents whose fingerprints differ in at most ``radius`` bits.

    A fingerprint bit is set if it is set in the XXH64 of more than half of the full text's shingles.
    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts
    as one shingle; a null or blank text has fingerprint 0 and is matched like any other. Null ids
    sort last, and duplicate rows get the same result. Other columns are ignored, and empty input
    gives an empty result.

    Returns:
        One row per input row: ``doc_id``, ``fingerprint`` as a signed bigint, ``component_id`` (the
        cluster's minimum id), ``kept`` (whether this is that document) and its key, ``identity``.
    """
    fingerprint_udf = make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )
    doc_fingerprints = staged(
        docs.select(document_key(), fingerprint_udf(text_or_empty()).alias(FINGERPRINT))
    )
    fingerprints = staged(
        doc_fingerprints.groupBy(FINGERPRINT).agg(
            F.min(DOCUMENT_KEY).alias("first"), count("*").alias("rows")
        )
    )
    roots = connected_components(find_similarity_edges(fingerprints, radius)).toDF(
        FINGERPRINT, "root"
    )
    with_roots = fingerprints.join(roots, FINGERPRINT, "left").withColumn(
        "root", coalesce("root", FINGERPRINT)
    )
    clusters = with_roots.groupBy("root").agg(
        F.min("first").alias("keeper"),
        count("*").alias("members"),
        F.sum("rows").alias("size"),
    )
    clusters = staged(clusters.where(col("size") > 1))
    clustered = skew_join(
        with_roots, clusters, ["root"], "members", spread_by=FINGERPRINT
    )
    canonical_keys = staged(
        clustered.where(col("size") > 1).select(FINGERPRINT, "rows", "keeper")
    )

    canonical_key = coalesce("keeper", DOCUMENT_KEY)
    return skew_join(
        doc_fingerprints, canonical_keys, [FINGERPRINT], "rows", spread_by=DOCUMENT_KEY
    ).select(
        col(DOCUMENT_KEY)[ID].alias(ID),
        FINGERPRINT,
        canonical_key[ID].alias("component_id"),
        (canonical_key == col(DOCUMENT_KEY)).alias("kept"),
        DOCUMENT_KEY,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` cluster, with all its columns unchanged."""
    return keep_documents(
        docs, find_near_duplicates(docs, shingle_words, radius).where("kept")
    )


def find_similarity_edges(
    fingerprints: DataFrame,
    radius: int,
    bucket_rows: int = 16_384,
    tile_rows: int = 2_048,
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within the radius.

    Args:
        fingerprints: a materialised DataFrame with unique values in its ``fingerprint`` column.
        bucket_rows: the mean bucket size. A skewed bucket is simply split into more tiles.
        tile_rows: the approximate maximum tile size, which bounds memory use per comparison.
    """
    tiles = staged(_build_tiles(fingerprints, radius, bucket_rows, tile_rows))
    candidate_popcount = explode(sequence("tile.ones", col("tile.ones") + radius))
    candidate_tiles = tiles.select(
        col("tile").alias("partner"), "tile.bucket", "tile.ones"
    )
    return (
        tiles.select("tile", "tile.bucket", candidate_popcount.alias("ones"))
        .join(candidate_tiles, ["bucket", "ones"])
        .where(col("tile") <= col("partner"))
        .join(tiles, "tile")
        .join(tiles.toDF("partner", "others"), "partner")
        .repartition(
            get_shuffle_partitions(fingerprints.sparkSession), "tile", "partner"
        )
        .select("members", "others")
        .mapInArrow(partial(_compare_tiles, radius=radius), "node bigint, root bigint")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(texts, LOWER_CASE)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = sizes_to_parent_indices(shingle_counts)
    starts = concat_ranges(words.firsts[:-1], shingle_counts)
    ends = np.minimum(starts + shingle_words, words.firsts[1:][text_indices])
    raw = words.data.tobytes()
    spans = zip(words.bounds[starts].tolist(), (words.bounds[ends] - 1).tolist())
    hashes = np.array(
        [xxh64_intdigest(raw[start:end], _SEED) for start, end in spans], "<u8"
    )

    # Deriving bit counts from a histogram of each byte takes 8 passes instead of 64.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def bucket_masks(radius: int, num_buckets: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within the radius match under one.

    The differing bits affect at most ``radius`` blocks, so some combination of the remaining blocks
    matches exactly. Uses the fewest blocks that leave enough bits to fill the buckets evenly.
    """
    if num_buckets == 1 or radius >= _BITS:
        return [0]
    num_blocks = radius + 1
    while (
        num_blocks < _BITS
        and 2 ** (_BITS * (num_blocks - radius) // num_blocks) < 16 * num_buckets
    ):
        num_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(block, _BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_tiles(
    fingerprints: DataFrame, radius: int, bucket_rows: int, tile_rows: int
) -> DataFrame:
    """Group fingerprints into ``(tile, members)`` rows, keyed by bucket, popcount and salt."""
    num_buckets = max(1, math.ceil(fingerprints.count() / bucket_rows))
    bucket_ids = [
        pmod(xxhash64(col(FINGERPRINT).bitwiseAND(mask)), lit(num_buckets))
        + i * num_buckets
        for i, mask in enumerate(bucket_masks(radius, num_buckets))
    ]
    bucketed = fingerprints.select(
        FINGERPRINT,
        explode(array(*bucket_ids)).alias("bucket"),
        bit_count(FINGERPRINT).alias("ones"),
    )
    group_keys = ["bucket", "ones"]
    skewed_groups = staged(
        bucketed.groupBy(*group_keys).count().where(col("count") > tile_rows)
    )
    num_salts = coalesce(ceil(col("count") / tile_rows), lit(1))
    tile = struct(*group_keys, pmod(xxhash64(FINGERPRINT), num_salts).alias("part"))
    return (
        skew_join(bucketed, skewed_groups, group_keys, "count", spread_by=FINGERPRINT)
        .groupBy(tile.alias("tile"))
        .agg(collect_list(FINGERPRINT).alias("members"))
    )


def _compare_tiles(
    pairs: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in pairs:
        for left, right in zip(*batch.columns):
            edges = _close_pairs(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )
            if edges.size:
                yield pa.record_batch(list(_to_star_edges(edges)), ["node", "root"])


def _close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return the pairs of distinct fingerprints within the radius as a ``(2, n)`` array."""
    matches = []
    chunk_rows = max(1, _CELLS_PER_BATCH // len(right))
    for start in range(0, len(left), chunk_rows):
        chunk = left[start : start + chunk_rows]
        distances = np.bitwise_count((chunk[:, None] ^ right).view(np.uint64))
        rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
        matches.append([chunk[rows], right[columns]])
    edges = np.hstack(matches)
    return edges[:, edges[0] != edges[1]]


def _to_star_edges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link each node to its component's minimum, reducing dense clusters to one edge per node."""
    nodes, edges = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while np.not_equal(*(edge_roots := roots[edges])).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return nodes, nodes[roots]
