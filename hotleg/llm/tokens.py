"""Byte-level BPE encoding in overlapping chunks, and decoding.

Long texts are split into slightly overlapping chunks, which are pre-tokenised in parallel. A chunk
may start inside a pre-token, so its first boundaries can be wrong. Once two scans share a boundary
they agree from there on, so the chunks are merged at that point and the pre-tokens are then
encoded. A text that fits in one chunk needs no merging and is encoded without a shuffle.
"""

from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    length,
    octet_length,
    struct,
)

from hotleg.llm.arrays import (
    binary_array,
    iter_blocks,
    sizes_to_offsets,
    byte_view,
    list_array,
)
from hotleg.llm.bpe import PieceEncoder, Vocabulary, build_merge_table
from hotleg.llm.documents import (
    ID,
    DOCUMENT_KEY,
    TEXT,
    document_id,
    document_key,
    text_or_empty,
)
from hotleg.session import get_shuffle_partitions

IDS = "ids"
_BLOCK_BYTES = 2**19
# A chunk's last boundaries are unreliable because the pattern may need text beyond its end.
_UNSTABLE_BOUNDARIES = 2

Batches = Iterator[pa.RecordBatch]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 2**15,
    overlap_chars: int = 256,
) -> DataFrame:
    """Encode full texts without special tokens. Token ids do not depend on the chunk sizes.

    A null or empty text produces no tokens. Every input row produces an output row, even if its id
    is null or duplicated. Other columns are ignored, and empty input gives an empty result.

    Returns:
        ``doc_id`` and ``ids``, an array of ints.
    """
    spark = docs.sparkSession
    pattern = vocabulary.pattern
    tables = spark.sparkContext.broadcast(
        (dict(vocabulary.ranks), build_merge_table(vocabulary.ranks))
    )
    schema = f"{ID} bigint, {IDS} array<int>"
    # Counting characters scans the text; checking the byte length first usually avoids that.
    is_long = (octet_length(text_or_empty()) > chunk_chars) & (
        length(text_or_empty()) > chunk_chars
    )
    short_docs = docs.where(~is_long).select(document_id(), text_or_empty())

    long_docs = docs.where(is_long).select(document_key(), text_or_empty())
    split_chunks = partial(_split_into_chunks, size=chunk_chars, overlap=overlap_chars)
    chunks = long_docs.mapInArrow(
        split_chunks, f"{long_docs.schema.toDDL()}, start int"
    )
    chunks = chunks.repartition(get_shuffle_partitions(spark), DOCUMENT_KEY, "start")
    scanned = chunks.mapInArrow(
        partial(_scan, pattern=pattern), f"{chunks.schema.toDDL()}, lengths array<int>"
    )
    chunks_by_doc = scanned.groupBy(DOCUMENT_KEY).agg(
        collect_list(struct("start", TEXT, "lengths")).alias("chunks"),
        count_if(col("start") == 0).alias("repeats"),
    )
    return short_docs.mapInArrow(
        partial(_encode_whole, pattern=pattern, tables=tables), schema
    ).union(
        chunks_by_doc.mapInArrow(
            partial(_encode_chunked, pattern=pattern, tables=tables), schema
        )
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``decoded`` column with the concatenated bytes of the tokens in ``ids``.

    The bytes may not be valid UTF-8. Null ids and null arrays decode to empty bytes.
    An out-of-vocabulary id raises an error.
    """
    tokens: list[bytes | None] = [None] * (max(vocabulary.ranks.values()) + 1)
    for token, rank in vocabulary.ranks.items():
        tokens[rank] = token
    table = encoded.sparkSession.sparkContext.broadcast(pa.array(tokens, pa.binary()))
    df = encoded.drop("decoded")
    return df.mapInArrow(
        partial(_decode, table=table), f"{df.schema.toDDL()}, decoded binary"
    )


def merge_chunks(
    chunks: Mapping[int, tuple[str, Sequence[int]]], splitter: "regex.Pattern"
) -> list[str]:
    """Return a text's pre-tokens, given each chunk's text and pre-token lengths by start offset.

    If a chunk's boundaries have not aligned by the end of the overlap, for example inside a very
    long word, the previous scan continues until they do.
    """
    starts = sorted(chunks)
    trimmed_chunks = [
        chunks[start][0][: next_start - start] for start, next_start in pairwise(starts)
    ]
    text = "".join([*trimmed_chunks, chunks[starts[-1]][0]])
    chunk_bounds = [
        (start + sizes_to_offsets(chunks[start][1][:-_UNSTABLE_BOUNDARIES])).tolist()
        for start in starts
    ]
    bounds = [0]
    for candidates in [*chunk_bounds, [len(text)]]:
        while bounds[-1] < candidates[-1]:
            index = bisect_left(candidates, bounds[-1])
            if candidates[index] == bounds[-1]:
                bounds += candidates[index + 1 :]
            else:
                bounds.append(splitter.match(text, bounds[-1]).end())
    return [text[start:end] for start, end in pairwise(bounds)]


def _split_into_chunks(batches: Batches, size: int, overlap: int) -> Batches:
    for block in iter_blocks(batches, TEXT):
        texts = block[TEXT].to_pylist()
        positions = [
            (row, start)
            for row, text in enumerate(texts)
            for start in range(0, len(text), size)
        ]
        row_indices, starts = zip(*positions)
        yield pa.record_batch(
            {
                DOCUMENT_KEY: block[DOCUMENT_KEY].take(list(row_indices)),
                TEXT: [
                    texts[row][start : start + size + overlap]
                    for row, start in positions
                ],
                "start": pa.array(starts, pa.int32()),
            }
        )


def _scan(batches: Batches, pattern: str) -> Batches:
    splitter = regex.compile(pattern)
    for block in iter_blocks(batches, TEXT):
        lengths = [
            list(map(len, splitter.findall(text))) for text in block[TEXT].to_pylist()
        ]
        yield block.append_column("lengths", pa.array(lengths, pa.list_(pa.int32())))


def _encode_whole(batches: Batches, pattern: str, tables: Broadcast) -> Batches:
    splitter = regex.compile(pattern)
    encoder = PieceEncoder(*tables.value)
    for block in iter_blocks(batches, TEXT, _BLOCK_BYTES):
        pieces = [splitter.findall(text) for text in block[TEXT].to_pylist()]
        yield pa.record_batch({ID: block[ID], IDS: list_array(*encoder.encode(pieces))})


def _encode_chunked(batches: Batches, pattern: str, tables: Broadcast) -> Batches:
    splitter = regex.compile(pattern)
    encoder = PieceEncoder(*tables.value)
    for batch in batches:
        for row, (chunk_list, num_copies) in enumerate(
            zip(batch["chunks"], batch["repeats"].to_pylist())
        ):
            chunks = {
                start.as_py(): (text.as_py(), lengths.values.to_numpy())
                for start, text, lengths in zip(*chunk_list.values.flatten())
            }
            ids = list_array(*encoder.encode([merge_chunks(chunks, splitter)]))
            result = pa.record_batch(
                {ID: batch[DOCUMENT_KEY].field(ID)[row : row + 1], IDS: ids}
            )
            yield from [result] * num_copies


def _decode(batches: Batches, table: Broadcast) -> Batches:
    for batch in batches:
        ids = batch[IDS].flatten()
        tokens = table.value.take(ids)
        if tokens.null_count > ids.null_count:
            raise IndexError("an id is not in the vocabulary")
        data, bounds = byte_view(tokens)
        row_bounds = sizes_to_offsets(
            batch[IDS].value_lengths().fill_null(0).to_numpy()
        )
        yield batch.append_column("decoded", binary_array(data, bounds[row_bounds]))
