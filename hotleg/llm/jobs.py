"""Corpus processing jobs. Each applies one operator to a full table and returns per-row results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from hotleg.llm.bpe import Vocabulary
from hotleg.llm.decontamination import find_contamination
from hotleg.llm.documents import ID, DOCUMENT_KEY, in_fold, read_corpus
from hotleg.llm.exact_dedup import find_duplicates
from hotleg.llm.html_extraction import extract_main_text
from hotleg.llm.language_id import LanguageModel, fit_languages, identify_languages
from hotleg.llm.lm_scoring import score_documents
from hotleg.llm.simhash import FINGERPRINT, find_near_duplicates
from hotleg.llm.substring_dedup import remove_repeated_words
from hotleg.llm.suffix_dedup import remove_repeated_bytes
from hotleg.llm.tokens import IDS, decode, encode
from hotleg.llm.web_archive import archive_pages, read_archived_pages
from hotleg.sources.storage import resolve_output_dir

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Folds held out from training, as (number of folds, fold index).
LANGUAGE_TEST_FOLD = (4, 2)
SCORING_TEST_FOLD = (7, 2)


def archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, deduplicating payloads, and read back the record metadata."""
    archive_dir = resolve_output_dir(spark, out_dir, "web_archive")
    archive_pages(
        read_corpus(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=100
    )
    return read_archived_pages(spark, archive_dir).drop("url", "html")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site templates and other boilerplate."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that match after whitespace normalization, and mark the one to keep."""
    return find_duplicates(read_corpus(spark, data_dir)).drop(DOCUMENT_KEY)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash over three-word shingles differs in at most three bits."""
    groups = find_near_duplicates(
        read_corpus(spark, data_dir), shingle_words=3, radius=3
    )
    fingerprint_hex = lower(lpad(F.hex(FINGERPRINT), 16, "0"))
    return groups.select(ID, fingerprint_hex.alias(FINGERPRINT), "component_id", "kept")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and summarize the result per document."""
    return remove_repeated_bytes(read_corpus(spark, data_dir), min_bytes=100).select(
        ID,
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences seen in earlier documents and summarize the result per document."""
    return remove_repeated_words(read_corpus(spark, data_dir), min_words=13).select(
        ID,
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-gram benchmark overlaps, and the items they match."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(
        read_corpus(spark, data_dir), benchmark, window=10
    ).select(
        ID,
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        _list_digest("item_ids").alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three of four folds and predict every document's language."""
    docs = read_corpus(spark, data_dir)
    return identify_languages(docs, train_language_model(docs)).select(
        ID, in_fold(*LANGUAGE_TEST_FOLD).alias("held_out"), "lang_pred", "score"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on six of seven folds and score every document's likelihood."""
    docs = read_corpus(spark, data_dir)
    is_held_out = in_fold(*SCORING_TEST_FOLD)
    scores = score_documents(docs, training=docs.where(~is_held_out))
    return scores.select(ID, is_held_out.alias("held_out"), *scores.columns[1:])


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded bytes."""
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    return decode(encode(read_corpus(spark, data_dir), vocabulary), vocabulary).select(
        ID,
        _array_size(IDS).alias("n_tokens"),
        _list_digest(IDS).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the labelled documents outside the test fold."""
    return fit_languages(docs.where(~in_fold(*LANGUAGE_TEST_FOLD)))


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50k multilingual vocabulary from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    return Vocabulary.load(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"
    )


def _array_size(array_col: str) -> Column:
    return size(array_col).cast("bigint")


def _total_span_length(spans_col: str) -> Column:
    return aggregate(
        spans_col, lit(0).cast("bigint"), lambda acc, s: acc + s.end - s.start
    )


def _list_digest(array_col: str) -> Column:
    return sha2(concat_ws(",", col(array_col).cast("array<string>")), 256)
