"""From raw documents to training tokens: filter by language, deduplicate, decontaminate, encode.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last only filter rows and
preserve every input column, regardless of its name. Null text is treated as empty, null ids sort
last, texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from hotleg.llm.decontamination import drop_contaminated
from hotleg.llm.documents import ID, read_corpus
from hotleg.llm.exact_dedup import drop_exact_duplicates
from hotleg.llm.jobs import train_language_model, load_multilingual_vocabulary
from hotleg.llm.language_id import drop_unidentified
from hotleg.llm.simhash import drop_near_duplicates
from hotleg.llm.tokens import IDS, encode
from hotleg.sources.storage import resolve_output_dir
from hotleg.sources.tables import write_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no dominant language; drop all if none is labelled."""
    return drop_unidentified(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that match apart from whitespace, keeping the lowest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"), window=10)


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its ``doc_id``, ``n_tokens`` and token ``ids``."""
    encoded_df = encode(docs, load_multilingual_vocabulary())
    return encoded_df.select(ID, size(IDS).cast("bigint").alias("n_tokens"), IDS)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output.

    Args:
        out_dir: directory for each stage's Parquet table; defaults to a new one in shared storage.
    """
    output_dir = resolve_output_dir(spark, out_dir, "corpus_pipeline")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
