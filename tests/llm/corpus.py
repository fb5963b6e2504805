"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "identity row place kept fingerprint ids score start variant host payload a.b".split()


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a DataFrame of document IDs and texts, plus the conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string")
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add a constant column for each name in ``CONFLICTING_COLUMNS``."""
    return rows.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def make_random_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "nü", "ter"),
) -> str:
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_overlapping_documents(seed: int, num_docs: int) -> list[Document]:
    """Generate documents that mix random words with overlapping slices of shared passages.

    Document IDs are in random order.
    """
    rng = random.Random(seed)
    passages = [make_random_text(seed + i, 60).split() for i in range(1, 5)]

    def make_fragment() -> str:
        start = rng.randrange(50)
        excerpt = " ".join(rng.choice(passages)[start : start + rng.randint(3, 40)])
        return rng.choice(
            [
                excerpt,
                excerpt,
                make_random_text(rng.getrandbits(32), rng.randint(1, 20)),
            ]
        )

    return [
        (
            doc_id,
            rng.choice(" \n").join(make_fragment() for _ in range(rng.randint(1, 5))),
        )
        for doc_id in rng.sample(range(-20, 10 * num_docs), num_docs)
    ]


def make_edge_case_documents() -> list[Document]:
    """Return nulls, blanks, duplicate rows and IDs, and periodic, non-ASCII and very long texts."""
    base_text = make_random_text(1, 40)
    other_text = make_random_text(2, 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, "1234 ... 56"),
        (9005, base_text),
        (9005, base_text),
        (9006, other_text),
        (9006, f"{make_random_text(3, 30)} {other_text}"),
        (9007, "  " + base_text.replace(" ", " \n\v\f")),
        (9008, base_text.upper()),
        (9009, "ab " * 400),
        (9010, "z" * 5000),
        (9011, "日本語の テキスト 😀 \x00 İß " * 12),
        (9012, f"{make_random_text(4, 12_000)} {base_text}"),
        (None, other_text),
        (None, make_random_text(5, 25)),
        (None, None),
    ]


def by_id(document: Document) -> tuple[bool, int]:
    """Return a sort key that orders documents by ID, nulls last."""
    return document[0] is None, document[0] or 0


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of page IDs, URLs and HTML, plus the conflicting columns."""
    schema = "page_id bigint, url string, html string"
    return with_conflicting_columns(spark.createDataFrame(list(rows), schema))
