"""Extract the main text of web pages by removing each site's template boilerplate.

The first pass hashes the element subtrees of every page and counts the hashes per host. Subtrees
that appear on many of a host's pages form its template, which the second pass removes from each
page. Only hashes are shuffled, unless the combined templates are too large to broadcast. In that
case each page's hashes are joined to the templates, and the pages of large sites are distributed
across all tasks to avoid skew.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    lower,
    regexp_extract,
    when,
    xxhash64,
)

from hotleg.llm.arrays import make_text_udf
from hotleg.llm.html_tree import Page, signed_hash
from hotleg.llm.main_text import ArticleExtraction
from hotleg.operators.joins import skew_join
from hotleg.session import BROADCAST_ROWS
from hotleg.sources.storage import staged

_HOST = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)"
_PAGE_HASHES_TYPE = pa.struct({"article": pa.int64(), "subtrees": pa.list_(pa.int64())})
# Number of hashes that use as much memory as one broadcast row.
_HASHES_PER_ROW = 8


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum number and fraction of a host's pages that must contain a subtree."""

    pages: int
    share: float

    def is_met(self) -> Column:
        """Check if a subtree's ``count`` meets the threshold, given its host's total ``pages``."""
        return (col("count") >= self.pages) & (
            col("count") >= col("pages") * self.share
        )


def find_site_templates(
    pages: DataFrame,
    recurring: RecurrenceThreshold = RecurrenceThreshold(pages=3, share=0.05),
    pervasive: RecurrenceThreshold = RecurrenceThreshold(pages=10, share=0.8),
    sectional: RecurrenceThreshold = RecurrenceThreshold(pages=10, share=0.0),
) -> DataFrame:
    """Return each template ``subtree`` per ``host``, with its page ``count`` and ``is_pervasive``.

    Pages are deduplicated by article, so duplicates never make an article part of the template.

    Args:
        recurring: the threshold for removing a subtree, unless it is prose within the article.
        pervasive: the threshold for removing a subtree even if it is prose within the article.
        sectional: the threshold for treating a subtree as recurring regardless of the host's size.
    """
    hash_udf = make_text_udf(_hash_pages, "article bigint, subtrees array<bigint>")
    page_hashes = (
        _with_hosts(pages)
        .where("host != ''")
        .select("host", hash_udf("html").alias("page"))
    )
    unique_pages = page_hashes.groupBy("host", "page.article").agg(
        F.min("page.subtrees").alias("hashes")
    )
    # Append a null sentinel to each list; its count is the host's page count.
    subtree = explode(array_append("hashes", lit(None).cast("bigint"))).alias("subtree")
    counts = unique_pages.select("host", subtree).groupBy("host", "subtree").count()
    counts = staged(counts.where(col("count") >= min(recurring.pages, sectional.pages)))

    host_totals = counts.where(col("subtree").isNull()).select(
        "host", col("count").alias("pages")
    )
    return (
        skew_join(counts.dropna(), host_totals, ["host"], "pages", spread_by="subtree")
        .where(recurring.is_met() | sectional.is_met())
        .select("host", "subtree", "count", pervasive.is_met().alias("is_pervasive"))
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None, use_markup: bool = True
) -> DataFrame:
    """Extract the article text from each full page, with one line per block.

    Character references are decoded and whitespace is normalised. HTML that is null, empty or has
    no text yields an empty string, and malformed markup is parsed on a best-effort basis. A page
    whose URL is null or has no host has no template. Every input row produces an output row, even
    if its id is null or duplicated. Other columns are ignored, and an empty table yields an empty
    result.

    Args:
        pages: a table with columns ``page_id``, ``url`` and ``html``.
        templates: the output of :func:`find_site_templates`; computed from ``pages`` by default.
        use_markup: also drop content outside the article and elements whose tags or class names
            identify them as menus, adverts, comments, etc. If false, only the template is removed.

    Returns:
        A table with columns ``page_id``, ``url`` and ``text``.
    """
    spark = pages.sparkSession
    rows = _with_hosts(pages)
    templates = staged(find_site_templates(pages) if templates is None else templates)
    if templates.count() <= BROADCAST_ROWS.of(spark) * _HASHES_PER_ROW:
        host_hash = xxhash64("host")
        lookup = templates.select(
            host_hash.bitwiseXOR(col("subtree")).alias("key"), "is_pervasive"
        )
        columns = [
            column.to_numpy() for column in lookup.toArrow().sort_by("key").columns
        ]
        extract = partial(
            _extract_with_lookup, spark.sparkContext.broadcast(columns), use_markup
        )
        input_cols = ["html", host_hash]
    else:
        rows, extract = _with_template_hashes(rows, templates), partial(
            _extract_with_hash_lists, use_markup
        )
        input_cols = ["html", "recurring", "pervasive"]
    text = arrow_udf(lambda *arrays: extract(*arrays), "string")(*input_cols)
    return rows.select("page_id", "url", text.alias("text"))


def _with_template_hashes(rows: DataFrame, templates: DataFrame) -> DataFrame:
    """Add the hashes of each page's ``recurring`` and ``pervasive`` subtrees."""
    # A page hash collision within a host only merges the pages' lists; the text is unaffected.
    rows = rows.withColumn("page", xxhash64("page_id", "url", "html"))
    subtree = explode(
        make_text_udf(_subtree_hash_lists, "array<bigint>")("html")
    ).alias("subtree")
    hashes = rows.where("host != ''").select("host", "page", subtree)
    template_matches = (
        skew_join(hashes, templates, ["host", "subtree"], "count", spread_by="page")
        .where(col("count").isNotNull())
        .groupBy("host", "page")
        .agg(
            collect_set("subtree").alias("recurring"),
            collect_set(when(col("is_pervasive"), col("subtree"))).alias("pervasive"),
        )
    )
    return rows.join(template_matches, ["host", "page"], "left")


def _extract_with_lookup(
    templates: Broadcast, use_markup: bool, sources: pa.Array, sites: pa.Array
) -> pa.Array:
    template_keys, is_pervasive = templates.value
    texts = []
    for source, host_hash in zip(sources, sites.to_numpy()):
        page = Page(source.as_py())
        page_keys = np.array(_subtree_hashes(page), np.int64) ^ host_hash
        indices = template_keys.searchsorted(page_keys)
        indices = indices[indices < template_keys.searchsorted(page_keys, "right")]
        matches = template_keys[indices] ^ host_hash
        recurring = set(matches.tolist())
        pervasive = set(matches[is_pervasive[indices]].tolist())
        texts.append(
            ArticleExtraction(page, recurring, pervasive, use_markup).text().encode()
        )
    return pa.array(texts, pa.string())


def _extract_with_hash_lists(
    use_markup: bool, sources: pa.Array, recurring: pa.Array, pervasive: pa.Array
) -> pa.Array:
    texts = (
        ArticleExtraction(
            Page(source.as_py()),
            _as_set(recurring_hashes),
            _as_set(pervasive_hashes),
            use_markup,
        ).text()
        for source, recurring_hashes, pervasive_hashes in zip(
            sources, recurring, pervasive
        )
    )
    return pa.array([text.encode() for text in texts], pa.string())


def _with_hosts(pages: DataFrame) -> DataFrame:
    host = lower(regexp_extract("url", _HOST, 1)).alias("host")
    return pages.select("page_id", "url", host, coalesce("html", lit("")).alias("html"))


def _hash_pages(sources: pa.Array) -> pa.Array:
    """Return each page's article hash and the hashes of its blocks that contain text."""
    page_hashes = [
        (
            signed_hash(ArticleExtraction(page, guess_article=False).text()),
            _subtree_hashes(page),
        )
        for page in map(Page, sources.to_pylist())
    ]
    return pa.array(page_hashes, _PAGE_HASHES_TYPE)


def _subtree_hash_lists(sources: pa.Array) -> pa.Array:
    return pa.array(
        [_subtree_hashes(Page(html)) for html in sources.to_pylist()],
        pa.list_(pa.int64()),
    )


def _subtree_hashes(page: Page) -> list[int]:
    return sorted({e.digest for e in page.elements[1:] if e.block is e and e.chars})


def _as_set(hashes: pa.ListScalar) -> set[int]:
    return set(hashes.values.to_numpy().tolist()) if hashes.is_valid else set()
