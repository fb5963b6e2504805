"""Test boilerplate removal and main-text extraction on synthetic pages."""

import html
import re

import pyarrow.parquet as pq
import pytest

from hotleg.llm.html_extraction import extract_main_text
from hotleg.llm.html_tree import Page
from hotleg.llm.jobs import page_main_text
from hotleg.llm.main_text import ArticleExtraction
from tests.llm.corpus import pages, make_random_text

LONG_TEXT = make_random_text(1, 60)


def texts(result):
    return {row.page_id: row.text for row in result.collect()}


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("", ""),
        ("bare  words < 3", "bare words < 3"),
        (
            "<P>a <b>b<i>c</b>d</i>\n e<p>f<br>g</b><ul><li>h<li>i</ul>",
            "a bcd e\nf\ng\nh\ni",
        ),
        ("<p>&amp;lt; &#233;&#x41;&nbsp;&zzz;", "&lt; éA &zzz;"),
        ("&#" + "9" * 5000, "\N{REPLACEMENT CHARACTER}"),
        (
            "<title>t</title><script>'</p>'</script><!-- <p>x --><p title='>'>a<style>p{}",
            "a",
        ),
        ("<header>site</header><nav>menu</nav><p>a</p><form>b</form><footer>c", "a"),
        ("<p>a<span hidden>b</span> c</p><div style='display: none'>d</div>", "a c"),
        (
            "<div>out</div><article><header><h1>a</h1></header>b<aside>c</aside></article>",
            "a\nb",
        ),
        ("<article>a<div id=userComments><article>b</article></div></article>", "a"),
        (
            "<form><div class='has-sidebar'><main>a</main><div class=sidebar>b</div></form>",
            "a",
        ),
        (f"<article>{LONG_TEXT}</article><article>teaser</article>", LONG_TEXT),
        ("<main><h1>a</h1><article>b</article></main>", "a\nb"),
        (
            f"<div><a href=/>home</a></div><div><h1>a</h1><p>{LONG_TEXT}</div><div>print",
            f"a\n{LONG_TEXT}",
        ),
        ("<div><span>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_text_from_single_page(source, text):
    assert ArticleExtraction(Page(source)).text() == text


@pytest.mark.parametrize("plans", ["spark", "large_scale_plans"])
def test_detects_host_template_by_frequency_alone(request, spark, plans):
    request.getfixturevalue(plans)

    def make_html(page_id):
        return f"<div class=c{page_id}><p>{LONG_TEXT}</p></div><div>{make_random_text(page_id + 9, 9)}</div><p>Legal"

    rows = [
        (page_id, f"https://Big.example/{page_id}", make_html(page_id))
        for page_id in range(8)
    ]
    rows += [
        (8, "http://user@big.example?q", make_html(8)),
        (9, "https://small.example/", make_html(9)),
    ]
    assert texts(extract_main_text(pages(spark, rows), use_markup=False)) == {
        **{page_id: make_random_text(page_id + 9, 9) for page_id in range(9)},
        9: f"{LONG_TEXT}\n{make_random_text(18, 9)}\nLegal",
    }


@pytest.mark.parametrize("plans", ["spark", "large_scale_plans"])
def test_removes_template_from_small_section_of_large_host(request, spark, plans):
    request.getfixturevalue(plans)

    def make_lines(page_id):
        return [f"Story {page_id}", *["A much quoted sentence."] * (page_id < 15)]

    def make_html(page_id):
        body = "".join(f"<p>{line}</p>" for line in make_lines(page_id))
        widgets = "<div>More sport</div>" * (page_id < 10) + "<div>Results</div>" * (
            page_id < 9
        )
        return f"<article>{body}{widgets}<p>Follow us</p></article>"

    rows = [
        (page_id, f"http://a.example/{page_id}", make_html(page_id))
        for page_id in range(400)
    ]
    rows += [(400, "http://b.example/", make_html(9))]
    assert texts(extract_main_text(pages(spark, rows))) == {
        **{
            page_id: "\n".join(make_lines(page_id) + ["Results"] * (page_id < 9))
            for page_id in range(400)
        },
        400: "\n".join([*make_lines(9), "More sport", "Follow us"]),
    }


def test_removes_boilerplate_but_keeps_shared_prose_and_duplicate_pages(spark):
    def make_lines(page_id):
        return [
            make_random_text(page_id, 20),
            *["A much quoted sentence."] * (page_id % 3 == 0),
        ]

    def make_html(page_id):
        body = "".join(f"<p>{line}</p>" for line in make_lines(page_id))
        return f"<article>{body}{'<div>Try our app</div>' * (page_id % 2)}<p>Follow us</p></article>"

    rows = [
        (page_id, f"http://a.example/{page_id}", make_html(page_id))
        for page_id in range(12)
    ]
    rows += [
        (page_id, "http://b.example/", f"<div><p>{LONG_TEXT}</div>")
        for page_id in range(20, 35)
    ]
    assert texts(extract_main_text(pages(spark, rows))) == {
        **{page_id: "\n".join(make_lines(page_id)) for page_id in range(12)},
        **dict.fromkeys(range(20, 35), LONG_TEXT),
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, None, None),
        (1, "no url", "<p>a"),
        (1, "no url", "<p>a"),
        (2, "//a/", "<<>"),
    ]
    actual = extract_main_text(pages(spark, rows)).collect()
    assert sorted(row.text for row in actual) == ["", "<<>", "a", "a"]
    assert extract_main_text(pages(spark, [])).count() == 0


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(source):
        inner_html = re.search(r"(?s)<article>(.*)</article>", source)[1]
        blocks = (
            html.unescape(block).split()
            for block in re.split(r"</?(?:h1|p|b|br)>", inner_html)
        )
        return "\n".join(" ".join(words) for words in blocks if words)

    sample_pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = {row["page_id"]: extract_article(row["html"]) for row in sample_pages}
    assert texts(page_main_text(spark, sample_dir)) == expected
