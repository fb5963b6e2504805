"""Extract the main text of a page after removing its site's template.

Frequency-based template detection misses boilerplate that varies between pages, such as comments
and most adverts, and cannot handle single-page sites. Elements that the markup identifies as
boilerplate are therefore removed too, and the article is extracted from the remainder.
"""

import re
from collections import Counter
from collections.abc import Container, Iterable
from itertools import groupby

from hotleg.llm.html_tree import (
    BREAK,
    HEADINGS,
    LAYOUT_BLOCKS,
    PROSE_BLOCKS,
    Element,
    Page,
)

# Elements that are never part of an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer form label menu nav object search select svg "
    "template video".split()
)
# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MENU_LINK_DENSITY = 0.7
_ARTICLE_SHARE = 0.7
_TEASER_SHARE = 0.25


class ArticleExtraction:
    """Locate a page's article and the boilerplate to remove from it.

    Args:
        template_digests: digests of subtrees found on many of the site's pages. These are removed
            unless they are prose within the article, since authors do repeat one another.
        sitewide_digests: digests of those on nearly all pages, which are removed even then.
        use_markup: whether to use tags and class names to identify boilerplate and the article.
        guess_article: whether to infer an unmarked article from where most of the text is.
    """

    def __init__(
        self,
        page: Page,
        template_digests: Container[int] = (),
        sitewide_digests: Container[int] = (),
        use_markup: bool = True,
        guess_article: bool = True,
    ) -> None:
        self._page, self._root = page, page.elements[0]
        self._elements = [element for element in page.elements[1:] if element.chars]
        self._roles = {
            e: _classify_element(e) if use_markup else "" for e in self._elements
        }
        boilerplate = self._furniture() if use_markup else set()

        content = [
            e
            for e in _exclude_subtrees(self._elements, boilerplate)
            if self._is_content(e)
        ]
        template = {
            e for e in self._elements if e.block is e and e.digest in template_digests
        }
        template -= _with_ancestors(content)
        whole_page = [self._root]
        can_locate = use_markup and bool(content or guess_article)
        self._articles = (
            self._find_articles(content, boilerplate | template)
            if can_locate
            else whole_page
        )
        if self._articles != whole_page:
            template = {
                e
                for e in template
                if e.tag in LAYOUT_BLOCKS or e.digest in sitewide_digests
            }
        self._deleted = boilerplate | template

    def text(self) -> str:
        """Return the remaining blocks, one per line, with whitespace collapsed to single spaces."""
        runs = self._page.runs.copy()
        for element in _outermost(e for e in self._elements if e in self._deleted):
            runs[element.start : element.end] = [""] * (element.end - element.start)
        article_runs = (
            run
            for article in self._articles
            for run in [*runs[article.start : article.end], BREAK]
        )
        blocks = (
            "".join(group)
            for is_break, group in groupby(article_runs, _is_break)
            if not is_break
        )
        return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))

    def _is_content(self, element: Element) -> bool:
        return self._roles[element] in ("article", "main")

    def _furniture(self) -> set[Element]:
        """Return the elements marked as boilerplate, excluding similarly named article wrappers."""
        with_h1 = _with_ancestors(e for e in self._elements if e.tag == "h1")
        with_article = _with_ancestors(e for e in self._elements if e.tag == "article")
        with_main = _with_ancestors(
            e for e in self._elements if self._roles[e] == "main"
        )
        flagged = {
            element for element, role in self._roles.items() if role == "furniture"
        }
        wrappers = with_main | {
            e for e in with_h1 if e in with_article or 2 * e.chars > self._root.chars
        }
        self._roles.update(
            {e: "article" for e in flagged & wrappers if e.tag == "article"}
        )

        content = {element for element in self._elements if self._is_content(element)}
        non_content = set(_exclude_subtrees(self._elements, content)) - _with_ancestors(
            content
        )
        headers = {
            element for element in non_content if self._roles[element] == "header"
        }
        return (
            (flagged - wrappers)
            | headers
            | {e for e in non_content - with_h1 if _is_menu(e)}
        )

    def _find_articles(
        self, content: list[Element], deleted: set[Element]
    ) -> list[Element]:
        """Return the marked articles minus teasers, or else the smallest block with most of the text."""
        remaining = _exclude_subtrees(self._elements, deleted)
        with_h1 = _with_ancestors(
            element for element in remaining if element.tag == "h1"
        )
        deleted_chars = Counter({element: element.chars for element in deleted})
        for element in reversed(self._elements):
            if element in deleted_chars and element.parent not in deleted:
                deleted_chars[element.parent] += deleted_chars[element]

        def remaining_chars(element: Element) -> int:
            return element.chars - deleted_chars[element]

        articles = _outermost(
            element for element in content if self._roles[element] == "article"
        )
        if not articles or (
            with_h1.isdisjoint(articles) and not with_h1.isdisjoint(content)
        ):
            articles = _outermost(content)
        if articles:
            min_chars = _TEASER_SHARE * max(map(remaining_chars, articles))
            return [
                e for e in articles if e in with_h1 or remaining_chars(e) >= min_chars
            ]

        container = self._root
        for element in remaining:
            if (
                element.parent is container
                and element.tag not in PROSE_BLOCKS
                and remaining_chars(element)
                > _ARTICLE_SHARE * remaining_chars(self._root)
                and (element in with_h1 or container not in with_h1)
            ):
                container = element
        return [container.block]


def _classify_element(element: Element) -> str:
    """Return an element's role: "furniture" (boilerplate), "header", "main", "article" or empty."""
    if element.tag in _BOILERPLATE_TAGS:
        return "furniture"
    if element.attributes and element.tag != "main":
        matches = _ATTRIBUTE.findall(element.attributes)
        attrs = {name.lower(): "".join(value) for name, *value in matches}
        if attrs.get("role") == "main":
            return "main"
        # A heading's id is generated from its text and says nothing about the layout.
        naming_attrs = (
            ("class", "role") if element.tag in HEADINGS else ("class", "id", "role")
        )
        names = " ".join(attrs.get(name, "") for name in naming_attrs)
        words = {word.lower() for word in _NAME_WORD.findall(names)}
        is_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", ""))
        if is_hidden or words & _BOILERPLATE_WORDS:
            return "furniture"
        if attrs.get("role") == "article" or attrs.get("itemprop") == "articleBody":
            return "article"
        if "header" in words and words.isdisjoint({"article", "entry", "post"}):
            return "header"
    return element.tag if element.tag in ("article", "header", "main") else ""


def _is_break(run: str | None) -> bool:
    return run is BREAK


def _is_menu(element: Element) -> bool:
    is_container = element.block is element and element.tag not in (
        "li",
        "p",
        *HEADINGS,
    )
    return is_container and element.link_chars > _MENU_LINK_DENSITY * element.chars


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _exclude_subtrees(
    elements: list[Element], subtrees: Container[Element]
) -> list[Element]:
    """Return the elements outside the given subtrees, in document order."""
    remaining, skip_until = [], 0
    for element in elements:
        if element.start >= skip_until:
            if element in subtrees:
                skip_until = element.end
            else:
                remaining.append(element)
    return remaining


def _outermost(elements: Iterable[Element]) -> list[Element]:
    """Return the elements not nested in any of the others. Input must be in document order."""
    roots = []
    for element in elements:
        if not roots or element.start >= roots[-1].end:
            roots.append(element)
    return roots
