"""A forgiving HTML parser that gives each element a hash of its subtree.

It takes time in proportion to the page and uses no recursion, however the tags are nested.
"""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

# Elements that begin and end a block of text.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_BLOCKS = HEADINGS.union(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
TABLE_BLOCKS = frozenset("table tbody td tfoot th thead tr".split())
LAYOUT_BLOCKS = frozenset(
    "article aside center details dialog div fieldset footer form header legend main menu nav "
    "search section summary".split()
)
BLOCKS = PROSE_BLOCKS | TABLE_BLOCKS | LAYOUT_BLOCKS

# Elements without content, and the page's frame, whose tags change nothing.
_EMPTY_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Elements whose content is neither markup nor shown.
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# The open blocks that a start tag ends, besides a paragraph.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "tbody": {"caption", "tbody", "td", "th", "thead", "tr"},
    "td": {"td", "th"},
    "tfoot": {"caption", "tbody", "td", "th", "thead", "tr"},
    "th": {"td", "th"},
    "tr": {"caption", "td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}
_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
# Python's decoder refuses numbers of thousands of digits; far shorter ones name no character.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

BREAK = None


@dataclass(eq=False, repr=False)
class Element:
    """An element, whose text is ``runs[start:end]`` of its page.

    Attributes:
        block: the element itself if it is a block, else the block around it.
        digest: a signed hash of the tags and texts in it. Attributes do not count, so a menu stays
            the same whichever item it highlights.
        chars: the length of its text.
        link_chars: how much of that stands in links.
    """

    tag: str
    attributes: str
    parent: "Element | None"
    start: int
    block: "Element | None" = None
    end: int = 0
    digest: int = 0
    chars: int = 0
    link_chars: int = 0
    parts: list[str] = field(default_factory=list)


class Page:
    """A parsed page.

    Attributes:
        elements: a root and then all elements, each before those inside it.
        runs: the decoded pieces of text in order, with ``BREAK`` between blocks.
    """

    def __init__(self, source: str) -> None:
        self._current = root = Element("", "", None, 0)
        root.block = root
        self.elements = [root]
        self.runs: list[str | None] = []
        self._open: defaultdict[str, list[Element]] = defaultdict(list, {"": [root]})

        place = 0
        while markup := _MARKUP.search(source, place):
            if markup.start() > place:
                self._text(source[place : markup.start()])
            place = markup.end()
            slash, name, attributes = markup.groups()
            if name is None:
                continue
            tag = name.lower()
            if tag in ("br", "hr"):
                self.runs.append(BREAK)
            elif slash:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_END:
                place = _RAW_TEXT_END[tag].search(source, place).end()
            elif tag not in _EMPTY_TAGS and not (
                tag == "svg" and attributes.endswith("/")
            ):
                self._start_tag(tag, attributes)
        self._text(source[place:])
        self._close(root)

    def _text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub(_REPLACEMENT_CHARACTER, text))
        self.runs.append(text)
        if trimmed := text.strip():
            self._current.parts.append(trimmed)
            self._current.chars += len(trimmed)

    def _start_tag(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCKS
        if is_block:
            while (
                block := self._current.block
            ).tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(block)
            self.runs.append(BREAK)
        elif tag == "a":
            self._end_tag(tag)
        element = Element(tag, attributes, self._current, len(self.runs))
        element.block = element if is_block else self._current.block
        self.elements.append(element)
        self._open[tag].append(element)
        self._current = element

    def _end_tag(self, tag: str) -> None:
        """Close the innermost such element, unless that would let an inline tag end a block."""
        block = self._current.block
        if tag in HEADINGS and block.tag in HEADINGS:
            self._close(block)
        elif (opened := self._open.get(tag)) and (
            tag in BLOCKS or opened[-1].block is block
        ):
            self._close(opened[-1])
        elif tag == "p":
            self.runs.append(BREAK)

    def _close(self, outermost: Element) -> None:
        while self._current is not outermost.parent:
            element = self._current
            parent = self._current.parent
            self._open[element.tag].pop()
            element.end = len(self.runs)
            element.digest = signed_hash("\0".join([element.tag, *element.parts]))
            if element.tag == "a" and "href" in element.attributes.lower():
                element.link_chars = element.chars
            if element.block is element:
                self.runs.append(BREAK)
            if parent and element.chars:
                parent.parts.append(f"<{element.digest}")
                parent.chars += element.chars
                parent.link_chars += element.link_chars
            self._current = parent


def signed_hash(text: str) -> int:
    """A hash that fits a bigint."""
    return xxh3_64_intdigest(text.encode()) - 2**63
