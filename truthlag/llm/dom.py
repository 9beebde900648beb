"""Parse HTML pages into trees of block elements and their visible text.

Inline elements do not create nodes. They only contribute link character counts and cue flags.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Keywords in tag names, classes, ids and roles, by category. All but the first indicate boilerplate.
CUE_KEYWORDS = {
    "content": "article articlebody blog body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination skip tabs",
    "header": "brand head header logo masthead topbar",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary rail secondary side sidebar widget widgets",
    "advert": "ad ads adsbygoogle advert advertisement adverts banner promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog gdpr modal notice overlay paywall popup",
    "comment": "comment commentlist comments discussion disqus replies reply respond responses",
    "links": "more popular recommended related share sharing social tags teaser trending",
    "form": "fieldset form label login newsletter search signup subscribe",
}
TEXT_TAG = "#text"

_CUE_BITS = {
    word: 1 << bit
    for bit, words in enumerate(CUE_KEYWORDS.values())
    for word in words.split()
}
_CUE_ATTRIBUTES = frozenset("class id role itemprop aria-label".split())
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre search section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body tbody thead tfoot".split())
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Open blocks that each start tag implicitly closes. Any block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_UNFINISHED_MARKUP = re.compile("<[A-Za-z/!?]")
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")


@dataclass
class DomForest:
    """DOM nodes of multiple pages, stored as parallel lists in document order.

    A page's root is its own parent. Only leaves have text: text with sibling blocks becomes a leaf
    tagged ``TEXT_TAG``. ``cues`` holds bitmasks with one bit per category in ``CUE_KEYWORDS``.
    """

    parents: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    cues: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)

    def add_node(self, parent: int, tag: str, cues: int = 0) -> int:
        self.parents.append(parent)
        self.tags.append(tag)
        self.cues.append(cues)
        self.texts.append("")
        self.link_chars.append(0)
        return len(self.parents) - 1

    def add_page(self, html: str) -> None:
        """Parse a page leniently: close open tags, and ignore unmatched end tags and truncated tags."""
        _DomBuilder(self).read(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html))


class _OpenElement(NamedTuple):
    """Parser state for an open element: the block that owns its text, and that text's flags."""

    tag: str
    block: int
    unseen: bool = False
    link: bool = False
    cues: int = 0


class _DomBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")

    def __init__(self, forest: DomForest) -> None:
        super().__init__()
        self._forest = forest
        self._stack = [
            _OpenElement("body", forest.add_node(len(forest.parents), "body"))
        ]
        self._open: dict[str, list[_OpenElement]] = defaultdict(list)
        self._pending: list[tuple[str, _OpenElement]] = []

    def read(self, html: str) -> None:
        self.feed(html.removeprefix("\ufeff"))
        if not _UNFINISHED_MARKUP.match(self.rawdata):
            self.close()
        while len(self._stack) > 1:
            self._pop()
        self._flush()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._flush()
            return
        cues, is_hidden = _classify_element(
            tag, tuple(attr for attr in attrs if attr[0] != "href")
        )
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._forest.tags[self._stack[-1].block]
            ) in _IMPLIED_END_TAGS.get(tag, {"p"}):
                self.handle_endtag(open_tag)
        parent = self._stack[-1]
        if tag in _BLOCK_TAGS:
            self._flush()
            block = self._forest.add_node(parent.block, tag, cues | parent.cues)
            self._stack.append(
                _OpenElement(tag, block, is_hidden or parent.unseen, parent.link)
            )
        else:
            is_link = parent.link or (tag == "a" and "href" in dict(attrs))
            is_hidden = is_hidden or parent.unseen
            cues = cues | parent.cues
            self._stack.append(
                _OpenElement(tag, parent.block, is_hidden, is_link, cues)
            )
        self._open[tag].append(self._stack[-1])

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            closes_blocks = tag in _BLOCK_TAGS or tag in _HIDDEN_TAGS or tag == "a"
            if closes_blocks or self._open[tag][-1].block == self._stack[-1].block:
                while self._pop() != tag:
                    continue
        elif tag == "p":
            self._flush()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pending.append((data, self._stack[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat marked sections as comments, as browsers do. The base class rejects most of them."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is not needed here."""
        return j

    def _pop(self) -> str:
        tag, block, *_ = self._stack[-1]
        if tag in _BLOCK_TAGS:
            self._flush(fills_block=block == len(self._forest.parents) - 1)
        self._stack.pop()
        self._open[tag].pop()
        return tag

    def _flush(self, fills_block: bool = False) -> None:
        """Write the text buffered since the last block boundary to a leaf node."""
        if not self._pending:
            return
        forest, fragments, self._pending = self._forest, self._pending, []
        text = b" ".join(
            "".join([data for data, _ in fragments]).encode().split()
        ).decode()
        if not text or text.isspace():
            return
        block = self._stack[-1].block
        leaf = block if fills_block else forest.add_node(block, TEXT_TAG)
        forest.texts[leaf] = text
        for data, element in fragments:
            if element.link:
                forest.link_chars[leaf] += len(data.strip())
            if element.cues and 2 * len(data) > len(text):
                forest.cues[leaf] |= element.cues


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, attrs: tuple[tuple[str, str | None], ...]
) -> tuple[int, bool]:
    """Return an element's cue bitmask and whether its text is hidden."""
    attr_values = {name: value or "" for name, value in attrs}
    cue_text = " ".join(
        [tag, *(attr_values[name] for name in _CUE_ATTRIBUTES & attr_values.keys())]
    )
    cues = sum({_CUE_BITS.get(word.lower(), 0) for word in _WORD.findall(cue_text)})
    is_hidden = "hidden" in attr_values or _HIDDEN_STYLE.search(
        attr_values.get("style", "")
    )
    return cues, tag in _HIDDEN_TAGS or bool(is_hidden)
