"""Parse a web page into leaf blocks: the runs of visible text between block-level tags."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Element categories, based on the HTML standard.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags recorded in a block's path, grouped by flag name.
_TAG_GROUPS = {
    "article": "article",
    "aside": "aside dialog",
    "caption": "caption figcaption",
    "cell": "td th",
    "control": "button label legend",
    "footer": "footer",
    "form": "form",
    "header": "header",
    "heading": "h2 h3 h4 h5 h6",
    "item": "dd dt li",
    "link": "a",
    "main": "main",
    "nav": "menu nav",
    "paragraph": "p",
    "quote": "blockquote pre",
    "section": "section",
    "small": "address small time",
    "title": "h1",
}
# Common keywords in class, id and role attributes, grouped by the page region they indicate.
HINT_WORDS = {
    "advert": "ad ads adsense advert advertisement banner promo sponsor sponsored",
    "byline": "author byline date meta tags",
    "comments": "comment comments discussion disqus replies reply respond responses",
    "content": "article body content entry main post prose story text",
    "frame": "bottom contentinfo copyright foot footer head header legal logo masthead topbar",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar",
    "notice": "alert consent cookie cookies gdpr modal notice overlay popup",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser widget",
    "signup": "form login newsletter search share sharing signup social subscribe",
}
_BOILERPLATE_TAGS = ("aside", "footer", "form", "header", "nav")

# An id is often just a heading slug, such as "related-work". Hints from ids get separate flags so
# the labeller can learn to give them less weight than hints from a class or role.
HINTS = [*HINT_WORDS, *(f"{name}_id" for name in HINT_WORDS)]

# A path is a bitmask of these flags. The last two record whether the innermost element with a
# content or boilerplate signal indicates content or boilerplate.
FLAGS = {
    name: 1 << bit
    for bit, name in enumerate([*_TAG_GROUPS, *HINTS, "near_content", "near_furniture"])
}
_TAG_FLAGS = {
    tag: FLAGS[name] for name, tags in _TAG_GROUPS.items() for tag in tags.split()
}
_WORD_FLAGS = {
    word: FLAGS[name] for name, words in HINT_WORDS.items() for word in words.split()
}
_CONTENT_MASK = FLAGS["article"] | FLAGS["main"] | FLAGS["content"]
BOILERPLATE_MASK = (
    sum(FLAGS[name] for name in (*_BOILERPLATE_TAGS, *HINT_WORDS)) & ~_CONTENT_MASK
)
_NEAREST_MASK = FLAGS["near_content"] | FLAGS["near_furniture"]

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class BlockElement:
    """A block-level element that spans the page's text blocks ``first:last``."""

    tag: str
    parent: BlockElement | None
    depth: int
    first: int
    last: int = 0
    # Number of non-link characters in the text blocks of its direct children.
    prose: int = 0


class TextBlock(NamedTuple):
    """A run of visible text. ``path`` is the bitmask of flags that apply to all of the text.

    ``fork`` is the depth of the lowest common block-level ancestor of this and the previous block.
    """

    text: str
    path: int
    link_share: float
    box: BlockElement
    fork: int


class _OpenElement(NamedTuple):
    tag: str
    path: int
    unseen: bool
    box: BlockElement


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return blocks in document order, with HTML entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Browsers treat marked sections ("<![") as comments, but HTMLParser may reject them.
    parser.feed(html.removeprefix("\ufeff").replace("<![", "<!-["))
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    """Stack-based HTML parser that tolerates missing and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self._stack = [_OpenElement("", 0, False, BlockElement("", None, 0, 0))]
        self._open: dict[str, list[_OpenElement]] = defaultdict(list)
        self._pieces: list[str] = []
        self._path, self._linked, self._fork = -1, 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._stack[-1].box.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        _, path, parent_hidden, container = self._stack[-1]
        flags = _TAG_FLAGS.get(tag, 0)
        hidden = tag in _NON_TEXT_TAGS
        for name, value in attrs if tag not in ("html", "body") else ():
            if name in ("class", "id", "role") and value:
                flags |= _parse_hint_flags(value) << (
                    len(HINT_WORDS) if name == "id" else 0
                )
            hidden |= name == "hidden" or (name == "style" and _is_hidden_style(value))
        if flags & (BOILERPLATE_MASK | _CONTENT_MASK):
            path &= ~_NEAREST_MASK
            flags |= FLAGS[
                "near_furniture" if flags & BOILERPLATE_MASK else "near_content"
            ]
        if tag in _BLOCK_TAGS:
            container = BlockElement(
                tag, container, container.depth + 1, len(self.blocks)
            )
        self._stack.append(
            _OpenElement(tag, path | flags, parent_hidden or hidden, container)
        )
        self._open[tag].append(self._stack[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open[tag] and (tag in _BLOCK_TAGS or self._may_end_inline(tag)):
            self._end(tag)

    def handle_data(self, data: str) -> None:
        _, path, hidden, _ = self._stack[-1]
        if hidden:
            return
        self._pieces.append(data)
        if not data.isspace():
            self._path &= path
            self._linked += len(data) if path & FLAGS["link"] else 0

    def close(self) -> None:
        super().close()
        self._end_block()
        for element in self._stack:
            element.box.last = len(self.blocks)

    def _may_end_inline(self, tag: str) -> bool:
        """Return whether an inline element is hidden or has no open block element inside it."""
        element = self._open[tag][-1]
        return element.box is self._stack[-1].box or element.unseen

    def _end(self, tag: str) -> None:
        while True:
            element = self._stack.pop()
            self._open[element.tag].pop()
            element.box.last = len(self.blocks)
            if element.tag == tag:
                break
        self._fork = min(self._fork, self._stack[-1].box.depth)

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            container = self._stack[-1].box
            link_chars = min(self._linked, len(text))
            self.blocks.append(
                TextBlock(
                    text, self._path, link_chars / len(text), container, self._fork
                )
            )
            (container.parent or container).prose += len(text) - link_chars
            self._fork = container.depth
        self._pieces, self._path, self._linked = [], -1, 0


@lru_cache(maxsize=4096)
def _parse_hint_flags(names: str) -> int:
    return sum(
        {_WORD_FLAGS.get(word.lower(), 0) for word in _NAME_WORD_PATTERN.findall(names)}
    )


def _is_hidden_style(style: str | None) -> bool:
    return bool(style and _HIDDEN_STYLE_PATTERN.search(style))
