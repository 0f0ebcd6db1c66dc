"""Extract text blocks from a web page, each with the hash of its enclosing element subtree.

The parser tolerates malformed HTML: unclosed elements end with their parent, and unmatched end tags
are ignored. Every block is hashed so that site templates can be detected by frequency. Text marked
as boilerplate by tag, role, class or id is dropped even if it never repeats, e.g. user comments.
"""

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_digest

# Elements whose content is neither parsed as markup nor rendered as page text.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noframes|noembed"

# Void elements, elements that end a text block, and elements with optional end tags.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template"
    " video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation"
    " search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo related replies reply share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_NAMES = frozenset(
    "article article-body article-content articlebody entry-content post-body post-content".split()
)

_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)
            | (/?)([a-z][^\s/>]*) ((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*) (?:>|\Z)
            | [!?/][^>]*(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD = re.compile(r"[a-z]+")
_STATE_NAME = re.compile(r"(has|with|no|is|tag|category)[-_]")

_PLAIN, _LINK, _FURNITURE, _HEADER, _MAIN, _ARTICLE = range(6)
_MAX_LINK_DENSITY = 0.5


class Block(NamedTuple):
    text: str
    subtree: int
    in_article: bool


@dataclass(slots=True)
class _Element:
    tag: str
    role: int
    parent: "_Element | None"
    block: "_Element | None" = None
    content: list[bytes] = field(default_factory=list)
    digest: bytes = b""
    chars: int = 0
    has_blocks: bool = False
    has_headline: bool = False
    has_main: bool = False
    is_dropped: bool = False
    in_header: bool = False
    in_headline: bool = False
    in_link: bool = False
    standing: int = 0


def extract_blocks(html: str | None) -> list[Block]:
    """Return the page's content blocks in order, with entities decoded and whitespace collapsed.

    If the page marks up an article, only its blocks are returned. Otherwise, all blocks are returned
    except boilerplate and blocks with high link density.
    """
    return [block for block in all_blocks(html) if block.text]


def all_blocks(html: str | None) -> list[Block]:
    """Return all blocks, with empty text for those that :func:`extract_blocks` filters out."""
    blocks = []
    for container, runs in _ParsedPage(html or "").blocks:
        content_runs = [
            (text, element) for text, element in runs if _is_content(element)
        ]
        text = _join_text_runs(content_runs)
        link_chars = sum(
            len(text.strip()) for text, element in content_runs if element.in_link
        )
        is_prose = container.standing > 1 or link_chars <= _MAX_LINK_DENSITY * len(text)
        subtree_hash = _subtree_hash(text or _join_text_runs(runs), container)
        blocks.append((text if is_prose else "", subtree_hash, container.standing))
    max_priority = max((priority for text, _, priority in blocks if text), default=0)
    return [
        Block(
            text if priority == max_priority else "",
            subtree_hash,
            bool(text) and priority == max_priority > 1,
        )
        for text, subtree_hash, priority in blocks
    ]


def _join_text_runs(runs: list[tuple[str, _Element]]) -> str:
    return " ".join("".join(text for text, _ in runs).split())


def _subtree_hash(text: str, container: _Element) -> int:
    """Return a block's subtree hash, treating bare text between blocks as its own subtree."""
    digest = (
        xxh3_64_digest(f"{container.tag} {text}")
        if container.has_blocks
        else container.digest
    )
    return int.from_bytes(digest, "big", signed=True)


def _is_content(element: _Element) -> bool:
    """Return whether the element is content. Within a header, only the article headline counts."""
    is_title = element.in_headline and element.standing > 0
    return not element.is_dropped and (is_title or not element.in_header)


class _ParsedPage:
    """A parsed page. ``blocks`` pairs each block element with runs of text and their elements."""

    def __init__(self, html: str):
        root = _Element("", _PLAIN, None)
        root.block = root
        self.blocks: list[tuple[_Element, list[tuple[str, _Element]]]] = []
        self._elements, self._current = [], root
        self._open_counts: dict[str, int] = {}
        self._runs: list[tuple[str, _Element]] = []

        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        for text, slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            self._add_text(text)
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(parts[-1])
        while self._current:
            self._close_current()
        self._inherit(root.chars)

    def _add_text(self, text: str) -> None:
        if text:
            self._runs.append((unescape(text), self._current))
            self._current.chars += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag != "br" and self._current.block.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._end(self._current.block.tag)
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        role = _classify_element(tag, attributes)
        element = _Element(tag, role, self._current, has_headline=tag == "h1")
        element.has_main = role == _MAIN
        element.block = element if tag in _BLOCK_TAGS else self._current.block
        self._elements.append(element)
        self._open_counts[tag] = self._open_counts.get(tag, 0) + 1
        self._current = element

    def _end(self, tag: str) -> None:
        if self._open_counts.get(tag):
            while self._close_current() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_block()

    def _end_block(self) -> None:
        if self._runs:
            container = self._current.block
            if words := "".join(text for text, _ in self._runs).split():
                container.content.append(xxh3_64_digest(" ".join(words)))
                self.blocks.append((container, self._runs))
            self._runs = []

    def _close_current(self) -> str:
        """Close the current element. Its hash covers its tag, text and child hashes."""
        element = self._current
        parent = self._current.parent
        if element.block is element:
            self._end_block()
            element.digest = xxh3_64_digest(
                b"".join([element.tag.encode(), *element.content])
            )
        if parent:
            if element.content:
                parent.block.content.append(element.digest)
                parent.block.has_blocks = True
            parent.chars += element.chars
            parent.has_headline |= element.has_headline
            is_article_with_headline = element.role == _ARTICLE and element.has_headline
            parent.has_main |= element.has_main or is_article_with_headline
            self._open_counts[element.tag] -= 1
        self._current = parent
        return element.tag

    def _inherit(self, page_chars: int) -> None:
        """Propagate roles from parents to children.

        ``standing`` is the content priority: main content < article < article with a headline.
        """
        for element in self._elements:
            parent, role = element.parent, element.role
            # Page wrappers are not boilerplate, e.g. a layout named after its sidebar or a page-wide form.
            is_wrapper = element.has_main or (
                element.has_headline and 2 * element.chars > page_chars
            )
            element.is_dropped = parent.is_dropped or (
                role == _FURNITURE and not is_wrapper
            )
            element.in_header = parent.in_header or (
                role == _HEADER and not element.has_main
            )
            element.in_headline = parent.in_headline or element.tag in ("h1", "h2")
            element.in_link = parent.in_link or role == _LINK
            priority = (
                2 + element.has_headline if role == _ARTICLE else int(role == _MAIN)
            )
            element.standing = max(parent.standing, priority)


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attribute_text: str) -> int:
    if tag in ("html", "body"):
        return _PLAIN
    matches = _ATTRIBUTE.findall(attribute_text.lower())
    attributes = {name: "".join(values) for name, *values in matches}
    role = attributes.get("role")
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    if is_hidden or tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        return _FURNITURE
    if "main" in (tag, role):
        return _MAIN
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "itemprop")
    ).split()
    words = {
        w
        for name in names
        if not _STATE_NAME.match(name)
        for w in _NAME_WORD.findall(name)
    }
    if words & _BOILERPLATE_KEYWORDS:
        return _FURNITURE
    if tag == "header" or (
        "header" in words and tag in ("div", "section", "table", "td")
    ):
        return _HEADER
    if tag == "a" and "href" in attributes:
        return _LINK
    is_article = "article" in (tag, role) or not _ARTICLE_NAMES.isdisjoint(names)
    return _ARTICLE if is_article and tag in _BLOCK_TAGS else _PLAIN
