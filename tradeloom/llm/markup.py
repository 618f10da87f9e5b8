"""A lenient HTML parser that extracts text blocks and hashes their enclosing subtrees, even from malformed pages."""

import hashlib
import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

# HTML element categories: block (splits the text), void (no end tag) and raw text (no markup or page text inside).
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)

# The open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate rather than main content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply search share sharing sidebar social sponsor sponsored subscribe "
    "toolbar".split()
)
# Keywords indicating that a class describes the page's layout or topic, as in `has-sidebar`.
LAYOUT_WORDS = frozenset("category has layout no tag with without".split())

# Semantic content scopes, from least to most specific.
UNMARKED, MAIN, ARTICLE = 0, 1, 2

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|!--.*?(?:-->|\Z)|[!?/][^>]*>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


class Block(NamedTuple):
    """The text between two block tags, with its content scope and its boilerplate and link-only flags."""

    text: str
    scope: int
    is_furniture: bool
    is_links: bool


class Subtree(NamedTuple):
    """The `digest` of an element's block tags and text, covering the page's blocks in the range [`first`, `end`)."""

    digest: int
    first: int
    end: int


@dataclass(slots=True)
class _Element:
    tag: str
    scope: int = UNMARKED
    furniture: frozenset[str] = frozenset()
    first_block: int = 0
    content: list[bytes] = field(default_factory=list)


def compute_digest(parts: list[bytes]) -> int:
    return int.from_bytes(
        hashlib.blake2b(b"\0".join(parts), digest_size=8).digest(),
        "little",
        signed=True,
    )


def _classify_element(tag: str, attributes: str) -> tuple[int, set[str]]:
    """Return an element's content scope and its boilerplate markers."""
    values = (
        {
            name: "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
        }
        if attributes
        else {}
    )
    scope = {"main": MAIN, "article": ARTICLE}.get(values.get("role", tag), UNMARKED)
    markers = {tag} & BOILERPLATE_TAGS
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        markers.add("hidden")
    if values and tag not in ("html", "body") and scope != MAIN:
        for (
            name
        ) in f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}".split():
            words = set(name.replace("_", "-").split("-"))
            if not words & LAYOUT_WORDS:
                markers |= words & BOILERPLATE_WORDS
    return scope, markers


class Page:
    """An HTML page parsed into `blocks` and `subtrees` in a single pass, without recursion."""

    def __init__(self, source: str) -> None:
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._open = [_Element("")]
        self._open_tags = Counter()
        self._open_blocks = self._open.copy()
        self._text: list[str] = []
        self._has_plain_text = False
        position = 0
        while match := _MARKUP_PATTERN.search(source, position):
            self._add_text(source[position : match.start()])
            position = match.end()
            closing = match[1]
            tag = (match[2] or "").lower()
            attributes = match[3]
            if closing:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(source, position).start()
            elif tag:
                self._start(tag, attributes)
        self._add_text(source[position:])
        while len(self._open) > 1:
            self._close_innermost()
        self._end_block()

    def _add_text(self, text: str) -> None:
        # Exclude inline boilerplate, such as a button, from the enclosing block.
        if text and self._open[-1].furniture == self._open_blocks[-1].furniture:
            self._text.append(html.unescape(text))
            if not self._has_plain_text and not self._open_tags["a"]:
                self._has_plain_text = any(map(str.isalnum, self._text[-1]))

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            container = self._open_blocks[-1]
            is_link_only = not self._has_plain_text and any(map(str.isalnum, text))
            self.blocks.append(
                Block(text, container.scope, bool(container.furniture), is_link_only)
            )
            container.content.append(text.encode())
        self._text, self._has_plain_text = [], False

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                container_tag := self._open_blocks[-1].tag
            ) == "p" or container_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
        elif tag == "br":
            self._add_text(" ")
        if tag in VOID_TAGS or (
            tag not in BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        parent, (scope, markers) = self._open[-1], _classify_element(tag, attributes)
        inherited_markers = parent.furniture
        if scope == MAIN or (scope == ARTICLE and inherited_markers == {"form"}):
            inherited_markers &= {"hidden", "template"}
        elif tag == "h1" and parent.scope == ARTICLE:
            inherited_markers -= {"header"}
        element = _Element(
            tag, max(scope, parent.scope), inherited_markers | markers, len(self.blocks)
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._open_blocks.append(element)

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        # The end tag of a misnested formatting element does not close the block it overlaps.
        elif self._open[-1] is self._open_blocks[-1] and tag not in BOILERPLATE_TAGS:
            return
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            self._close_innermost()

    def _close_innermost(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.tag in BLOCK_TAGS:
            self._end_block()
            self._open_blocks.pop()
            if element.content:
                digest = compute_digest([element.tag.encode(), *element.content])
                self.subtrees.append(
                    Subtree(digest, element.first_block, len(self.blocks))
                )
                self._open_blocks[-1].content.append(b"%d" % digest)
