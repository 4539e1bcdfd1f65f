"""Parse HTML into a sequence of leaf text blocks, each with its tag path."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements, which delimit text blocks. All others are treated as inline.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is excluded from the page's visible text.
HIDDEN_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
NAMING_ATTRIBUTES = ("class", "id", "role")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as has-sidebar or tag-cookies don't describe the element's own role.
INCIDENTAL_NAME = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S+")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none")


class Block(NamedTuple):
    """A span of text between block-level element boundaries.

    Attributes:
        text: The visible text.
        tag: The innermost enclosing block element.
        path: Tags and ``.names`` of all enclosing block elements, plus ``titled`` if an ``h1``
            has been opened in one.
        linked: Link density, i.e. the fraction of the text inside links.
        climb: Number of elements enclosing the previous block that closed before this one.
    """

    text: str
    tag: str
    path: frozenset[str]
    linked: float
    climb: int


class _Element(NamedTuple):
    tag: str
    block_tag: str
    path: frozenset[str]
    is_seen: bool
    depth: int


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.stack = [_Element("", "body", frozenset(), True, 0)]
        self.open_tags = Counter()
        self.pieces: list[str] = []
        self.linked_chars = 0
        self.last_depth = 0
        self.least_depth = 0

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                _, tag, path, _, depth = self.stack[-1]
                link_density = min(1, self.linked_chars / len(text))
                closed_levels = self.last_depth - self.least_depth
                self.blocks.append(Block(text, tag, path, link_density, closed_levels))
                self.last_depth = self.least_depth = depth
            self.pieces, self.linked_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            while self.stack[-1].block_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self.stack[-1].block_tag)
            if self.stack[-1].is_seen:
                self.end_block()
        if tag in VOID_TAGS:
            return self.handle_data(" " if tag == "br" else "")

        if tag == "h1":
            self.stack[-1] = self.stack[-1]._replace(
                path=self.stack[-1].path | {"titled"}
            )
        _, block_tag, path, is_visible, depth = self.stack[-1]
        attributes = dict(attrs)
        if tag in BLOCK_TAGS and tag != "body":
            names = " ".join(filter(None, map(attributes.get, NAMING_ATTRIBUTES)))
            parts = NAME_PART.findall(INCIDENTAL_NAME.sub("", names))
            path |= {tag, *(f".{part.lower()}" for part in parts)}
            block_tag, depth = tag, depth + 1
        elif tag in HIDDEN_TAGS:
            block_tag = tag
        is_hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        is_visible = is_visible and not is_hidden and tag not in HIDDEN_TAGS
        self.stack.append(_Element(tag, block_tag, path, is_visible, depth))
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self.open_tags[tag]:
            if self.stack[-1].tag in BLOCK_TAGS and self.stack[-1].is_seen:
                self.end_block()
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1
            self.least_depth = min(self.least_depth, self.stack[-1].depth)
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if self.stack[-1].is_seen:
            self.pieces.append(data)
            self.linked_chars += len(data) if self.open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)


def leaf_blocks(html: str) -> list[Block]:
    """Return text blocks in page order, decoding character references and collapsing whitespace.

    Missing or misplaced end tags are tolerated.
    """
    parser = _BlockParser()
    # Truncate references: no code point has ten digits, and int() rejects thousands of digits.
    parser.feed(re.sub("&#0*([0-9]{1,10})[0-9]*", r"&#\1", html))
    parser.close()
    parser.end_block()
    return parser.blocks
