"""Parse possibly malformed HTML into a tree of block-level elements and their text blocks."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

# Block-level tags: those that contain prose, and those that divide a page into regions.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption caption address summary".split()
)
REGION_TAGS = frozenset(
    "div main article section nav header footer aside form fieldset dialog menu details center hgroup "
    "table thead tbody tfoot tr td th".split()
)
_BLOCK_TAGS = PROSE_TAGS | REGION_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
_IGNORED_TAGS = frozenset(
    "button select svg canvas object video audio template label".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(f"</{tag}", re.I)
    for tag in "script style title textarea noscript iframe noframes".split()
}

# Start tag -> (open tags it implicitly closes, ancestor tags that act as scope boundaries).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("nav header footer aside form dialog menu".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disqus footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored "
    "subscribe widget".split()
)
_MODIFIER_WORDS = frozenset("has no with tag category".split())

_MAX_DEPTH = 128
_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(slots=True)
class Element:
    """A block-level HTML element.

    `name` is its first class or its id, with digits removed. `is_furniture` marks boilerplate, and
    `blocks` holds the indices of the text blocks directly inside the element.
    """

    tag: str
    name: str = ""
    is_furniture: bool = False
    children: list[Element] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)


class Page:
    """A parsed page: its `root` element, text `blocks` in document order and per-block `link_chars` counts.

    Text in scripts, styles, form controls, comments and hidden elements is dropped. Character
    references are decoded and whitespace is collapsed. Elements nested deeper than `_MAX_DEPTH`
    are flattened, preserving their text.
    """

    def __init__(self, html: str):
        self.root = Element("body")
        self.blocks = []
        self.link_chars = []
        # Stack of open tags: (tag, block element that receives its text, is_hidden, is_link).
        self._open = [("body", self.root, False, False)]
        self._run, self._linked = [], 0
        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups()
            if not tag:
                continue
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
                position = end_match.start() if end_match else len(html)
            else:
                self._start(tag, attributes)
        self._text(html[position:])
        self._end_block()

    def _text(self, text: str) -> None:
        _, _, is_hidden, is_link = self._open[-1]
        if not is_hidden:
            self._run.append(unescape(text))
            self._linked += is_link * len(self._run[-1])

    def _end_block(self) -> None:
        if not self._run:
            return
        if text := " ".join("".join(self._run).split()):
            self._open[-1][1].blocks.append(len(self.blocks))
            self.blocks.append(text)
            self.link_chars.append(min(self._linked, len(text)))
        self._run, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._text(" ")
        elif tag == "hr" or tag in _BLOCK_TAGS:
            self._end_block()
            if self._open[-1][1].tag == "p":
                self._close({"p"}, ())
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if (
            tag in _VOID_TAGS
            or len(self._open) > _MAX_DEPTH
            or tag in _IGNORED_TAGS
            and attributes.endswith("/")
        ):
            return

        _, element, is_parent_hidden, is_link = self._open[-1]
        name, is_boilerplate, is_hidden = (
            _parse_attributes(attributes) if attributes else ("", False, False)
        )
        # Avoid false positives: heading ids come from the heading text, and classes in <pre> from syntax highlighting.
        is_boilerplate &= tag not in ("h1", "h2", "h3") and element.tag != "pre"
        if tag in _BLOCK_TAGS:
            parent = element
            element = Element(tag, name, is_boilerplate or tag in _BOILERPLATE_TAGS)
            parent.children.append(element)
        else:
            is_hidden |= is_boilerplate or tag in _IGNORED_TAGS
        self._open.append(
            (
                tag,
                element,
                is_parent_hidden or is_hidden,
                is_link or tag == "a" and "href" in attributes.lower(),
            )
        )

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(
            {tag}, () if tag in _BLOCK_TAGS or tag in _IGNORED_TAGS else _BLOCK_TAGS
        )

    def _close(self, tags, boundary_tags) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] in tags:
                del self._open[depth:]
                return
            if self._open[depth][0] in boundary_tags:
                return


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Parse an element's attribute string into `(name, is_boilerplate, is_hidden)`."""
    attrs = {
        name.lower(): double_quoted or single_quoted or unquoted
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            attributes
        )
    }
    names = f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}".split()
    # Ignore long names, which are slugs, and modifiers like `has-sidebar`, which describe the contents.
    tokenized_names = [
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names
    ]
    is_boilerplate = any(
        _BOILERPLATE_WORDS.intersection(words)
        and len(words) <= 3
        and words[0] not in _MODIFIER_WORDS
        for words in tokenized_names
    )
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    is_hidden |= bool(_HIDING_STYLE.search(attrs.get("style", "")))
    return (
        "-".join(tokenized_names[0]) if tokenized_names else "",
        is_boilerplate,
        is_hidden,
    )
