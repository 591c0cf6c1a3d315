"""A lenient, linear-time HTML parser that builds a tree of block elements and their text runs."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Tag names grouped by their role in the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)

# Maps a start tag to the open elements that it implicitly closes (their end tags are optional).
IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}} | dict.fromkeys(
    ("dd", "dt"), {"dd", "dt"}
)
IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"})

_MARKUP = re.compile(
    r"""<!--.*?(?:--!?>|\Z)
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{99,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


@dataclass
class Element:
    """A block element. ``parent`` indexes the element list; ``names`` holds its class, id, role and itemprop values."""

    tag: str
    parent: int
    classes: str = ""
    names: str = ""


class Block(NamedTuple):
    """A run of visible text directly inside the element at index ``owner``."""

    owner: int
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    owner: int
    in_link: bool
    hidden: bool


class PageTree:
    """A parsed page: ``elements`` in pre-order with the body at index 0, and text ``blocks`` in document order.

    Inline elements whose class, id, role or itemprop matches ``exclude_pattern`` are treated as hidden.
    """

    def __init__(self, html: str, exclude_pattern: re.Pattern):
        self.elements = [Element("body", 0)]
        self.blocks = []
        self._unwanted = exclude_pattern
        self._open = [_OpenElement("body", 0, False, False)]
        self._n_open = Counter()
        self._parts, self._link_chars = [], 0
        position = 0
        while markup := _MARKUP.search(html, position):
            self._text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["end"]:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS and not markup["attributes"].endswith("/"):
                position = _RAW_TEXT_END[tag].search(html, position).start()
            elif tag not in ("", "html", "head", "body"):
                self._start(tag, markup["attributes"])
        self._text(html[position:])
        self._end_block()

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if tag in BLOCK_TAGS:
            while (
                open_tag := self.elements[self._open[-1].owner].tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
        elif tag in VOID_TAGS or (tag != "a" and attribute_text.endswith("/")):
            return
        _, owner, in_link, hidden = self._open[-1]
        attributes, names = {}, ""
        if attribute_text:
            attributes = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE.findall(attribute_text)
            }
            names = " ".join(
                attributes[name]
                for name in ("class", "id", "role", "itemprop")
                if name in attributes
            )
            hidden |= "hidden" in attributes or bool(
                _HIDDEN_STYLE.search(attributes.get("style", ""))
            )
        if tag in BLOCK_TAGS:
            self.elements.append(
                Element(tag, owner, attributes.get("class", ""), names)
            )
            owner = len(self.elements) - 1
        else:
            hidden |= tag in NON_PROSE_TAGS or bool(
                not self._n_open["pre"] and self._unwanted.search(names)
            )
        self._open.append(
            _OpenElement(
                tag, owner, in_link or (tag == "a" and "href" in attributes), hidden
            )
        )
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        while self._n_open[tag]:
            closed_tag = self._open[-1].tag
            if closed_tag in BLOCK_TAGS:
                self._end_block()
            self._open.pop()
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                return
        if tag in ("p", "br"):
            self._end_block()

    def _text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].hidden:
            self._parts.append(unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", raw_text)))
            if self._open[-1].in_link:
                self._link_chars += len(" ".join(self._parts[-1].split()))

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(Block(self._open[-1].owner, text, self._link_chars))
        self._parts, self._link_chars = [], 0
