"""Lenient HTML parser that builds a well-nested tree of block elements and text blocks."""

import re
import string
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML elements that start a new text block. The void ones have no content.
VOID_TAGS = frozenset("br hr".split())
BLOCK_TAGS = VOID_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements whose content is not rendered as text.
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script select style svg template textarea title"
)
# Maps a start tag to the open elements it implicitly closes. Any block closes a `p`.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# Tags that mark boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
# Keywords in a class, id or role for third-party content, layout components and generic containers.
_NON_CONTENT_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts comment comments consent cookie cookies
    newsletter promo replies reply sponsor sponsored subscribe""".split()
)
_LAYOUT_WORDS = frozenset(
    """alert banner breadcrumb breadcrumbs complementary contentinfo dialog footer header masthead
    menu modal nav navbar navigation notice pagination popup related share sharing sidebar social
    toolbar widget""".split()
)
_NEUTRAL_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons container content entry form
    global icons inline inner item items js left link links list main media outer page panel post
    posts primary reader right secondary section site slot text thread title top unit user wrap
    wrapper""".split()
)
# Ad formats and placements, which are as uninformative as the neutral words.
_AD_FORMAT_WORDS = frozenset(
    """billboard desktop holder infeed leaderboard mobile placeholder placement rectangle
    skyscraper sticky zone""".split()
)
# Layout components made up of links. As a section id, these may be the section's title instead.
_NAVIGATION_WORDS = frozenset("breadcrumbs menu navigation pagination toolbar".split())
_SECTION_TAGS = frozenset("section h2 h3 h4 h5 h6".split())
# Label prefixes for boilerplate, named layout components, and partial keyword matches within a
# longer name, such as `market-share`.
FURNITURE, LAYOUT, HINT = MARKS = "!~?"
# Prefixes of modifier classes, which describe an element's content or layout, e.g. `has-sidebar`.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_TOKEN = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:-->|\Z))
    |({"|".join(_NON_RENDERED_TAGS.split())})(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1\b[^>]*+>?|\Z))
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)>?
    |[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"\b(?=[a-f]*+\d)[0-9a-f]{5,}+|\d{3,}")
_MARKING_ATTRIBUTE = re.compile(r"class|hidden|style|role|id\s*=", re.IGNORECASE)


class Block(NamedTuple):
    """The text between two block tags, with its index in the page and link character count."""

    number: int
    text: str
    link_chars: int


@dataclass(slots=True)
class Element:
    """A block element, labelled with an optional MARKS prefix, its tag and first class or id."""

    tag: str
    label: str
    children: list["Element | Block"] = field(default_factory=list)


def _classify_name(name: str, tag: str) -> str:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    words = [
        word
        for word in words
        if word not in _NEUTRAL_WORDS and word not in _AD_FORMAT_WORDS
    ]
    is_keyword = [word in _NON_CONTENT_WORDS or word in _LAYOUT_WORDS for word in words]
    if not any(is_keyword) or name.startswith(_MODIFIER_PREFIXES):
        return ""
    if all(is_keyword):
        return LAYOUT if _NON_CONTENT_WORDS.isdisjoint(words) else FURNITURE
    # Classify by the last word: `acme-comments` is a comment section, but `comments-open` is not.
    return FURNITURE if tag == "div" and words[-1] in _NON_CONTENT_WORDS else HINT


def build_element_label(tag: str, attributes: str) -> str:
    """Build an element's label, stripping serial numbers because they vary between pages."""
    prefix, names = FURNITURE * (tag in _BOILERPLATE_TAGS), []
    if attributes and _MARKING_ATTRIBUTE.search(attributes):
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        values["id"] = values.get("id", "").rstrip(string.digits)
        names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
        names = _SERIAL_NUMBER.sub("", names).split()
        is_hidden = (
            "hidden" in values
            or values.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE.search(values.get("style", "")))
        )
        is_anchor = (
            tag in _SECTION_TAGS
            and names == [values["id"]]
            and names[0] in _NAVIGATION_WORDS
        )
        name_marks = (
            HINT if is_anchor else "".join(_classify_name(name, tag) for name in names)
        )
        prefix = min(
            prefix + FURNITURE * is_hidden + name_marks, key=MARKS.index, default=""
        )
        tag = values["role"] if values.get("role") in ("main", "article") else tag
    return prefix + ".".join([tag, *names[:1]])


class _TreeBuilder:
    """Builds the element tree from a page's tokens in document order."""

    def __init__(self):
        self.open = [Element("", "body")]
        self.n_open = Counter()
        self.parts: list[str] = []
        self.n_blocks = self.link_chars = 0
        self.in_link = False
        # Open tags of an inline boilerplate element, such as a button, whose text is skipped.
        self.muted: list[str] = []

    def text(self, text: str) -> None:
        if not self.muted:
            self.parts.append(_decode_entities(text))
            self.link_chars += len(text) if self.in_link else 0

    def inline_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self.in_link = not is_end_tag and "href" in attributes.lower()
        if self.muted:
            if tag == self.muted[-1]:
                self.muted = self.muted[:-1] if is_end_tag else [*self.muted, tag]
        elif not is_end_tag and tag in ("a", "button", "ins", "label", "small", "span"):
            if self.open[-1].tag != "pre" and build_element_label(tag, attributes)[
                0
            ] in (FURNITURE, LAYOUT):
                self.muted = [tag]

    def block_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        self.end_block()
        if tag in VOID_TAGS:
            return
        self.muted = []
        if is_end_tag:
            self._close(tag)
            return
        while self.open[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self.n_open[self.open.pop().tag] -= 1
        element = Element(tag, build_element_label(tag, attributes))
        self.open[-1].children.append(element)
        self.open.append(element)
        self.n_open[tag] += 1

    def _close(self, tag: str) -> None:
        self.in_link = False
        n_open = self.n_open[tag]
        while 0 < n_open == self.n_open[tag]:
            self.n_open[self.open.pop().tag] -= 1

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                block = Block(self.n_blocks, text, min(self.link_chars, len(text)))
                self.open[-1].children.append(block)
                self.n_blocks += 1
            self.parts, self.link_chars = [], 0


def _decode_entities(text: str) -> str:
    if "&#" in text:
        # Truncate to avoid Python's int conversion limit. Eight digits already exceed Unicode's range.
        text = re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text)
    return unescape(text)


def parse(html: str) -> Element:
    """Parse a page into a tree of elements and text blocks.

    Character references are decoded and whitespace is collapsed. Inline tags are stripped, and a
    line break ends a block. Missing end tags are inferred and unmatched ones are ignored.
    """
    builder = _TreeBuilder()
    tokens = _TOKEN.split(html.removeprefix("\ufeff"))
    builder.text(tokens[0])
    for slash, tag, attributes, text in zip(
        *(tokens[group::5] for group in range(2, 6))
    ):
        if tag:
            tag = tag.lower()
            handle_tag = builder.block_tag if tag in BLOCK_TAGS else builder.inline_tag
            handle_tag(tag, bool(slash), attributes)
        if text:
            builder.text(text)
    builder.end_block()
    return builder.open[0]
