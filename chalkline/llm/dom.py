"""A lenient HTML parser that builds a tree of block elements with text leaf nodes."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

TEXT_TAG = "#text"
HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

# Boilerplate categories inferred from an element's own markup, in increasing order of confidence:
# - DOUBTFUL: an ambiguous name that may describe the article's layout, such as content-sidebar;
# - FRAME: a header, footer, form or similar, which may wrap the article in malformed markup;
# - INSERT: comments, ads, notices and similar;
# - APART: a hidden element, or one whose tag identifies it as non-content.
UNMARKED, DOUBTFUL, FRAME, INSERT, APART = range(5)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Python limits the length of integer strings; eight digits already exceed the Unicode range.
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_WORD_PATTERN = re.compile(r"[a-z]+")

# Element types, based on the HTML standard.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in ("iframe", "noscript", "script", "style", "textarea", "title")
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset(("html", "head", "body"))
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_TAG_CATEGORIES = {
    **dict.fromkeys("footer form header".split(), FRAME),
    **dict.fromkeys("aside button dialog menu nav select svg template".split(), APART),
}
# Keywords in a class, id or role that indicate the FRAME and INSERT categories.
_FRAME_WORDS = frozenset(
    """banner complementary contentinfo footer header masthead menu nav navbar navigation
    sidebar""".split()
)
_INSERT_WORDS = frozenset(
    """ad ads advert advertisement breadcrumb breadcrumbs comment comments consent cookie cookies
    newsletter notice popup promo related share social sponsor sponsored subscribe""".split()
)
# Words that describe an element's position or structure rather than its purpose.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box buttons container form inner item left links
    list main page panel post posts reader right section signup site slot stories text thread title
    top user widget wrap wrapper""".split()
)
# Names containing these words, such as has-sidebar or tag-social, describe content, not boilerplate.
_MODIFIER_WORDS = frozenset(("category", "has", "no", "tag", "with", "without"))
_ARTICLE_HEADER_NAMES = [
    [word, "header"] for word in ("article", "entry", "post", "story")
]


class Node:
    """An element, or a ``TEXT_TAG`` text block whose ``linked`` counts characters inside links."""

    __slots__ = ("tag", "label", "mark", "children", "text", "linked")

    def __init__(self, tag: str, name: str = "", category: int = UNMARKED) -> None:
        self.tag, self.mark = tag, category
        self.label = f"{tag}.{name}" if name else tag
        self.children: list[Node] = []
        self.text, self.linked = "", 0


def parse_html(html: str) -> Node:
    """Parse any string at any nesting depth, inferring missing end tags and ignoring unmatched ones."""
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            builder.add_text(html[pos : match.start()])
        pos = match.end()
        is_end_tag, tag, attributes = match.groups()
        if not tag or (tag := tag.lower()) in _IMPLIED_TAGS:
            continue
        if is_end_tag:
            builder.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
        else:
            builder.open(tag, attributes)
    builder.add_text(html[pos:])
    builder.end_block()
    return builder.path[0]


class _TreeBuilder:
    def __init__(self) -> None:
        self.path = [Node("body")]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        # Stacks of open inline boilerplate tags, one entry per nesting level. Text in elements
        # flagged by name alone is dropped only if its block contains no other words.
        self._skipped: list[str] = []
        self._named: list[str] = []
        self._named_pieces: list[str] = []

    def add_text(self, raw_text: str) -> None:
        if not self._skipped:
            self._pieces.append(
                text := unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
            )
            self._linked += len(text) * self._in_link
            if self._named:
                self._named_pieces.append(text)

    def end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text and (
            not self._named_pieces
            or _count_alphanumeric([text]) > _count_alphanumeric(self._named_pieces)
        ):
            self.path[-1].children.append(leaf := Node(TEXT_TAG))
            leaf.text, leaf.linked = text, min(self._linked, len(text))
        self._pieces, self._named_pieces, self._linked = [], [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
            return
        name, category = (
            _classify_element(tag, attributes) if attributes else ("", UNMARKED)
        )
        category = max(category, _TAG_CATEGORIES.get(tag, UNMARKED))
        if tag not in _BLOCK_TAGS:
            self._in_link |= tag == "a"
            for stack, opens_scope in (
                (self._skipped, category == APART),
                (self._named, category),
            ):
                if (
                    tag == stack[0] if stack else opens_scope
                ) and not attributes.endswith("/"):
                    stack.append(tag)
            return

        self._end_inline()
        while self.path[-1].tag in ("p", *_IMPLICITLY_CLOSED_TAGS.get(tag, ())):
            self._leave()
        self.path[-1].children.append(node := Node(tag, name, category))
        self.path.append(node)
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in _BLOCK_TAGS:
            self._in_link &= tag != "a"
            for stack in (self._skipped, self._named):
                if tag in stack[:1]:
                    stack.pop()
            return
        self._end_inline()
        self._in_link = False
        while self._open_tags[tag] and self._leave() != tag:
            pass

    def _end_inline(self) -> None:
        self.end_block()
        self._skipped, self._named = [], []

    def _leave(self) -> str:
        self._open_tags[tag := self.path.pop().tag] -= 1
        return tag


def _count_alphanumeric(texts: list[str]) -> int:
    return sum(char.isalnum() for text in texts for char in text)


def _classify_element(tag: str, attributes: str) -> tuple[str, int]:
    """Return the element's first class, id or role (without digits) and its boilerplate category."""
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    first_name = ""
    category = APART if is_hidden else UNMARKED
    for attribute in ("class", "id", "role"):
        for words in filter(
            None, map(_NAME_WORD_PATTERN.findall, values.get(attribute, "").split())
        ):
            category = max(
                category, _classify_name(words, tag, attribute, is_first=not first_name)
            )
            first_name = first_name or "-".join(words)
    return first_name, category


def _classify_name(words: list[str], tag: str, attribute: str, is_first: bool) -> int:
    """Classify a name by its last noun: reader-comments is boilerplate, social-history is ambiguous."""
    nouns = [word for word in words if word not in _LAYOUT_WORDS]
    is_boilerplate = [noun in _FRAME_WORDS or noun in _INSERT_WORDS for noun in nouns]
    if (
        not any(is_boilerplate)
        or words in _ARTICLE_HEADER_NAMES
        or not _MODIFIER_WORDS.isdisjoint(words)
    ):
        return UNMARKED
    # Heading and section ids are often derived from their titles.
    if attribute == "id" and (tag in HEADING_TAGS or not all(is_boilerplate)):
        return (
            UNMARKED
            if tag in HEADING_TAGS or tag in ("article", "p", "section")
            else DOUBTFUL
        )
    if nouns[-1] in _INSERT_WORDS:
        return INSERT
    if all(is_boilerplate) and (is_first or attribute != "class"):
        return FRAME
    return DOUBTFUL if is_boilerplate[0] or is_boilerplate[-1] else UNMARKED
