"""Split an HTML page into text blocks annotated with features derived from the markup.

The parser runs in linear time and tolerates malformed input, including unclosed tags, unmatched
end tags and truncated pages.
"""

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from enum import IntEnum
from itertools import compress
from typing import NamedTuple

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s="'/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")

# HTML tags grouped by their role in text extraction.
_NON_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe template noframes".split()
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_LANDMARK_TAGS = set("nav aside header footer menu dialog".split())
_CONTROL_TAGS = set("button select label svg canvas audio video object".split())
_CONTAINER_TAGS = _LANDMARK_TAGS | set(
    "main article section div form fieldset center".split()
)
_ROOT_TAGS = {"html", "body"}
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    _ROOT_TAGS,
    _HEADING_TAGS,
    "p pre blockquote address hr ul ol li dl dt dd table caption tr td th".split(),
    "figure figcaption details summary".split(),
)
_IMPLICITLY_CLOSED_TAGS = {"li", "dt", "dd", "td", "th", "tr", "a"}

# Common class, id and role keywords. They indicate, respectively, embedded boilerplate such as ads,
# page layout components, or only an element's generic type or position.
_INSET_WORDS = set(
    """ad ads advert adverts advertisement advertising comment comments consent cookie cookies
    copyright disqus newsletter notice promo related replies reply share sharing social sponsor
    sponsored subscribe""".split()
)
_LAYOUT_WORDS = set(
    """banner breadcrumb breadcrumbs complementary contentinfo dialog footer header masthead menu
    modal nav navbar navigation pagination popup sidebar widget""".split()
)
_NEUTRAL_WORDS = set(
    """area article articles bar block body bottom box button buttons container content entry form
    icons inner item left links list main media outer page panel post posts primary reader right
    secondary section signup site slot stories text thread top unit user wrap wrapper""".split()
)
# Word boundaries in camelCase and concatenated names, such as "rightSidebar" and "commentlist".
_WORD_BREAK = re.compile(
    r"(?<=[a-z])(?=[A-Z])|(?<=[a-z])(?<![sS]ide)(?<![nN]av)"
    r"(?=(?:area|bar|block|box|container|links|list|section|slot|wrapper)\b)"
)
# Modifier classes such as "has-sidebar" or "tag-cookies" do not identify the element's role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_ARTICLE_NAME = re.compile(
    r"(?:^|\s)(?:article|post|entry|story|content|main)(?:[-_]?(?:body|content|text))?(?:\s|$)",
    re.IGNORECASE,
)

# How strongly the markup identifies content as the main article, from weakest to strongest.
UNMARKED, MAIN_AREA, ARTICLE = 0, 1, 2

_SENTENCE_CHARS = 70


class BoilerplateHint(IntEnum):
    """Markup evidence that a block is boilerplate, ordered from weakest to strongest."""

    PLAIN = 0
    HINTED = 1
    """A name mixes a boilerplate keyword with other words, as in ``social-impact``."""
    MARGIN = 2
    """The block is in a form, or in an element named solely as a layout component."""
    INSET = 3
    """The block is in an element named solely as an ad, a notice or a comment."""
    LANDMARK = 4
    """The block is in a landmark or a control, or is hidden."""


class Block(NamedTuple):
    """A run of text between block-level tags.

    Element ids are assigned in document order, with 0 for the page itself. ``container`` is the id
    range of the enclosing container and all its descendants. ``article`` is the id of the outermost
    enclosing article, if any.
    """

    text: str
    link_chars: int
    heading: int
    container: range
    article: int
    marking: int
    setting: BoilerplateHint


class _Element(NamedTuple):
    """An open element and its inherited state. ``region`` is the nearest hinted element's id."""

    tag: str = ""
    number: int = 0
    container: int = 0
    article: int = 0
    region: int = 0
    marking: int = UNMARKED
    heading: int = 0
    link: bool = False


class _Region(NamedTuple):
    """An element with its own boilerplate hint. ``outer`` is the id of its parent region."""

    setting: BoilerplateHint
    outer: int
    is_header: bool


def split_blocks(page: str) -> list[Block]:
    """Split a page into ordered text blocks, decoding entities and collapsing whitespace."""
    builder = _BlockBuilder()
    for text, is_closing, tag, attributes in _tokenize_html(page):
        if text:
            builder.add_text(text)
        if is_closing:
            builder.close(tag)
        elif tag:
            builder.open(tag, attributes)
    return builder.blocks()


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(text, is_closing, tag, attributes)`` for each text span and the next tag, if any."""
    pos = 0
    while match := _MARKUP.search(page, pos):
        text, pos = page[pos : match.start()], match.end()
        closing_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _NON_TEXT_END_PATTERNS and not closing_slash:
            if not attributes.endswith("/"):
                pos = _NON_TEXT_END_PATTERNS[tag].search(page, pos).end()
            tag = ""
        yield text, bool(closing_slash), tag, attributes
    yield page[pos:], False, "", ""


class _BlockBuilder:
    """Tracks open elements and accumulates completed blocks while a page is parsed."""

    def __init__(self) -> None:
        self._stack = [_Element()]
        self._open = Counter()
        self._count = 0
        self._pieces: list[str] = []
        self._link_chars = 0
        self._found: list[tuple[str, int, _Element]] = []
        self._regions: dict[int, _Region] = {}
        self._last_inside: dict[int, int] = {}

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub("�", text))
        self._pieces.append(text)
        if self._stack[-1].link:
            self._link_chars += len(" ".join(text.split()))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1].tag == tag:
            self.close(tag)
        if tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS or (tag != "a" and attributes.endswith("/")):
            return
        self._count += 1
        element = self._child(tag, attributes)
        if element.region != self._stack[-1].region:
            self._end_block()
        self._stack.append(element)
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        depth = self._open[tag]
        while depth and self._open[tag] == depth:
            element = self._stack[-1]
            if element.tag in _BLOCK_TAGS and tag not in _BLOCK_TAGS:
                self._end_block()
            if element.region == element.number:
                self._end_block()
            if element.container == element.number:
                self._last_inside[element.number] = self._count
            self._open[self._stack.pop().tag] -= 1

    def blocks(self) -> list[Block]:
        self._end_block()
        hints = self._settings(self._wrappers())
        return [
            Block(
                text,
                link_chars,
                element.heading,
                range(
                    element.container,
                    self._last_inside.get(element.container, self._count) + 1,
                ),
                element.article,
                element.marking,
                hints[element.region],
            )
            for text, link_chars, element in self._found
        ]

    def _child(self, tag: str, attributes: str) -> _Element:
        parent, element_id = self._stack[-1], self._count
        attrs = {
            name.lower(): v.strip("\"'") for name, v in _ATTRIBUTE.findall(attributes)
        }
        names = " ".join(
            attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        region_id = parent.region
        content_level = parent.marking
        hint = self._own_setting(tag, names)
        if "hidden" in attrs or _INVISIBLE_STYLE.search(attrs.get("style", "")):
            hint = BoilerplateHint.LANDMARK
        if hint:
            is_header = bool(content_level) and (
                tag == "header" or "header" in names.lower()
            )
            region_id, self._regions[element_id] = element_id, _Region(
                hint, region_id, is_header
            )
        elif tag in _HEADING_TAGS and region_id and self._regions[region_id].is_header:
            # An article's title is part of its content, even inside the article's header.
            region_id = self._regions[region_id].outer
        if tag == "article":
            content_level = ARTICLE
        elif tag == "main" or (
            tag in ("div", "section", "td") and _ARTICLE_NAME.search(names)
        ):
            content_level = max(content_level, MAIN_AREA)
        return _Element(
            tag,
            element_id,
            element_id if tag in _CONTAINER_TAGS else parent.container,
            parent.article or (element_id if tag == "article" else 0),
            region_id,
            content_level,
            int(tag[1]) if tag in _HEADING_TAGS else parent.heading,
            parent.link or (tag == "a" and "href" in attrs),
        )

    def _own_setting(self, tag: str, names: str) -> BoilerplateHint:
        if tag in _LANDMARK_TAGS or tag in _CONTROL_TAGS:
            return BoilerplateHint.LANDMARK
        if (
            tag in _HEADING_TAGS
            or tag in _ROOT_TAGS
            or self._open["pre"]
            or self._open["code"]
        ):
            return BoilerplateHint.PLAIN
        name_hint = (
            BoilerplateHint.PLAIN if names.isspace() else _hint_from_names(names)
        )
        if tag == "form":
            return max(name_hint, BoilerplateHint.MARGIN)
        return (
            BoilerplateHint.PLAIN
            if name_hint is BoilerplateHint.HINTED and tag not in _BLOCK_TAGS
            else name_hint
        )

    def _settings(self, wrapper_ids: set[int]) -> dict[int, BoilerplateHint]:
        """Map each region to the strongest hint on it or its ancestors, ignoring wrappers' hints."""
        hints = {0: BoilerplateHint.PLAIN}
        for region_id, region in self._regions.items():
            own_hint = (
                BoilerplateHint.PLAIN if region_id in wrapper_ids else region.setting
            )
            hints[region_id] = max(own_hint, hints[region.outer])
        return hints

    def _wrappers(self) -> set[int]:
        """Return the ids of the regions that wrap the main content, whose hints should be ignored.

        The main content is the region with the most article signals: a title, article markup and
        sentence-length text. On a tie, a hinted region needs twice as much text as the unhinted
        part of the page. An ``INSET`` region is only a candidate if it has a title.
        """
        signals = defaultdict(set, {0: set()})
        char_counts = Counter()
        hints = self._settings(set())
        for text, link_chars, element in self._found:
            non_link_chars = 0 if element.heading else len(text) - link_chars
            char_counts[element.region] += non_link_chars * (1 if element.region else 2)
            signal_flags = (
                element.heading == 1,
                element.marking and non_link_chars,
                non_link_chars >= _SENTENCE_CHARS,
            )
            signals[element.region].update(
                compress(("title", "marking", "sentences"), signal_flags)
            )
        candidates = [
            region_id
            for region_id, region_signals in signals.items()
            if (region_signals or not region_id)
            and hints[region_id]
            <= (
                BoilerplateHint.INSET
                if "title" in region_signals
                else BoilerplateHint.MARGIN
            )
        ]
        region_id, wrapper_ids = (
            max(candidates, key=lambda n: (len(signals[n]), char_counts[n])),
            set(),
        )
        while region_id:
            wrapper_ids.add(region_id)
            region_id = self._regions[region_id].outer
        return wrapper_ids

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._found.append((text, self._link_chars, self._stack[-1]))
            self._pieces, self._link_chars = [], 0


def _hint_from_names(names: str) -> BoilerplateHint:
    strongest_hint = BoilerplateHint.PLAIN
    for name in _MODIFIER_CLASS.sub("", _WORD_BREAK.sub("-", names).lower()).split():
        words = set(re.findall("[a-z]+", name)) - _NEUTRAL_WORDS
        unknown_words = words - _INSET_WORDS - _LAYOUT_WORDS
        if unknown_words != words:
            full_match_hint = (
                BoilerplateHint.MARGIN
                if words.isdisjoint(_INSET_WORDS)
                else BoilerplateHint.INSET
            )
            strongest_hint = max(
                strongest_hint,
                BoilerplateHint.HINTED if unknown_words else full_match_hint,
            )
    return strongest_hint
