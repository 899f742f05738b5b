"""Parse an HTML page into text blocks and hashed subtrees, using its markup to drop boilerplate."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dl dt li ol p pre table tbody td th tr ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_WRAPPER_TAGS = frozenset(
    "address article body center details div fieldset figcaption figure hgroup html legend main "
    "section summary tfoot thead".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _WRAPPER_TAGS
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS)

# Keywords in a class, id or role that indicate ads, and those that indicate any boilerplate.
_AD_HINTS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_HINTS = _AD_HINTS | set(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup related replies reply share sidebar social subscribe widget".split()
)
# Classes such as `has-sidebar` or `tag-social` say nothing about the element's own role.
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_HINT_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
_MENU_LINK_DENSITY = 0.7


class Subtree(NamedTuple):
    """An element spanning the text blocks from `first` (inclusive) to `last` (exclusive).

    `key` is a hash of its tag path and text. It is negative for prose, such as paragraphs and lists.
    """

    key: int
    first: int
    last: int


@dataclass(slots=True)
class _Element:
    tag: str
    hints: frozenset[str]
    place: int
    first: int
    is_silent: bool
    in_article: bool
    last: int = 0
    holds_title: bool = False
    holds_article: bool = False

    @property
    def is_article(self) -> bool:
        return self.tag in ("article", "main")


class _BlockParser(HTMLParser):
    """Collects text blocks and their enclosing block elements, innermost first."""

    def __init__(self):
        super().__init__()
        self.blocks: list[str] = []
        self.link_lengths: list[int] = []
        self.elements: list[_Element] = []
        self._open: list[_Element] = []
        self._open_blocks: list[_Element] = []
        self._open_tags = Counter()
        self._text: list[str] = []
        self._linked = self._silent = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._silent:
                self._end_block()
            return
        is_block = tag in _BLOCK_TAGS and not self._silent
        if is_block:
            tags_to_close = {"p", *_IMPLIED_END_TAGS.get(tag, ())}
            while self._open_blocks and self._open_blocks[-1].tag in tags_to_close:
                self.handle_endtag(self._open_blocks[-1].tag)
            self._end_block()
        hints, is_hidden = _parse_attributes(attrs) if attrs else (frozenset(), False)
        skip_text = (
            tag in _NON_TEXT_TAGS
            or not is_block
            and (is_hidden or bool(hints & _AD_HINTS))
        )
        if is_block and is_hidden:
            hints = _AD_HINTS
        parent_path_hash = self._open_blocks[-1].place if self._open_blocks else 0
        path_hash = xxh3_64_intdigest(tag.encode(), parent_path_hash)
        in_article = self._open_tags["article"] + self._open_tags["main"] > 0
        self._open.append(
            _Element(tag, hints, path_hash, len(self.blocks), skip_text, in_article)
        )
        self._open_tags[tag] += 1
        self._silent += skip_text
        if is_block:
            self._open_blocks.append(self._open[-1])

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag == "p" and not self._silent:
                self._end_block()
            return
        while True:
            innermost = self._open[-1]
            if (
                self._open_blocks
                and innermost is self._open_blocks[-1]
                and tag not in _BLOCK_TAGS
            ):
                return
            self._close_innermost()
            if innermost.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._silent:
            self._text.append(data)
            if self._open_tags["a"]:
                self._linked += len(data.strip())

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_innermost()
        self._end_block()

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append(text)
                self.link_lengths.append(self._linked)
            self._text, self._linked = [], 0

    def _close_innermost(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self._silent -= element.is_silent
        if self._open_blocks and element is self._open_blocks[-1]:
            self._end_block()
            element.last = len(self.blocks)
            element.holds_title |= element.tag == "h1"
            element.holds_article |= element.is_article
            self.elements.append(self._open_blocks.pop())
            if self._open_blocks:
                self._open_blocks[-1].holds_title |= element.holds_title
                self._open_blocks[-1].holds_article |= element.holds_article


def _parse_attributes(attrs: list) -> tuple[frozenset[str], bool]:
    attributes = {name: value or "" for name, value in attrs}
    hint_text = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    words = _HINT_WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", hint_text))
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    return frozenset(map(str.lower, words)), is_hidden


def _mask_blocks_outside(elements: list[_Element], num_blocks: int) -> list[bool]:
    """Return a mask that is True for blocks outside all of `elements`."""
    depth_deltas = [0] * (num_blocks + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.last] -= 1
    return [depth == 0 for depth in accumulate(depth_deltas[:-1])]


def _measure_kept_text(blocks: list[str], keep_mask: list[bool]):
    """Return a function giving an element's retained text length, and the total retained length."""
    offsets = [
        0,
        *accumulate(len(text) * keep for text, keep in zip(blocks, keep_mask)),
    ]
    return lambda element: offsets[element.last] - offsets[element.first], offsets[-1]


def _find_boilerplate(page: _BlockParser) -> list[_Element]:
    """Return boilerplate elements such as menus and ads, always excluding main content wrappers."""
    text_length, total_length = _measure_kept_text(
        page.blocks, [True] * len(page.blocks)
    )

    def wraps_content(element: _Element) -> bool:
        is_large = 2 * text_length(element) > total_length and element.tag not in (
            "header",
            "nav",
        )
        return element.tag in ("html", "body", "main") or (
            element.holds_title
            and (element.holds_article or element.in_article or is_large)
        )

    candidates = (
        e
        for e in page.elements
        if e.tag in _BOILERPLATE_TAGS or e.hints & _BOILERPLATE_HINTS
    )
    return [element for element in candidates if not wraps_content(element)]


def _mask_main_content(page: _BlockParser) -> list[bool]:
    """Return a mask of the blocks in <article> or <main>, falling back to the title's container."""
    keep_mask = _mask_blocks_outside(_find_boilerplate(page), len(page.blocks))
    text_length, total_length = _measure_kept_text(page.blocks, keep_mask)
    articles = [
        element
        for element in page.elements
        if element.is_article and text_length(element)
    ]
    if any(element.tag == "h1" and text_length(element) for element in page.elements):
        # A short article that does not contain the title is just a teaser for another page.
        articles = [
            e for e in articles if e.holds_title or 2 * text_length(e) >= total_length
        ]
    main = max(
        articles,
        key=lambda e: (e.holds_title, e.tag == "article", text_length(e)),
        default=None,
    )
    if main is None:
        link_densities = (
            link_length / len(text)
            for link_length, text in zip(page.link_lengths, page.blocks)
        )
        keep_mask = [
            keep and density < _MENU_LINK_DENSITY
            for keep, density in zip(keep_mask, link_densities)
        ]
        text_length, total_length = _measure_kept_text(page.blocks, keep_mask)
        containers = (
            e for e in page.elements if e.holds_title and e.tag in ("div", "td")
        )
        main = next(
            (
                e
                for e in containers
                if 2 * text_length(e) >= total_length and e.last - e.first > 1
            ),
            None,
        )
    main_range = range(main.first, main.last) if main else range(len(keep_mask))
    return [keep and index in main_range for index, keep in enumerate(keep_mask)]


def outline(html: str) -> tuple[list[str], list[Subtree]]:
    """Return the page's main text blocks in order, and the element subtrees that contain them."""
    page = _BlockParser()
    # HTMLParser may reject `<![...]>` and oversized character references, which browsers tolerate.
    html = _OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html).replace(
        "<![", "<!_["
    )
    page.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    page.close()
    keep_mask = _mask_main_content(page)
    blocks = [text for text, keep in zip(page.blocks, keep_mask) if keep]
    new_indices = [0, *accumulate(keep_mask)]
    hash_prefix_sums = [
        0,
        *accumulate(xxh3_64_intdigest(text.encode()) for text in blocks),
    ]
    subtrees = {}
    for element in page.elements:
        start = int(new_indices[element.first])
        end = int(new_indices[element.last])
        if start < end:
            key = (
                element.place ^ (hash_prefix_sums[end] - hash_prefix_sums[start])
            ) % (1 << 63)
            is_prose = element.tag in _PROSE_TAGS
            # Deduplicate nested elements with the same text, keeping the outermost.
            subtrees[start, end, is_prose] = Subtree(
                ~key if is_prose else key, start, end
            )
    return blocks, list(subtrees.values())
