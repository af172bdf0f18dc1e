"""Parse an HTML page into text blocks and hashed subtrees, and extract its main content."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate, compress
from typing import NamedTuple

from xxhash import xxh64_intdigest

from gridloom.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML tags, grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary td th".split()
)
_HEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select textarea".split()
)
_PAGE_TAGS = frozenset("body html main".split())
_WRAPPER_TAGS = frozenset("article div form section".split())
_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup hr menu nav ol "
    "section table tbody tfoot thead tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _PAGE_TAGS | _CONTAINER_TAGS
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dd", "dt"},
    "dd": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tokens in a class, id or role that suggest an element is boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related search share sidebar social sponsor sponsored subscribe".split()
)
_OUTER_BOILERPLATE_NAMES = _BOILERPLATE_NAMES | {"header"}
# Tokens ignored when matching boilerplate names. Any other token, as in `related-work`, makes the match only a hint.
_GENERIC_NAMES = frozenset(
    "area articles bar block bottom box button buttons container form global item left link links list main page post "
    "posts primary reader right section signup site slot stories thread top unit user widget wrap wrapper".split()
)
# Class names that mark an element as content, overriding its other classes.
_CONTENT_NAMES = frozenset("article entry hentry post story".split())
# Headings that start a comments section when they appear outside the article.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\d\s(]*(?:readers?'? )?(?:comments?|comentarios|commentaires|kommentare)[\d\s():]*",
    re.I,
)
# Modifier classes, such as `has-sidebar`, describe a layout or topic rather than the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Block zones: boilerplate, body, main or article. Articles are numbered consecutively from `_IN_ARTICLE`.
_IN_FURNITURE, _IN_BODY, _IN_MAIN, _IN_ARTICLE = range(4)
# The (multiplier, bonus) applied to a zone's character count when scoring it.
_ZONE_WEIGHTS = {_IN_BODY: (1, 0), _IN_MAIN: (2, 25), _IN_ARTICLE: (3, 100)}
_HEADLINE_FACTOR = 4
# Minimum text ratio to keep an additional article, or an element with a boilerplate hint outside any article.
_COMPARABLE_RATIO = 0.25
# Minimum non-link characters for a block outside `<article>` to count as prose.
_MIN_SENTENCE_CHARS = 50
# Fraction that template removal must retain: of all text for an `<article>`, and of the prose for other main content.
_SPARED_MARKED, _SPARED_UNMARKED = 0.5, 0.2

# Content level of a subtree: likely boilerplate, likely content (a single paragraph or part of `<main>`), or in `<article>`.
LIKE_FURNITURE, LIKE_CONTENT, MARKED_CONTENT = range(3)


@dataclass(slots=True)
class _Element:
    tag: str
    zone: int = _IN_BODY
    unseen: bool = False
    first_block: int = 0
    holds_article: bool = False
    in_link: bool = False
    hinted: bool = False
    position: tuple[int, int] | None = None
    content: list[str] = field(default_factory=list)


class PageLayout(NamedTuple):
    """The zone and non-link character count of each block, and the index of the headline block."""

    zones: list[int]
    weights: list[int]
    headline: int | None


class ParsedPage(NamedTuple):
    """A parsed HTML page. `story` is a fingerprint shared by versions of the same article.

    Each subtree is a tuple of (hash, start block, end block, content level). Subtrees that contain an entire
    article are omitted.
    """

    story: int
    blocks: list[str]
    layout: PageLayout
    subtrees: list[tuple[int, int, int, int]]


def parse_page(html: str) -> ParsedPage:
    """Parse a page, tolerating malformed HTML."""
    parser = _PageParser(html)
    if parser.around_headline and max(parser.zones, default=0) < _IN_ARTICLE:
        # The only article with a headline was classified as boilerplate, so treat its ancestors as layout wrappers.
        parser = _PageParser(html, wrappers=parser.around_headline)
    layout = parser.layout()
    content_mask = article_mask(layout, [True] * len(parser.blocks))
    key_blocks = list(compress(parser.blocks, content_mask))
    if max(compress(layout.zones, content_mask), default=0) >= _IN_ARTICLE:
        # Hash only the longest blocks of an `<article>`: short ones, such as update timestamps, vary between versions.
        key_blocks.sort(key=len, reverse=True)
        half_length = sum(map(len, key_blocks)) / 2
        key_blocks = [
            text
            for text, offset in zip(
                key_blocks, accumulate(map(len, key_blocks), initial=0)
            )
            if offset <= half_length
        ]
    return ParsedPage(_digest(key_blocks), parser.blocks, layout, parser.subtrees)


def non_template_mask(
    layout: PageLayout, template_subtrees: Sequence[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of blocks to keep, given the page count and block range of each candidate template subtree.

    If too little of the article would remain, the page is one of many near-duplicates. Its least frequent subtrees
    are then treated as the article, and only more frequent ones are removed as template.
    """
    content_mask = article_mask(layout, [True] * len(layout.zones))
    has_article_tag = (
        max(compress(layout.zones, content_mask), default=0) >= _IN_ARTICLE
    )
    prose_chars = [
        weight * (is_content and (has_article_tag or weight >= _MIN_SENTENCE_CHARS))
        for weight, is_content in zip(layout.weights, content_mask)
    ]
    min_retained_chars = min(
        sum(prose_chars) * (_SPARED_MARKED if has_article_tag else _SPARED_UNMARKED),
        sum(prose_chars) - _MIN_SENTENCE_CHARS,
    )
    for max_pages in [0, *sorted({n_pages for n_pages, _, _ in template_subtrees})]:
        keep_mask = _outside_ranges_mask(
            (
                (start, end)
                for n_pages, start, end in template_subtrees
                if n_pages > max_pages
            ),
            len(prose_chars),
        )
        if sum(compress(prose_chars, keep_mask)) >= min_retained_chars:
            break
    return keep_mask


def article_mask(layout: PageLayout, keep_mask: Sequence[bool]) -> list[bool]:
    """Return a mask of article blocks, choosing the container with the most retained text, weighted by its markup."""
    chars_by_zone = Counter()
    for zone, weight in compress(zip(layout.zones, layout.weights), keep_mask):
        chars_by_zone[zone] += weight
    del chars_by_zone[_IN_FURNITURE]
    headline_zone = (
        layout.zones[layout.headline]
        if layout.headline is not None and keep_mask[layout.headline]
        else None
    )

    def score_zone(zone: int) -> int:
        factor, bonus = _ZONE_WEIGHTS[min(zone, _IN_ARTICLE)]
        return (
            chars_by_zone[zone]
            * factor
            * (_HEADLINE_FACTOR if zone == headline_zone and zone != _IN_BODY else 1)
            + bonus
        )

    best_zone = max(chars_by_zone, key=score_zone, default=_IN_BODY)
    comparable_zones = {
        zone
        for zone in chars_by_zone
        if min(zone, best_zone) >= _IN_ARTICLE
        and chars_by_zone[zone] >= _COMPARABLE_RATIO * chars_by_zone[best_zone]
    }
    return [
        keep and (zone == best_zone or zone in comparable_zones)
        for zone, keep in zip(layout.zones, keep_mask)
    ]


def _outside_ranges_mask(
    ranges: Iterable[tuple[int, int]], n_blocks: int
) -> list[bool]:
    depth_deltas = [0] * (n_blocks + 1)
    for start, end in ranges:
        depth_deltas[start] += 1
        depth_deltas[end] -= 1
    return [not depth for depth in accumulate(depth_deltas[:-1])]


def _digest(parts: list[str]) -> int:
    return xxh64_intdigest("\n".join(parts).encode()) >> 1


class _PageParser(HTMLParser):
    """Lenient HTML parser that tracks open elements and hashes each block element from its text and children."""

    def __init__(self, html: str, wrappers: frozenset = frozenset()):
        super().__init__()
        self.wrappers = wrappers
        self.around_headline = frozenset()
        self.open = [_Element("")]
        self.open_blocks = list(self.open)
        self.open_tags = Counter()
        self.text = []
        self.linked = 0
        self.articles = 0
        self.headline = None
        self.blocks = []
        self.zones = []
        self.weights = []
        self.subtrees = []
        self.hinted = []
        self.feed(html)
        self.close()

    def layout(self) -> PageLayout:
        """Build the page layout, resolving boilerplate hints.

        A hinted element is boilerplate if it is mostly links, or a small part of the page outside semantic content tags.
        """
        cum_non_link_chars, cum_chars = (
            [0, *accumulate(sizes)] for sizes in (self.weights, map(len, self.blocks))
        )

        def is_boilerplate(start: int, end: int, lacks_content_tag: bool) -> bool:
            non_link_chars = cum_non_link_chars[end] - cum_non_link_chars[start]
            return 2 * non_link_chars < cum_chars[end] - cum_chars[start] or (
                lacks_content_tag
                and non_link_chars < _COMPARABLE_RATIO * cum_non_link_chars[-1]
            )

        keep_mask = _outside_ranges_mask(
            (element[:2] for element in self.hinted if is_boilerplate(*element)),
            len(self.blocks),
        )
        zones = [
            zone if keep else _IN_FURNITURE for zone, keep in zip(self.zones, keep_mask)
        ]
        return PageLayout(zones, self.weights, self.headline)

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self._end_text()
            while tag in _IMPLICITLY_CLOSED_BY.get(self.open_blocks[-1].tag, ()):
                self.handle_endtag(self.open_blocks[-1].tag)
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        if tag == "h1" and self.open_tags["article"] and not self.around_headline:
            self.around_headline = frozenset(
                ancestor.position
                for ancestor in self.open
                if ancestor.tag in _WRAPPER_TAGS
            )
        element = self._element(tag, dict(attrs))
        element.position, element.in_link = (
            self.getpos(),
            tag == "a" or self.open[-1].in_link,
        )
        self.open.append(element)
        self.open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self.open_blocks.append(element)

    def handle_endtag(self, tag):
        # A misnested inline end tag must not close a block element opened inside it.
        while self.open_tags[tag] and (
            tag in _BLOCK_TAGS
            or self.open[-1].unseen
            or self.open[-1].tag not in _BLOCK_TAGS
        ):
            if self._end_element() == tag:
                return

    def handle_data(self, data):
        if not self.open[-1].unseen:
            self.text.append(data)
            self.linked += len(data.strip()) * self.open[-1].in_link

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        while len(self.open) > 1:
            self._end_element()
        self._end_text()

    def _element(self, tag: str, attrs: dict) -> _Element:
        parent = self.open[-1]
        is_hidden, token_sets = parent.unseen or tag in _NON_TEXT_TAGS, []
        if attrs and tag not in _PAGE_TAGS:
            is_hidden = (
                is_hidden
                or "hidden" in attrs
                or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""))
            )
            # Only use ids on containers: heading and paragraph ids are usually generated from their text.
            attr_names = (
                ("class", "role", "id") if tag in _CONTAINER_TAGS else ("class", "role")
            )
            labels = _MODIFIER_CLASS_PATTERN.sub(
                "", " ".join(filter(None, map(attrs.get, attr_names)))
            ).split()
            token_sets = [
                {token.lower() for token in _NAME_TOKEN_PATTERN.findall(label)}
                for label in labels
            ]
        if tag == "main" or attrs.get("role") == "main":
            return _Element(
                tag,
                max(parent.zone, _IN_MAIN),
                is_hidden,
                len(self.blocks),
                holds_article=True,
            )

        boilerplate_names = (
            _BOILERPLATE_NAMES if parent.zone >= _IN_MAIN else _OUTER_BOILERPLATE_NAMES
        )
        hints = [tokens for tokens in token_sets if tokens & boilerplate_names]
        has_boilerplate_name = any(
            tokens - _GENERIC_NAMES <= boilerplate_names for tokens in hints
        )
        has_content_name = any(
            tokens and tokens <= _CONTENT_NAMES for tokens in token_sets
        )
        # Treat a nested article as a user comment.
        in_boilerplate_position = (tag == "header" and parent.zone < _IN_MAIN) or (
            tag == "article" and parent.zone >= _IN_ARTICLE
        )
        is_exempt = self.open_tags["pre"] or self.getpos() in self.wrappers
        if (
            tag in _BOILERPLATE_TAGS
            or in_boilerplate_position
            or (has_boilerplate_name and not has_content_name)
        ) and not is_exempt:
            return _Element(
                tag,
                _IN_FURNITURE,
                is_hidden or tag not in _BLOCK_TAGS,
                len(self.blocks),
            )
        if tag == "article" and parent.zone != _IN_FURNITURE:
            self.articles += 1
            return _Element(
                tag,
                _IN_ARTICLE + self.articles - 1,
                is_hidden,
                len(self.blocks),
                holds_article=True,
            )
        has_boilerplate_hint = bool(hints) and not (has_content_name or is_exempt)
        return _Element(
            tag,
            parent.zone,
            is_hidden,
            len(self.blocks),
            holds_article=tag in _PAGE_TAGS,
            hinted=has_boilerplate_hint,
        )

    def _end_text(self) -> None:
        if self.text and (text := " ".join("".join(self.text).split())):
            parent = self.open_blocks[-1]
            if (
                parent.tag in _HEADING_TAGS
                and self.articles
                and parent.zone < _IN_ARTICLE
                and _COMMENTS_HEADING_PATTERN.fullmatch(text)
            ):
                parent.zone = self.open_blocks[-2].zone = _IN_FURNITURE
            if (
                parent.tag == "h1"
                and self.headline is None
                and parent.zone != _IN_FURNITURE
            ):
                self.headline = len(self.blocks)
            self.blocks.append(text)
            self.zones.append(parent.zone)
            self.weights.append(max(len(text) - self.linked, 0))
            parent.content.append(text)
        self.text.clear()
        self.linked = 0

    def _end_element(self) -> str:
        element = self.open.pop()
        self.open_tags[element.tag] -= 1
        if element.tag in _BLOCK_TAGS:
            self._end_text()
            self.open_blocks.pop()
        if element.content:
            digest = _digest([element.tag, *element.content])
            parent = self.open_blocks[-1]
            parent.content.append(f"<{digest}>")
            parent.holds_article |= element.holds_article
            if element.hinted and not element.holds_article:
                lacks_content_tag = (
                    element.zone == _IN_BODY and element.tag != "section"
                )
                self.hinted.append(
                    (element.first_block, len(self.blocks), lacks_content_tag)
                )
            if not element.holds_article:
                is_paragraph = len(self.blocks) == element.first_block + 1
                is_likely_content = element.zone > _IN_BODY or (
                    element.zone == _IN_BODY and is_paragraph
                )
                inferred_level = LIKE_CONTENT if is_likely_content else LIKE_FURNITURE
                content_level = (
                    MARKED_CONTENT if element.zone >= _IN_ARTICLE else inferred_level
                )
                self.subtrees.append(
                    (digest, element.first_block, len(self.blocks), content_level)
                )
        return element.tag
