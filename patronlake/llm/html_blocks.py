"""Parse an HTML page into a flat list of text blocks with numeric features."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading_level",
    "in_furniture",
    "content_mark",
    "mark_shortfall",
    "group_weight",
    "boxed_group_weight",
    "groups_after_title",
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby "
    "s samp small source span strike strong sub sup time tt u var wbr".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_NO_HEADING = 7
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tokens in a class, id or role that indicate boilerplate, an article, or the main content area.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr legal "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond responses share sharing side sidebar signup social sponsor sponsored subscribe "
    "tags teaser toolbar topbar widget".split()
)
_ARTICLE_NAMES = frozenset("article entry post story".split())
_MAIN_NAMES = frozenset("content main".split())

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Names such as has-comments or tag-social describe an element's contents or topic, not its role.
_QUALIFIER_PATTERN = re.compile(r"\b(?:has|with|without|no|category|tag)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Scripts that are written without spaces: Thai, kana and CJK ideographs. Two characters count as a word.
_UNSPACED_SCRIPT_PATTERN = re.compile(r"[\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff]{2}")


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    unread: bool = False
    linked: bool = False
    furniture: bool = False
    mark: int = 0
    heading_level: int = _NO_HEADING
    own_mark: int = 0
    article: "_Element | None" = None
    inline_furniture: "_Element | None" = None
    opening_level: int | None = None
    holds_title: bool = False
    blocks: int = 0
    words: float = 0
    group: "_Element | None" = None


@dataclass(slots=True)
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element


def extract_block_features(
    html: str | None,
) -> tuple[list[str], list[tuple[float, ...]]]:
    """Return the text and `FEATURES` of each block in document order.

    The features include the word count and link density of a block and its neighbours (Kohlschuetter, Fankhauser
    and Nejdl, 2010), hints from the enclosing markup, and its sibling group's size relative to the largest group
    and position relative to the title. A group is "boxed" if its element does not span the whole page.
    """
    parser = _BlockParser()
    parser.feed(html or "")
    parser.close()
    blocks = parser.blocks
    _propagate_tree_features(parser.elements, blocks)

    candidates = [
        block
        for block in blocks
        if not block.element.furniture and block.link_density < 0.5
    ]
    max_content_mark = max((block.element.mark for block in candidates), default=0)
    group_words = Counter()
    for block in candidates:
        group_words[block.element.group] += block.words
    max_group_words = max(group_words.values(), default=1)
    groups_after_title = _number_groups_from_title(candidates, group_words)

    shallow_features = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    features = [
        (
            *shallow_features[i + 1],
            *shallow_features[i],
            *shallow_features[i + 2],
            element.heading_level,
            element.furniture,
            element.mark,
            max_content_mark - element.mark,
            group_words[element.group] / max_group_words,
            (
                group_words[element.group] / max_group_words
                if element.group.blocks < len(blocks)
                else 0.0
            ),
            groups_after_title.get(element.group, -1),
        )
        for i, element in enumerate(block.element for block in blocks)
    ]
    return [block.text for block in blocks], features


class _BlockParser(HTMLParser):
    """Splits text into blocks at non-inline tags and double line breaks. Tolerates unclosed tags."""

    def __init__(self):
        super().__init__()
        self.blocks: list[_Block] = []
        self.elements = [_Element("")]
        self._open = self.elements[:]
        self._open_blocks = self.elements[:]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._inline_furniture: set[_Element | None] = set()
        self._linked_chars = 0
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
            return
        if tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            self._end_block()
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        elif tag == "a" == self._open[-1].tag:
            self.handle_endtag("a")
        if tag not in _VOID_TAGS:
            element = _open_element(tag, dict(attrs), self._open[-1])
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1
            if tag not in _INLINE_TAGS:
                self._open_blocks.append(element)

    def handle_endtag(self, tag):
        if not self._open_tags[tag]:
            return
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag not in _INLINE_TAGS:
                if not element.unread:
                    self._end_block()
                self._open_blocks.pop()
            if element.tag == tag:
                return

    def handle_data(self, data):
        element = self._open[-1]
        if not element.unread:
            self._pieces.append(data)
            if not data.isspace():
                self._after_break = False
                self._inline_furniture.add(element.inline_furniture)
            if element.linked:
                self._linked_chars += len("".join(data.split()))

    def parse_marked_section(self, i, report=True):
        """Skip `<![...>` as browsers do. Some versions of the base class raise an error instead."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        del self._open[1:]
        while self._open_blocks[-1].unread:
            self._open_blocks.pop()
        self._end_block()

    def _end_block(self):
        if not self._pieces or self._open[-1].unread:
            return
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            word_count = (
                len(words)
                if text.isascii()
                else len(words) + len(_UNSPACED_SCRIPT_PATTERN.findall(text))
            )
            link_density = self._linked_chars / (len(text) - len(words) + 1)
            # Inline boilerplate, such as an ad in a span, only counts if it covers the whole block.
            inline_boilerplate = (
                self._inline_furniture.pop()
                if len(self._inline_furniture) == 1
                else None
            )
            self.blocks.append(
                _Block(
                    text,
                    word_count,
                    link_density,
                    inline_boilerplate or self._open_blocks[-1],
                )
            )
        self._inline_furniture.clear()
        self._pieces, self._linked_chars, self._after_break = [], 0, False


def _open_element(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> _Element:
    element = _Element(
        tag,
        parent,
        parent.unread or tag in _IGNORED_TAGS,
        parent.linked,
        tag in _BOILERPLATE_TAGS,
        parent.mark,
    )
    element.heading_level = _HEADING_LEVELS.get(tag, parent.heading_level)
    element.article = element if tag == "article" else parent.article
    names = {tag}
    if attributes:
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        names.update(
            name.lower()
            for name in _NAME_TOKEN_PATTERN.findall(
                _QUALIFIER_PATTERN.sub("", attribute_text)
            )
        )
        is_heading_anchor = element.heading_level < _NO_HEADING and (
            attributes.get("href") or ""
        ).startswith("#")
        element.linked |= tag == "a" and "href" in attributes and not is_heading_anchor
        element.furniture |= tag not in ("html", "body") and not names.isdisjoint(
            _BOILERPLATE_NAMES
        )
        element.unread |= (
            "hidden" in attributes or attributes.get("aria-hidden") == "true"
        )
        element.unread |= bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
    if tag in _INLINE_TAGS:
        element.inline_furniture = parent.inline_furniture or (
            element if element.furniture else None
        )
    elif tag not in ("html", "body"):
        element.furniture |= (
            "header" in names and not parent.mark and names.isdisjoint(_ARTICLE_NAMES)
        )
        element.own_mark = (
            2
            if not names.isdisjoint(_ARTICLE_NAMES)
            else int(not names.isdisjoint(_MAIN_NAMES))
        )
        element.mark = max(parent.mark, element.own_mark)
    return element


def _propagate_tree_features(elements: list[_Element], blocks: list[_Block]) -> None:
    """Aggregate block statistics bottom-up, then propagate content marks, boilerplate flags and groups top-down."""
    for block in blocks:
        block.element.blocks += 1
        block.element.words += block.words * (1 - block.link_density)
        block.element.holds_title |= block.element.heading_level == 1
        node = block.element
        while node and node.opening_level is None:
            node.opening_level, node = block.element.heading_level, node.parent
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.blocks += element.blocks
        element.parent.words += element.words
        element.parent.holds_title |= element.holds_title or element.tag == "main"
    root.group = root
    has_lead_article = _has_lead_article(blocks)
    for element in descendants:
        # If one article contains the page title, treat the others as comments or teasers.
        element.furniture |= (
            has_lead_article and element.tag == "article" and not element.holds_title
        )
        element.mark = max(
            element.parent.mark,
            element.own_mark if _can_be_content(element, root) else 0,
        )
        # A form or "sidebar-layout" element around the title and most of the text is a page wrapper, not boilerplate.
        wraps_page = (
            element.holds_title
            and element.blocks > 2
            and 2 * element.words > root.words
        )
        element.furniture = element.parent.furniture or (
            element.furniture and not wraps_page
        )
    section_wrappers = _find_section_wrappers(descendants, root)
    for element in descendants:
        starts_group = (
            element.tag in _CONTAINER_TAGS
            and element.blocks > 1
            and element not in section_wrappers
        )
        element.group = element if starts_group else element.parent.group


def _has_lead_article(blocks: list[_Block]) -> bool:
    """Return whether any article element has both an h1 and body text of its own."""
    articles_with_title = {
        block.element.article for block in blocks if block.element.heading_level == 1
    }
    articles_with_text = {
        block.element.article
        for block in blocks
        if block.element.heading_level == _NO_HEADING
    }
    return any(articles_with_title & articles_with_text)


def _can_be_content(element: _Element, root: _Element) -> bool:
    """Return whether an element is eligible to be marked as content.

    A class name alone is not enough if the element holds only the title, or a short snippet without the title.
    """
    if element.tag in ("article", "main") or not root.holds_title:
        return True
    if element.holds_title:
        return element.blocks > 1
    return element.blocks > 2 or 4 * element.words > root.words


def _find_section_wrappers(elements: list[_Element], root: _Element) -> set[_Element]:
    """Find containers that only split one text into sections, so their blocks belong to the enclosing group.

    These are sibling sections, sections directly inside another wrapper, and sibling divs that start with the
    same subheading level or sit next to a standalone title. Divs that form top-level page columns are excluded.
    """
    containers = [
        node
        for node in elements
        if node.tag in ("section", "div") and node.blocks and not node.furniture
    ]
    sibling_counts = Counter(
        (node.parent, node.tag, node.opening_level) for node in containers
    )
    title_parents = {
        node.parent for node in elements if node.opening_level == 1 and node.blocks == 1
    }
    wrappers = set()
    for node in containers:
        has_similar_siblings = (
            sibling_counts[node.parent, node.tag, node.opening_level] > 1
        )
        if node.tag == "section":
            is_wrapper = has_similar_siblings or node.parent in wrappers
        else:
            has_heading = (
                1 < node.opening_level < _NO_HEADING or node.parent in title_parents
            )
            is_wrapper = (
                has_similar_siblings
                and has_heading
                and node.parent.blocks < root.blocks
            )
        if is_wrapper:
            wrappers.add(node)
    return wrappers


def _number_groups_from_title(
    blocks: list[_Block], group_words: Counter
) -> dict[_Element, int]:
    """Number groups starting at the title, which is the last h1 at or before the start of the largest group."""
    if not blocks:
        return {}
    largest_group = max(group_words, key=group_words.get)
    body_start = next(
        i for i, block in enumerate(blocks) if block.element.group is largest_group
    )
    h1_indices = [
        i for i in range(body_start, -1, -1) if blocks[i].element.heading_level == 1
    ]
    groups = dict.fromkeys(
        block.element.group
        for block in blocks[h1_indices[0] if h1_indices else body_start :]
    )
    return {group: i for i, group in enumerate(groups)}
