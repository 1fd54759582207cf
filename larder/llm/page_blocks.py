"""Flatten a web page into text blocks, each with shallow features of the block and its neighbours."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from larder.llm.markup import tokenize_html
from larder.llm.page_hints import (
    ARTICLE,
    ARTICLE_HEADER,
    TRAILING_SECTION_HEADING,
    CONTAINER_TAGS,
    FURNITURE,
    LANDMARK_TAGS,
    is_hidden,
    marks,
)

# HTML tag categories. Every non-inline element ends the current block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = frozenset("blockquote p pre".split())
IMPLIED_END_TAGS = {
    "a": "a",
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

MAX_BYLINE_WORDS = 8
MAX_COMMENT_BLOCKS = 3
MAX_LABEL_WORDS = 2
MAX_TAGLINE_WORDS = 15


class Block(NamedTuple):
    """A block's text and features. Shares are based on plain words, i.e. words outside links and boilerplate."""

    text: str
    words: float
    link_density: float
    previous_words: float
    previous_link_density: float
    next_words: float
    next_link_density: float
    is_title: float
    is_heading: float
    is_prose: float
    furniture_level: float
    content_level: float
    share_marked_higher: float
    container_share: float
    next_container_share: float
    in_title_container: float


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element and the state its children inherit. Spans blocks ``first`` to ``end`` (exclusive).

    ``container`` is the nearest enclosing container, and ``content`` is the element that set its content level.
    Sibling containers with the same content level are treated as one text: they share the first sibling (the
    parent's ``marked_child``), which is extended to span them all. ``furniture_depth`` counts the boilerplate
    elements among this element and its ancestors.
    """

    tag: str = ""
    first: int = 0
    end: int = 0
    block_tag: str = ""
    is_inline: bool = False
    is_unread: bool = False
    is_link: bool = False
    has_end_tag: bool = False
    furniture_depth: int = 0
    content_level: int = 0
    container: "_Element | None" = None
    content: "_Element | None" = None
    marked_child: "_Element | None" = None


class _TextBlock(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element | None


def flatten(html: str) -> list[Block]:
    """Return a page's non-blank blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.read(html)
    blocks = parser.texts
    if not blocks:
        return []

    boilerplate_levels = _boilerplate_levels(
        blocks, [*parser.marked, *_find_trailing_sections(blocks)], parser.articles
    )
    plain_word_counts = [
        0 if level == FURNITURE else block.words * (1 - block.link_density)
        for block, level in zip(blocks, boilerplate_levels)
    ]
    shares, title_container = _container_shares(
        blocks, boilerplate_levels, plain_word_counts
    )
    words_by_level = [0.0] * (ARTICLE + 1)
    for block, word_count, share in zip(blocks, plain_word_counts, shares):
        words_by_level[block.element.content_level] += word_count if share else 0
    higher_level_shares = [
        sum(words_by_level[level + 1 :]) / max(sum(words_by_level), 1)
        for level in range(ARTICLE + 1)
    ]

    sentinel = _TextBlock("", 0, 0, None)
    return [
        Block(
            *block[:3],
            *previous_block[1:3],
            *next_block[1:3],
            is_title=block.element.block_tag == "h1"
            and title_container.first <= i < title_container.end,
            is_heading=_is_heading(block),
            is_prose=block.element.block_tag in PROSE_TAGS,
            furniture_level=boilerplate_levels[i],
            content_level=block.element.content_level,
            share_marked_higher=higher_level_shares[block.element.content_level],
            container_share=shares[i],
            next_container_share=sum(shares[i + 1 : i + 2]),
            in_title_container=title_container.first <= i < title_container.end,
        )
        for i, (previous_block, block, next_block) in enumerate(
            zip([sentinel, *blocks], blocks, [*blocks[1:], sentinel])
        )
    ]


def _boilerplate_levels(
    blocks: list[_TextBlock],
    marked_elements: list[tuple[_Element, int]],
    articles: list[_Element],
) -> list[int]:
    """Return each block's boilerplate level. Only explicitly closed landmarks are trusted regardless of content.

    Any other boilerplate element enclosing the lead article is assumed to be mislabelled or unclosed, and is
    truncated at the start of that article. A form or container that holds all blocks, or the title and most of
    the words, is treated as a page wrapper and ignored.
    """
    cumulative_words = list(
        accumulate(
            (block.words * (1 - block.link_density) for block in blocks), initial=0
        )
    )
    cumulative_titles = list(
        accumulate((block.element.block_tag == "h1" for block in blocks), initial=0)
    )
    lead_candidates = [
        article
        for article in articles
        if article.tag == "main"
        or cumulative_titles[article.end] > cumulative_titles[article.first]
    ]
    lead = min(
        lead_candidates, key=lambda article: article.furniture_depth, default=_Element()
    )
    depth_deltas = {
        level: [0] * (len(blocks) + 1) for level in (ARTICLE_HEADER, FURNITURE)
    }
    for element, level in marked_elements:
        first = element.first
        end = element.end
        is_landmark = element.tag in LANDMARK_TAGS
        contains_lead = (
            0 < element.furniture_depth <= lead.furniture_depth
            and first <= lead.first < lead.end <= end
        )
        contains_most_content = (
            cumulative_titles[end] > cumulative_titles[first]
            and 2 * (cumulative_words[end] - cumulative_words[first])
            > cumulative_words[-1]
        )
        if contains_lead and not (is_landmark and element.has_end_tag):
            end = lead.first
        elif not is_landmark and (
            contains_most_content or end - first == len(blocks) > 1
        ):
            continue
        depth_deltas[level][first] += 1
        depth_deltas[level][end] -= 1
    depths = zip(
        accumulate(depth_deltas[FURNITURE]), accumulate(depth_deltas[ARTICLE_HEADER])
    )
    return [
        FURNITURE if in_boilerplate else ARTICLE_HEADER if in_header else 0
        for in_boilerplate, in_header in depths
    ]


def _find_trailing_sections(blocks: list[_TextBlock]) -> Iterator[tuple[_Element, int]]:
    """Yield a boilerplate aside for each trailing container section with a comments or related-links heading."""
    seen_content_headings = set()
    for i, block in reversed(list(enumerate(blocks))):
        tag = block.element.block_tag
        container = block.element.container
        if (
            tag in HEADING_TAGS
            and tag != "h1"
            and (container, tag) not in seen_content_headings
        ):
            if TRAILING_SECTION_HEADING.fullmatch(block.text):
                yield _Element("aside", i, container.end, has_end_tag=True), FURNITURE
            else:
                seen_content_headings.add((container, tag))


def _container_shares(
    blocks: list[_TextBlock],
    boilerplate_levels: list[int],
    plain_word_counts: list[float],
) -> tuple[list[float], _Element]:
    """Return each block's container share, along with the title's container.

    The share is the container's plain word count relative to the largest container's. It is zero for boilerplate,
    containers with a comment byline and containers separate from the article body. Any other container nested in
    the largest container or the title's container counts as part of it.
    """
    no_container = _Element()
    containers = [
        no_container if level == FURNITURE else _find_container(block.element)
        for block, level in zip(blocks, boilerplate_levels)
    ]
    _split_unmarked_containers(blocks, containers)
    sizes: Counter[_Element] = Counter()
    for container, word_count in zip(containers, plain_word_counts):
        if container is not no_container and not _has_comment_byline(container, blocks):
            sizes[container] += word_count
    title_candidates = [
        container
        for block, container in zip(blocks, containers)
        if block.element.block_tag == "h1" and sizes[container]
    ]
    title_container = max(title_candidates, key=sizes.get, default=no_container)
    title_range = range(title_container.first, title_container.end)
    body_word_count = sum(
        plain_word_counts[i]
        for i in title_range
        if not (boilerplate_levels[i] or _is_heading(blocks[i]))
    )
    has_body = body_word_count > (
        0 if title_container.content_level else MAX_TAGLINE_WORDS
    )
    body = (
        title_container
        if has_body
        else next(
            (
                container
                for container in containers[title_container.end :]
                if sizes[container]
            ),
            no_container,
        )
    )
    if has_body or (title_candidates and body.content_level):
        sizes = Counter(
            {
                container: size
                for container, size in sizes.items()
                if container is title_container
                or not _is_separate_from_body(container, body, blocks)
            }
        )
    largest = max(sizes, key=sizes.get, default=no_container)
    title_size = sum(
        plain_word_counts[i] for i in title_range if containers[i] in sizes
    )

    def compute_share(i: int, container: _Element) -> float:
        size = max(
            sizes[container],
            title_size * (i in title_range),
            sizes[largest] * (largest.first <= i < largest.end),
        )
        return min(1, size / max(sizes[largest], 1)) if container in sizes else 0

    return [
        compute_share(i, container) for i, container in enumerate(containers)
    ], title_container


def _find_container(element: _Element) -> _Element:
    """Return the enclosing content element, falling back to the nearest container with multiple blocks."""
    node = element.content or element
    while node.container and (
        node.tag not in CONTAINER_TAGS
        or (node.end - node.first < 2 and node is not node.content)
    ):
        node = node.container
    return node


def _is_heading(block: _TextBlock) -> bool:
    return block.element.block_tag in HEADING_TAGS


def _is_separate_from_body(
    container: _Element, body: _Element, blocks: list[_TextBlock]
) -> bool:
    """Return whether a container is independent of the article ``body``, regardless of its length."""
    if body.tag in ("article", "main") and not container.content_level:
        return True
    starts_new_section = container.tag == "article" or _is_heading(
        blocks[container.first]
    )
    return (
        starts_new_section
        and container.first >= body.end
        and container.content_level <= body.content_level
    )


def _has_comment_byline(container: _Element, blocks: list[_TextBlock]) -> bool:
    """Return whether an unmarked container starts with a short, linked comment byline and should get no weight."""
    first_block = blocks[container.first]
    is_byline = (
        first_block.words <= MAX_BYLINE_WORDS
        and first_block.link_density > 0
        and first_block.element.block_tag == "div"
    )
    return (
        is_byline
        and not container.content_level
        and container.end - container.first <= MAX_COMMENT_BLOCKS < len(blocks)
    )


def _split_unmarked_containers(
    blocks: list[_TextBlock], containers: list[_Element]
) -> None:
    """An unmarked box around the whole page tells nothing, so it is cut at menus, copyright lines and titles."""
    segment = _Element()
    for i, (block, container) in enumerate(zip(blocks, containers)):
        if (
            block.link_density == 1
            and block.element.block_tag not in HEADING_TAGS | PROSE_TAGS
        ):
            segment = _Element(first=i + 1)
        elif (
            container.end - container.first == len(blocks)
            and not container.content_level
        ):
            segment = (
                _Element(first=i)
                if block.element.block_tag == "h1" or block.text[0] == "©"
                else segment
            )
            containers[i], segment.end = segment, i + 1


def _find_content_element(element: _Element, parent: _Element) -> _Element | None:
    if element.content_level == parent.content_level:
        return parent.content
    if element.tag not in ("div", "section"):
        return element
    if (
        not parent.marked_child
        or parent.marked_child.content_level != element.content_level
    ):
        parent.marked_child = element
    return parent.marked_child


class _BlockParser:
    """Single-pass block parser. Unmatched end tags are ignored, and unclosed elements end with their parent."""

    def __init__(self):
        self.texts: list[_TextBlock] = []
        self.marked: list[tuple[_Element, int]] = []
        self.articles: list[_Element] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_words = 0
        self._owner: _Element | None = None

    def read(self, html: str) -> None:
        for token in tokenize_html(html):
            if isinstance(token, str):
                self._add_text(token)
            elif token.is_end:
                self._end(token.name)
            else:
                self._start(token.name, token.attributes)
        while self._open:
            self._close_innermost()

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        is_inline = tag in INLINE_TAGS or tag in SKIPPED_TAGS
        if not is_inline and not self._open[-1].is_unread:
            self._end_block()
        if tag in VOID_TAGS:
            return
        self._end_implied(tag, is_inline)
        parent = self._open[-1]
        boilerplate_level, content_level = self._marks(tag, attributes, is_inline)
        element = _Element(
            tag=tag,
            first=len(self.texts),
            block_tag=parent.block_tag if tag in INLINE_TAGS else tag,
            is_inline=is_inline and not boilerplate_level,
            is_unread=parent.is_unread or tag in SKIPPED_TAGS or is_hidden(attributes),
            is_link=parent.is_link or (tag == "a" and "href" in attributes),
            furniture_depth=parent.furniture_depth + (boilerplate_level == FURNITURE),
            content_level=content_level,
            container=(
                parent
                if parent.tag in CONTAINER_TAGS or not parent.container
                else parent.container
            ),
        )
        element.content = _find_content_element(element, parent)
        self._open.append(element)
        self._open_tags[tag] += 1
        if boilerplate_level:
            self.marked.append((element, boilerplate_level))
        if tag in ("article", "main"):
            self.articles.append(element)

    def _marks(
        self, tag: str, attributes: dict[str, str], is_inline: bool
    ) -> tuple[int, int]:
        """Return the boilerplate level and content level of the element being opened."""
        parent = self._open[-1]
        hint_attributes = ["role", "itemprop", "class"]
        # Heading ids and long labels are derived from the page text, so they are not structural hints.
        hint_attributes += ["id"] * (tag not in HEADING_TAGS)
        hint_attributes += ["aria-label"] * (
            attributes.get("aria-label", "").count(" ") < MAX_LABEL_WORDS
        )
        boilerplate_level, content_level = marks(
            tag,
            " ".join(filter(None, map(attributes.get, hint_attributes))),
            parent.content_level,
        )
        # Inside a sentence or code listing, class names only control styling.
        if is_inline and (tag == "a" or self._owner or parent.block_tag == "pre"):
            return 0, content_level
        # Treat a nested article that follows the outer article's text as a reader comment.
        outer = parent.content
        is_comment = (
            outer
            and tag == outer.tag == "article"
            and len(self.texts) > outer.first + 1
        )
        return FURNITURE if is_comment else boilerplate_level, content_level

    def _end(self, tag: str) -> None:
        if tag in INLINE_TAGS and self._open[-1].tag not in INLINE_TAGS:
            return
        if self._open_tags[tag]:
            while (closed := self._close_innermost()).tag != tag:
                continue
            closed.has_end_tag = True
        elif tag in ("p", "br"):
            self._end_block()

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.is_unread:
            self._pieces.append(text)
            if element.is_link:
                self._linked_words += len(text.split())
            if self._owner is None and text.strip():
                self._owner = element

    def _end_implied(self, tag: str, is_inline: bool) -> None:
        """Apply implied end tags: a block closes an open paragraph; a link, item or cell closes the previous one."""
        for implied_tag in ["p"] * (not is_inline) + IMPLIED_END_TAGS.get(
            tag, ""
        ).split():
            if implied_tag in (self._open[-1].tag, self._open[-1].block_tag):
                self._end(implied_tag)

    def _close_innermost(self) -> _Element:
        element = self._open.pop()
        if not element.is_inline and not element.is_unread:
            self._end_block()
        element.end = len(self.texts)
        if element.content:
            element.content.end = element.end
        self._open_tags[element.tag] -= 1
        return element

    def _end_block(self) -> None:
        if self._owner:
            words = "".join(self._pieces).split()
            self.texts.append(
                _TextBlock(
                    " ".join(words),
                    len(words),
                    min(1, self._linked_words / len(words)),
                    self._owner,
                )
            )
        self._pieces, self._linked_words, self._owner = [], 0, None
