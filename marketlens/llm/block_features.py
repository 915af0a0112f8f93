"""Feature extraction for a page's leaf blocks, based on DOM ancestors, text and position."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

from marketlens.llm.page_blocks import (
    ADVERT_WORDS,
    BLOCK_TAGS,
    HEADINGS,
    HIDDEN_PATTERN,
    Block,
    Element,
    extract_attribute_words,
)

# Tags, and keywords in class, id and role attributes, that indicate an element's role.
CONTENT_TAGS = {"article", "main"}
BOILERPLATE_TAGS = {
    "aside",
    "button",
    "dialog",
    "footer",
    "form",
    "header",
    "menu",
    "nav",
}
CONTENT_WORDS = frozenset("article body content entry main post prose story".split())
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies
    copyright dialog disclaimer foot footer gdpr header legal login masthead menu modal nav navbar
    navigation newsletter notice overlay pager pagination popular popup rail recommended related
    search share sharing side sidebar signup social subscribe tags toolbar topbar trending widget
    widgets""".split()
)
COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)

NOTICE_PATTERN = re.compile(
    r"©|rights reserved|cookies|privacy policy|subscribe|sign (?:in|up)|newsletter"
)
NON_CONTENT_HEADING_PATTERN = re.compile(
    r"(?i)(\d+ |reader |user )?(comments?|replies|responses)\W*\d*\W*|leave a \w+"
    r"|related( \w+)?|most (read|popular)|advertisement"
)
SENTENCE_ENDS = tuple('.!?…。"”')
STRIP_DIGITS_TABLE = str.maketrans("", "", "0123456789")

# Boost containers with a title and more text than a slogan, so that one is chosen as the main
# container unless another has far more text.
TITLE_BONUS = 6
MAX_SLOGAN_CHARS = 100

LENGTH_THRESHOLDS = (12, 30, 70, 150, 300)
LINK_DENSITY_THRESHOLDS = (0.0, 0.5, 0.9)
ELEMENT_ROLES = ("unknown", "content", "furniture", "comments")
NON_CONTENT_ROLES = ELEMENT_ROLES[2:]
# Elements that only structure their parent's text. Most others are containers.
FLOW_TAGS = HEADINGS | set(
    "blockquote dd dl figure hgroup li ol p pre table tbody tfoot thead tr ul".split()
)

TAGS = ("body", *sorted(BLOCK_TAGS))
TAG_TO_INDEX = {tag: index for index, tag in enumerate(TAGS)}
REGIONS = (
    *("in_main", "directly_in_main", "just_below_main", "in_twin_of_main"),
    *(
        "near_title",
        "beside_title",
        "in_small_box",
        "beside_small_boxes",
        "beside_links",
    ),
    *("under_byline", "outside_marked_content", "in_article", "outside_article"),
)
BOOLEAN_FEATURES = (
    "ends_sentence",
    "is_notice",
    "before_title",
    "is_title",
    "is_first",
    "is_last",
    *REGIONS,
)
FEATURES = (
    "bias",
    *(f"tag_{tag}" for tag in TAGS),
    *(f"under_{tag}" for tag in TAGS),
    *(f"marked_{role}" for role in ELEMENT_ROLES),
    *(f"longer_than_{threshold}" for threshold in LENGTH_THRESHOLDS),
    *(f"link_share_above_{threshold}" for threshold in LINK_DENSITY_THRESHOLDS),
    *(
        f"container_link_share_above_{threshold}"
        for threshold in LINK_DENSITY_THRESHOLDS
    ),
    "container_share_of_text",
    *BOOLEAN_FEATURES,
    *(f"unmarked_{feature}" for feature in BOOLEAN_FEATURES),
)


class AncestorFeatures(NamedTuple):
    """Features derived from the path between the root and an element."""

    tags: int  # bitmask of the `TAGS` on the path
    purpose: str  # role implied by the markup, one of `ELEMENT_ROLES`
    container: Element  # nearest container element on the path


def _infer_element_role(element: Element) -> str:
    """Infer an element's role from its own tag and attributes. "furniture" means boilerplate."""
    words = set()
    if element.attributes:
        if HIDDEN_PATTERN.search(element.attributes):
            return "furniture"
        words = extract_attribute_words(element.attributes)
    if words & COMMENT_WORDS:
        return "comments"
    if element.tag in BOILERPLATE_TAGS or (
        words & BOILERPLATE_WORDS and element.tag != "main"
    ):
        return "furniture"
    return (
        "content" if element.tag in CONTENT_TAGS or words & CONTENT_WORDS else "unknown"
    )


class PageOutline:
    """A page's DOM structure: element ancestry, text and title counts, and the main container."""

    def __init__(self, blocks: list[Block]) -> None:
        self.elements = _collect_ancestors(blocks)
        self.chars = self._summed(blocks, lambda block: len(block.text))
        self.link_chars = self._summed(
            blocks, lambda block: len(block.text) * block.link_share
        )
        self.n_blocks = self._summed(blocks, lambda block: 1)
        self.n_titles = self._summed(blocks, lambda block: block.element.tag == "h1")
        self.marks = self._marks(blocks)
        self.n_content_marks = self._with_descendants(
            Counter(
                element for element, role in self.marks.items() if role == "content"
            )
        )

        self.kinds = defaultdict(list)
        for element in self.elements:
            if element.tag not in FLOW_TAGS:
                self.kinds[_element_signature(element)].append(element)
        # Treat repeated single-block sibling wrappers, like table cells, as paragraphs.
        self.cells = self.repeated_boxes(most_blocks=1)

        root = self.elements[0]
        self.ancestry = {root: AncestorFeatures(1, "unknown", root)}
        for element in self.elements[1:]:
            self.ancestry[element] = self._descend(
                element, self.ancestry[element.parent]
            )
        self.main = self._main_container(blocks)

    def _summed(self, blocks: list[Block], metric: Callable[[Block], float]) -> Counter:
        """Sum `metric` over all blocks in each element's subtree."""
        totals = Counter(dict.fromkeys(self.elements, 0))
        for block in blocks:
            totals[block.element] += metric(block)
        return self._with_descendants(totals)

    def _with_descendants(self, totals: Counter) -> Counter:
        for element in self.elements[:0:-1]:
            totals[element.parent] += totals[element]
        return totals

    def _marks(self, blocks: list[Block]) -> dict[Element, str]:
        """Infer each element's own role. A leading heading like "Related" makes it boilerplate."""
        roles = {element: _infer_element_role(element) for element in self.elements}
        first_children = {
            element.parent: element for element in reversed(self.elements)
        }
        for block in blocks:
            element = block.element
            is_leading_heading = (
                element.tag in HEADINGS and first_children[element.parent] is element
            )
            if (
                is_leading_heading
                and element.tag != "h1"
                and NON_CONTENT_HEADING_PATTERN.fullmatch(block.text)
            ):
                roles[element.parent] = "furniture"
        return roles

    def _descend(
        self, element: Element, inherited: AncestorFeatures
    ) -> AncestorFeatures:
        """Derive an element's ancestor features from its parent's.

        Its own role overrides the inherited one only if it comes later in `ELEMENT_ROLES`.
        """
        own_role = self.marks[element]
        if own_role == "furniture" and self._holds_article(element, inherited):
            own_role = "unknown"
        role = max(inherited.purpose, own_role, key=ELEMENT_ROLES.index)
        is_flow = (
            element.tag in FLOW_TAGS or element in self.cells
        ) and own_role not in NON_CONTENT_ROLES
        tag_mask = inherited.tags | 1 << TAG_TO_INDEX[element.tag]
        return AncestorFeatures(
            tag_mask, role, inherited.container if is_flow else element
        )

    def _holds_article(self, element: Element, inherited: AncestorFeatures) -> bool:
        """Return whether an element that looks like boilerplate contains article content.

        An article's own header holds its title, and some sites wrap the whole page in a form.
        """
        has_title = self.n_titles[element] > 0
        if has_title and inherited.purpose == "content" and self.n_blocks[element] <= 3:
            return element.tag != "aside"
        has_most_text = 2 * self.chars[element] > self.chars[self.elements[0]]
        has_content = has_title or self.n_content_marks[element] > 0
        return has_most_text and has_content and element.tag in ("div", "form")

    def _main_container(self, blocks: list[Block]) -> Element:
        """Pick the main container by non-link text, crediting half to the parent container."""
        scores = Counter({self.elements[0]: 0})
        for block in blocks:
            _, role, container = self.ancestry[block.element]
            if role not in NON_CONTENT_ROLES and block.element.tag not in HEADINGS:
                text_score = (
                    len(block.text) * (1 - block.link_share) * (1 + (role == "content"))
                )
                scores[container] += text_score
                if container.parent:
                    scores[self.ancestry[container.parent].container] += text_score / 2
        for title_container in {
            self.ancestry[b.element].container for b in blocks if b.element.tag == "h1"
        }:
            if title_container.parent and scores[title_container] > MAX_SLOGAN_CHARS:
                scores[title_container] *= TITLE_BONUS
        non_link_ratio = {
            node: 1 - self.link_chars[node] / self.chars[node] for node in scores
        }
        return max(scores, key=lambda node: scores[node] * non_link_ratio[node] ** 3)

    def within(self, roots: set[Element]) -> set[Element]:
        """Return the given elements and all their descendants."""
        subtree_elements = set(roots)
        for element in self.elements if roots else ():
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def repeated_boxes(self, most_blocks: int) -> set[Element]:
        """Return siblings that share a signature, if none of them exceeds `most_blocks` blocks."""
        return {
            element
            for siblings in self.kinds.values()
            if len(siblings) > 1
            and max(map(self.n_blocks.get, siblings)) <= most_blocks
            for element in siblings
        }


def _element_signature(element: Element) -> tuple:
    return element.parent, element.tag, element.attributes.translate(STRIP_DIGITS_TABLE)


def _collect_ancestors(blocks: list[Block]) -> list[Element]:
    """Return the blocks' elements and all their ancestors, parents before children."""
    seen = {}
    for block in blocks:
        path, element = [], block.element
        while element and element not in seen:
            path.append(element)
            element = element.parent
        seen.update(dict.fromkeys(reversed(path)))
    return list(seen)


def _is_byline(block: Block) -> bool:
    """Return whether a block looks like the author name above a comment."""
    is_short = len(block.text) < 30 and block.element.tag not in HEADINGS
    return is_short and not block.text.endswith(SENTENCE_ENDS)


def _find_regions(
    blocks: list[Block], outline: PageOutline
) -> tuple[dict[str, set[Element]], int]:
    """Return the elements in each of `REGIONS`, and the title block's index (-1 if none)."""
    main = outline.main
    ancestry = outline.ancestry
    elements = outline.elements

    def get_members(containers: Iterable[Element]) -> set[Element]:
        targets = set(containers)
        return (
            {node for node in elements if ancestry[node].container in targets}
            if targets
            else targets
        )

    in_main = outline.within({main})
    main_indices = [
        index for index, block in enumerate(blocks) if block.element in in_main
    ]
    h1_indices = [
        index
        for index in range(main_indices[-1] + 1)
        if blocks[index].element.tag == "h1"
    ]
    title_index = min(
        h1_indices, key=lambda index: abs(index - main_indices[0]), default=-1
    )
    title_containers = (
        {ancestry[blocks[title_index].element].container} if h1_indices else set()
    )

    container_blocks = [(ancestry[block.element].container, block) for block in blocks]
    n_links = Counter(
        container for container, block in container_blocks if block.link_share > 0.9
    )
    # Comments and teasers appear as lists of small, repeated containers.
    small_containers = outline.repeated_boxes(most_blocks=4) - outline.cells
    content_elements = {
        node for node in elements if ancestry[node].purpose == "content"
    }
    in_article = outline.within(
        {node for node in content_elements if node.tag == "article"}
    )
    regions = {
        "in_main": in_main,
        "directly_in_main": get_members([main]),
        "just_below_main": get_members(node for node in in_main if node.parent is main),
        "in_twin_of_main": outline.within(
            set(outline.kinds[_element_signature(main)]) - {main}
        ),
        "near_title": outline.within(title_containers - {elements[0]}),
        "beside_title": get_members(title_containers),
        "in_small_box": outline.within(small_containers),
        "beside_small_boxes": get_members(
            container.parent for container in small_containers
        ),
        "beside_links": get_members(
            container for container, count in n_links.items() if count > 1
        ),
        "under_byline": get_members(
            container
            for container, first in dict(container_blocks[::-1]).items()
            if _is_byline(first)
        ),
        "outside_marked_content": (
            set(elements) - content_elements if content_elements else set()
        ),
        "in_article": in_article & content_elements,
        "outside_article": set(elements) - in_article if in_article else set(),
    }
    return regions, title_index


def _extract_raw_features(blocks: list[Block]) -> Iterator[tuple]:
    """Yield seven numeric features followed by the `BOOLEAN_FEATURES` for each block of a page."""
    outline = PageOutline(blocks)
    regions_by_name, title_index = _find_regions(blocks, outline)
    regions = [regions_by_name[name] for name in REGIONS]
    page_chars = outline.chars[outline.elements[0]]
    for index, block in enumerate(blocks):
        element, text = block.element, block.text
        tag_mask, role, container = outline.ancestry[element]
        yield (
            TAG_TO_INDEX[element.tag],
            tag_mask,
            ELEMENT_ROLES.index(role),
            len(text),
            block.link_share,
            outline.link_chars[container] / outline.chars[container],
            outline.chars[container] / page_chars,
            text.endswith(SENTENCE_ENDS),
            len(text) < 300 and NOTICE_PATTERN.search(text.lower()) is not None,
            index < title_index,
            index == title_index,
            index == 0 and len(blocks) > 1,
            index == len(blocks) - 1 > 0,
            *[element in region for region in regions],
        )


def extract_block_features(pages: list[list[Block]]) -> np.ndarray:
    """Build the feature matrix, with one row per block and one column per entry of `FEATURES`."""
    raw_rows = [
        row for blocks in pages if blocks for row in _extract_raw_features(blocks)
    ]
    raw_features = np.array(raw_rows, np.float64).reshape(-1, 7 + len(BOOLEAN_FEATURES))
    tag, tag_mask, role, length, link_density, container_link_density, text_share = (
        raw_features.T[:7, :, None]
    )
    columns = [
        np.ones_like(tag),
        tag == np.arange(len(TAGS)),
        tag_mask.astype(np.int64) >> np.arange(len(TAGS)) & 1,
        role == np.arange(len(ELEMENT_ROLES)),
        length > LENGTH_THRESHOLDS,
        link_density > LINK_DENSITY_THRESHOLDS,
        container_link_density > LINK_DENSITY_THRESHOLDS,
        text_share,
        raw_features[:, 7:],
        raw_features[:, 7:] * (role == ELEMENT_ROLES.index("unknown")),
    ]
    return np.hstack(columns, dtype=np.float32)
