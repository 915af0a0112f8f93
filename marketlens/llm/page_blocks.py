"""Lenient HTML parsing into a sequence of leaf text blocks within an element tree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements whose content is excluded from the page text.
NON_TEXT_TAGS = (
    "script style title textarea noscript template iframe svg select object".split()
)

# Inline elements, whose content is also excluded if they are hidden or marked as adverts.
INLINE_TAGS = frozenset("a b em font i ins label small span strong sub sup u".split())
ADVERT_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts promo promotion sponsor
    sponsored""".split()
)
# A name like "has-sidebar" describes the layout rather than the element's own purpose.
LAYOUT_WORDS = frozenset("has no with without open enabled category tag".split())

# Open elements that each start tag implicitly closes. Every block tag also closes an open `<p>`.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody", "caption"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

# Limit nesting depth, as browsers do. Deeper blocks become siblings and keep their text.
MAX_DEPTH = 256

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Every alternative can terminate at end of input, so malformed markup is matched in linear time.
TOKEN_PATTERN = re.compile(
    rf"""([^<]++)
    | <!--.*?(?:-->|\Z)
    | <({"|".join(NON_TEXT_TAGS)})(?![\w-]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\2\s*>|\Z))
    | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
    | <[!?/][^>]*+>?
    | (<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
OVERLONG_REFERENCE_PATTERN = re.compile(r"&#\d{32,};?")
SEMANTIC_ATTRIBUTE_PATTERN = re.compile(
    r"""(?i)(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""
)
ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_PATTERN = re.compile(
    r"""(?i)display\s*:\s*none|aria-hidden\s*=\s*.?true|^(?:[^"']|"[^"]*"|'[^']*')*?\shidden\b"""
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. Inline tags are not represented in the tree."""

    tag: str
    attributes: str
    parent: Element | None


@dataclass(slots=True)
class Block:
    """A span of text uninterrupted by block-level tags, with its enclosing element."""

    text: str
    link_share: float
    element: Element


def extract_attribute_words(attributes: str) -> set[str]:
    """Return the lowercased words in class, id, role and itemprop values, skipping layout names."""
    words = set()
    for name in " ".join(SEMANTIC_ATTRIBUTE_PATTERN.findall(attributes)).split():
        parts = {part.lower() for part in ATTRIBUTE_WORD_PATTERN.findall(name)}
        words |= set() if parts & LAYOUT_WORDS else parts
    return words


def _is_hidden_or_advert(attributes: str) -> bool:
    return bool(
        attributes
        and (
            HIDDEN_PATTERN.search(attributes)
            or extract_attribute_words(attributes) & ADVERT_WORDS
        )
    )


def _tokenize_html(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield `(text, tag, is_end_tag, attributes)` for each token.

    Hidden and advert inline elements are skipped up to their end tag or the next block tag.
    """
    cleaned_html = OVERLONG_REFERENCE_PATTERN.sub(
        "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BOM}")
    )
    skipped_tag, skip_depth = "", 0
    for (
        text,
        _,
        is_end_tag,
        name,
        attributes,
        unmatched_bracket,
    ) in TOKEN_PATTERN.findall(cleaned_html):
        tag = name.lower()
        opens_inline = (
            tag in INLINE_TAGS and not is_end_tag and not attributes.endswith("/")
        )
        if skip_depth and tag not in BLOCK_TAGS:
            if tag == skipped_tag:
                skip_depth += opens_inline - bool(is_end_tag)
        elif opens_inline and _is_hidden_or_advert(attributes):
            skipped_tag, skip_depth = tag, 1
        else:
            skip_depth = 0
            yield text or unmatched_bracket, tag, bool(is_end_tag), attributes


def extract_text_blocks(html: str) -> list[Block]:
    """Return the non-empty text blocks in document order.

    Character references are decoded and whitespace is collapsed. A single `<br>` is treated as
    whitespace, and two in a row end the block. Unmatched end tags are ignored, as are inline
    elements that are hidden or marked as adverts.
    """
    blocks, text_buffer = [], []
    stack, open_counts = [Element("body", "", None)], Counter()
    in_link, link_chars, after_break = False, 0, False

    def flush_block() -> None:
        nonlocal link_chars
        if text_buffer:
            if text := " ".join("".join(text_buffer).split()):
                blocks.append(Block(text, min(link_chars / len(text), 1.0), stack[-1]))
            text_buffer.clear()
            link_chars = 0

    def close_element() -> str:
        tag = stack.pop().tag
        open_counts[tag] -= 1
        return tag

    for text, tag, is_end_tag, attributes in _tokenize_html(html):
        if text:
            text_buffer.append(unescape(text))
            link_chars += len(text_buffer[-1].strip()) if in_link else 0
            after_break = after_break and text.isspace()
        elif tag in BLOCK_TAGS:
            flush_block()
            if is_end_tag:
                in_link = False
                while open_counts[tag] and close_element() != tag:
                    pass
                continue
            while stack[-1].tag == "p" or stack[-1].tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                close_element()
            if len(stack) > MAX_DEPTH:
                close_element()
            stack.append(Element(tag, attributes, stack[-1]))
            open_counts[tag] += 1
        elif tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "hr" or (tag == "br" and after_break):
            flush_block()
        elif tag == "br":
            text_buffer.append(" ")
            after_break = True
    flush_block()
    return blocks
