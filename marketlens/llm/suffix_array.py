"""A word-level suffix array over one shard of texts, with vectorized multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from marketlens.llm.arrays import changes


class SuffixMatches(NamedTuple):
    """Patterns whose first `length` tokens match, each with its suffix array range `[low, high)`."""

    length: int
    patterns: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the suffix start offsets in lexicographic order. The last token must be unique.

    Uses prefix doubling (Larsson and Sadakane, 2007). The first pass sorts by as many tokens as fit
    in one integer, and each later pass sorts only the suffixes that are still tied.
    """
    n_tokens = len(tokens)
    token_bits = max(int(tokens.max()).bit_length(), 1)
    prefix_length = min(62 // token_bits, n_tokens)
    keys = np.zeros(n_tokens, np.int64)
    for offset in range(prefix_length):
        keys <<= token_bits
        keys[: n_tokens - offset] |= tokens[offset:]

    suffix_array = np.arange(n_tokens)
    ranks = np.empty(n_tokens, np.int64)
    tied = np.arange(n_tokens)
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied[sort_order]]
        is_group_start = changes(keys[sort_order])
        suffix_array[tied] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] * n_tokens + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def search_suffixes(
    tokens: np.ndarray, suffix_array: np.ndarray, query: np.ndarray
) -> Iterator[SuffixMatches]:
    """Match every suffix of `query`, extending by one token at a time until no matches remain.

    A pattern is identified by its start offset in `query`. Negative tokens never match, and the
    query must end with one as a sentinel.
    """
    patterns = np.arange(len(query))
    low, high = np.zeros_like(patterns), np.full_like(patterns, len(suffix_array))
    for offset in range(len(query)):
        targets = query[patterns + offset]
        low = _bisect(tokens[offset:], suffix_array, targets, low, high)
        high = _bisect(tokens[offset:], suffix_array, targets + 1, low, high)
        patterns, low, high = (values[low < high] for values in (patterns, low, high))
        if not len(patterns):
            return
        yield SuffixMatches(offset + 1, patterns, low, high)


def _bisect(
    tokens: np.ndarray,
    suffix_array: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Return the first index in each `suffix_array` range whose token is at least the target."""
    low, high = low.copy(), high.copy()
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        below_target = tokens[suffix_array[mid]] < targets[active]
        low[active[below_target]] = mid[below_target] + 1
        high[active[~below_target]] = mid[~below_target]
    return low
