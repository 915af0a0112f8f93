"""Detect and remove training documents that overlap with a benchmark.

Each task splits its documents into shards of a few megabytes, builds a suffix array over each
shard's words, and binary-searches it for every suffix of every benchmark item. The corpus is read
once and never shuffled. Words are runs of letters and digits, with A to Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import (
    changes,
    build_list_array,
    counts_to_offsets,
    concat_ranges,
    counts_to_row_indices,
)
from marketlens.llm.batches import (
    Columns,
    arrow_schema,
    map_text_slices,
    map_slices,
    text_or_empty,
    temp_column_name,
)
from marketlens.llm.suffix_array import (
    SuffixMatches,
    search_suffixes,
    build_suffix_array,
)
from marketlens.llm.words import ALPHANUMERIC, split_words
from marketlens.session import materialize

SHARD_BYTES = 4 << 20

# Larger benchmarks are split into parts of about this size. Each part takes one pass over the corpus.
BENCHMARK_PART_BYTES = 16 << 20

OVERLAP_SCHEMA = """
    n_words bigint, longest_match int, item_ids array<string>,
    spans array<struct<first_word: int, end_word: int, first_byte: int, end_byte: int>>"""


class SuffixArrayShard:
    """A suffix array over a batch of texts, with a unique separator token at each text boundary."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = split_words(texts, ALPHANUMERIC, lower=True)
        self.separators = counts_to_offsets(self.words.counts + 1)
        positions, n_tokens = self.words.padded_places(1)
        self.tokens = np.empty(n_tokens, np.int32)
        self.tokens[positions] = self.words.codes
        self.tokens[self.separators] = len(self.words.vocabulary) + np.arange(
            len(texts) + 1
        )
        self.order = build_suffix_array(self.tokens)

    def search(self, part: dict) -> Iterator[SuffixMatches]:
        """Search the shard for every suffix of a benchmark part."""
        shard_codes = pc.index_in(part["vocabulary"], self.words.vocabulary).fill_null(
            -1
        )
        query = np.append(shard_codes.to_numpy(), -1)[part["codes"]]
        return search_suffixes(self.tokens, self.order, query)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions in `tokens` to text indices and word offsets within those texts."""
        text_indices = np.searchsorted(self.separators, positions) - 1
        return text_indices, positions - self.separators[text_indices] - 1


def _broadcast_benchmark_parts(
    benchmark: DataFrame, part_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast the tokenized benchmark in parts of about `part_bytes`. Code -1 ends each item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    items = items.distinct()
    n_bytes = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    n_parts = math.ceil(n_bytes / part_bytes)
    for part_index in range(n_parts):
        part = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)) == part_index
        )
        ids, texts = (column.combine_chunks() for column in part.toArrow().columns)
        words = split_words(texts, ALPHANUMERIC, lower=True)
        yield benchmark.sparkSession.sparkContext.broadcast(
            {
                "vocabulary": words.vocabulary,
                "codes": np.insert(words.codes, np.cumsum(words.counts), -1),
                "items": counts_to_row_indices(words.counts + 1).astype(np.int32),
                "item_ids": ids,
                "item_lengths": words.counts,
            }
        )


def with_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """Find where each text matches `window` consecutive words of an item, or all of a shorter item.

    `benchmark` must have `item_id` and `text` columns. Adds these columns:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a match.
    - `item_ids`: the distinct ids of the matched items, as sorted strings.
    - `longest_match`: the length in words of the longest exact match, or 0.
    - `spans`: the maximal runs of matched words, as half-open word and UTF-8 byte ranges.
    - `contaminated`: whether there is any match.

    Null or empty texts and items have no words and match nothing. An item with a null id can match
    but is omitted from `item_ids`. If the benchmark is empty, no document is contaminated.
    """
    overlap_column = temp_column_name()
    overlap = F.col(overlap_column)
    n_hit = F.aggregate(
        overlap["spans"],
        F.lit(0),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    new_columns = {
        "n_words": overlap["n_words"],
        "n_hit": n_hit.cast("long"),
        "item_ids": F.array_sort(
            F.array_distinct(F.array_compact(overlap["item_ids"]))
        ),
        "longest_match": overlap["longest_match"],
        "spans": overlap["spans"],
        "contaminated": overlap["longest_match"] > 0,
    }
    return (
        _with_overlap(docs, overlap_column, benchmark, window, part_bytes)
        .withColumns(new_columns)
        .drop(overlap_column)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows that `with_benchmark_overlap` would flag, leaving the schema unchanged."""
    overlap_column = temp_column_name()
    annotated = _with_overlap(
        docs, overlap_column, benchmark, window, BENCHMARK_PART_BYTES
    )
    return annotated.filter(F.col(overlap_column)["longest_match"] == 0).drop(
        overlap_column
    )


def _with_overlap(
    docs: DataFrame,
    output_column: str,
    benchmark: DataFrame,
    window: int,
    part_bytes: int,
) -> DataFrame:
    """Add `output_column`, an `OVERLAP_SCHEMA` struct merged across all benchmark parts."""

    def compute_part_overlap(part: Broadcast) -> Column:
        return map_text_slices(
            lambda texts: _compute_overlap(SuffixArrayShard(texts), part.value, window),
            OVERLAP_SCHEMA,
            limit=SHARD_BYTES,
        )

    parts = _broadcast_benchmark_parts(benchmark, part_bytes)
    part_column = temp_column_name()
    result = docs.withColumn(output_column, compute_part_overlap(next(parts)))
    for part in parts:
        unmerged = materialize(result).withColumn(
            part_column, compute_part_overlap(part)
        )
        result = unmerged.withColumn(
            output_column, _merge_overlaps(F.col(output_column), F.col(part_column))
        ).drop(part_column)
    return result


def _merge_overlaps(left: Column, right: Column) -> Column:
    """Combine the results of two benchmark parts, merging overlapping or adjacent spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last
        for field in ("end_word", "end_byte"):
            extended = extended.withField(field, F.greatest(last[field], span[field]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        should_merge = span["first_word"] <= last["end_word"]
        return F.when(should_merge, merged).otherwise(F.array_append(acc, span))

    spans = F.array_sort(F.concat(left["spans"], right["spans"]))
    return F.struct(
        left["n_words"].alias("n_words"),
        F.greatest(left["longest_match"], right["longest_match"]).alias(
            "longest_match"
        ),
        F.concat(left["item_ids"], right["item_ids"]).alias("item_ids"),
        F.aggregate(spans, F.slice(spans, 1, 0), merge_span).alias("spans"),
    )


def _compute_overlap(shard: SuffixArrayShard, part: dict, window: int) -> Columns:
    """Compute the `OVERLAP_SCHEMA` fields for each text in a shard against one benchmark part."""
    n_texts = len(shard.words.counts)
    min_lengths = np.minimum(part["item_lengths"], window)[part["items"]]
    match_lengths = np.zeros(
        len(shard.tokens), np.int32
    )  # Longest match starting at each position
    pair_chunks = [np.zeros(0, np.int64)]
    for matches in shard.search(part):
        long_enough = min_lengths[matches.patterns] <= matches.length
        low, first_indices = np.unique(matches.low[long_enough], return_index=True)
        match_lengths[
            shard.order[
                concat_ranges(low, matches.high[long_enough][first_indices] - low)
            ]
        ] = matches.length
        if (is_window := min_lengths[matches.patterns] == matches.length).any():
            patterns, low, high = (values[is_window] for values in matches[1:])
            pair_chunks.append(
                _find_matched_items(shard, part["items"][patterns], low, high)
            )

    starts = np.flatnonzero(match_lengths)
    longest_match = np.zeros(n_texts, np.int32)
    np.maximum.at(longest_match, shard.locate(starts)[0], match_lengths[starts])
    pairs = np.unique(np.concatenate(pair_chunks))
    return {
        "n_words": shard.words.counts,
        "longest_match": longest_match,
        "item_ids": build_list_array(
            pairs >> 32, part["item_ids"].take(pairs.astype(np.int32)), n_texts
        ),
        "spans": _merge_spans(shard, starts, starts + match_lengths[starts]),
    }


def _find_matched_items(
    shard: SuffixArrayShard, items: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return distinct `text << 32 | item` pairs for windows of `items` found at `order[low:high]`.

    Both sides are deduplicated before the join, so a window repeated in both a text and an item
    produces only one pair.
    """
    distinct_low, first_indices, window_ids = np.unique(
        low, return_index=True, return_inverse=True
    )
    n_occurrences = high[first_indices] - distinct_low
    text_indices, _ = shard.locate(
        shard.order[concat_ranges(distinct_low, n_occurrences)]
    )
    window_text_pairs = np.unique(
        counts_to_row_indices(n_occurrences) << 32 | text_indices
    )
    window_item_pairs = np.unique(window_ids << 32 | items)
    n_texts = np.bincount(window_text_pairs >> 32)
    window_ids = window_item_pairs >> 32
    text_indices = window_text_pairs[
        concat_ranges(counts_to_offsets(n_texts)[window_ids], n_texts[window_ids])
    ]
    return np.unique(
        text_indices << 32
        | np.repeat(window_item_pairs.astype(np.int32), n_texts[window_ids])
    )


def _merge_spans(
    shard: SuffixArrayShard, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Merge sorted token ranges that overlap or are adjacent into a list of spans per text."""
    running_max_end = np.maximum.accumulate(ends)
    is_span_start = starts > np.append(-1, running_max_end)[:-1]
    first = starts[is_span_start]
    last = running_max_end[np.roll(is_span_start, -1)] - 1
    (text_indices, first_word), words = shard.locate(first), shard.words
    fields = {
        "first_word": first_word,
        "end_word": first_word + last - first + 1,
        "first_byte": words.starts[first - text_indices - 1]
        - words.origins[text_indices],
        "end_byte": words.ends[last - text_indices - 1] - words.origins[text_indices],
    }
    spans = pa.record_batch(
        {name: values.astype(np.int32) for name, values in fields.items()}
    )
    return build_list_array(text_indices, spans.to_struct_array(), len(words.counts))


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, part_bytes: int = BENCHMARK_PART_BYTES
) -> DataFrame:
    """Find each item's longest word sequence that occurs in any document, with no minimum length.

    Returns `item_id` as a string, `match_words`, and the location: `item_word`, `doc_id` and
    `doc_word`, with zero-based offsets. Ties are broken by those three columns, ascending. Items
    that share no word with the corpus are omitted. Each shard emits at most one row per item.
    """
    ddl = "item_id string, match_words int, item_word int, doc_id bigint, doc_word int"
    schema = arrow_schema(ddl)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))

    def find_candidates(part: Broadcast) -> DataFrame:
        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sorted_batch = batch.sort_by("doc_id", null_placement="at_start")
                yield pa.record_batch(
                    _find_longest_shard_matches(sorted_batch, part.value), schema=schema
                )

        return map_slices(texts, search_batches, ddl, SHARD_BYTES)

    candidates = reduce(
        DataFrame.union,
        map(find_candidates, _broadcast_benchmark_parts(benchmark, part_bytes)),
    )
    location_columns = ("item_word", "doc_id", "doc_word")
    best_match = F.min_by(
        F.struct("match_words", *location_columns),
        F.struct(-F.col("match_words"), *location_columns),
    )
    return (
        candidates.groupBy("item_id")
        .agg(best_match.alias("best"))
        .select("item_id", "best.*")
    )


def _find_longest_shard_matches(batch: pa.RecordBatch, part: dict) -> Columns:
    shard = SuffixArrayShard(batch["text"])
    lengths, low, high = np.zeros((3, len(part["codes"])), np.int64)
    for matches in shard.search(part):
        lengths[matches.patterns] = matches.length
        low[matches.patterns], high[matches.patterns] = matches.low, matches.high
    sort_order = np.lexsort((-lengths, part["items"]))
    best_suffixes = sort_order[changes(part["items"]) & (lengths[sort_order] > 0)]
    n_occurrences = high[best_suffixes] - low[best_suffixes]
    items = part["items"][best_suffixes]
    positions = shard.order[concat_ranges(low[best_suffixes], n_occurrences)]
    text_indices, word_offsets = shard.locate(
        np.minimum.reduceat(positions, counts_to_offsets(n_occurrences)[:-1])
    )
    return {
        "item_id": part["item_ids"].take(items),
        "match_words": lengths[best_suffixes],
        "item_word": best_suffixes - counts_to_offsets(part["item_lengths"] + 1)[items],
        "doc_id": batch["doc_id"].take(text_indices),
        "doc_word": word_offsets,
    }
