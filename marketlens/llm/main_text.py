"""Main-content extraction from web pages, using a linear-chain CRF over leaf text blocks."""

from __future__ import annotations

from collections import Counter
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.batches import (
    Columns,
    map_text_slices,
    sample_by_hash,
    text_or_empty,
    with_struct_fields,
)
from marketlens.llm.block_features import FEATURES, PageOutline, extract_block_features
from marketlens.llm.chain_crf import (
    BOILERPLATE,
    CONTENT,
    UNLABELLED,
    LinearChainCrf,
    LabelledSequences,
    fit_crf,
)
from marketlens.llm.page_blocks import Block, extract_text_blocks

# Parsing HTML allocates many small Python objects, so use smaller slices than for plain text.
SLICE_BYTES = 256 << 10


def label_by_markup(pages: DataFrame, max_pages: int = 300) -> DataFrame:
    """Weakly label pages that have exactly one `<article>`, treating it as the main content.

    Samples up to `max_pages` pages by hash and returns the `html` and main `text` of those that
    qualify.
    """

    def extract_article_text(blocks: list[Block]) -> str | None:
        outline = PageOutline(blocks) if blocks else None
        articles = (
            {e for e in outline.elements if e.tag == "article"} if outline else ()
        )
        if len(articles) != 1:
            return None
        content_elements = {
            e
            for e in outline.within(articles)
            if outline.ancestry[e].purpose == "content"
        }
        return (
            "\n".join(
                block.text for block in blocks if block.element in content_elements
            )
            or None
        )

    def label_batch(htmls: pa.Array) -> Columns:
        return {
            "text": [
                extract_article_text(extract_text_blocks(html))
                for html in htmls.to_pylist()
            ]
        }

    html_df = pages.select(text_or_empty("html").alias("html"))
    sampled_hashes = sample_by_hash(
        html_df.select(F.xxhash64("html").alias("hash")).distinct(), max_pages
    )
    sample = html_df.join(
        F.broadcast(sampled_hashes), F.xxhash64("html") == F.col("hash"), "left_semi"
    )
    labelled_df = with_struct_fields(
        sample.distinct(),
        map_text_slices(label_batch, "text string", "html", SLICE_BYTES),
    )
    return labelled_df.dropna(subset="text")


def fit_block_model(
    labelled_df: DataFrame, max_sequences: int = 2_000
) -> LinearChainCrf:
    """Fit a CRF on pages with `html` and ground-truth main `text` (one line per block).

    Trains on at most `max_sequences` sequences of up to 64 blocks. With no training data, the
    model labels every block as content.
    """

    def featurize(batch: pa.RecordBatch) -> LabelledSequences:
        pages = [extract_text_blocks(html) for html in batch["text"].to_pylist()]
        labels = []
        for blocks, target_text in zip(pages, batch["wanted"].to_pylist()):
            labels += _match_block_labels(
                [block.text for block in blocks], target_text.split("\n")
            )
        return (
            extract_block_features(pages),
            np.array(labels),
            np.array([len(page) for page in pages]),
        )

    examples = labelled_df.select(
        text_or_empty("html").alias("text"), text_or_empty().alias("wanted")
    )
    return fit_crf(examples, featurize, np.zeros(len(FEATURES)), max_sequences, l2=0.3)


def _match_block_labels(block_texts: list[str], target_lines: list[str]) -> list[int]:
    """Label blocks by matching them against the target lines.

    Text that occurs more often on the page than in the target is ambiguous and left unlabelled,
    unless it is absent from the target, in which case it is boilerplate.
    """
    page_counts = Counter(block_texts)
    target_counts = Counter(target_lines)
    label_by_text = {
        text: CONTENT if n >= page_counts[text] else UNLABELLED
        for text, n in target_counts.items()
    }
    return [label_by_text.get(text, BOILERPLATE) for text in block_texts]


def with_main_text(pages: DataFrame, model: LinearChainCrf) -> DataFrame:
    """Add the main `text` of each page's `html`, in one pass with no shuffle.

    The text consists of the blocks that Viterbi decoding labels as content, one per line in page
    order. Also adds the block counts `n_blocks` and `n_content_blocks`. Pages that are null, empty
    or have no content blocks get an empty string.
    """

    def extract_batch(htmls: pa.Array) -> Columns:
        page_blocks = [extract_text_blocks(html) for html in htmls.to_pylist()]
        lengths = np.array([len(blocks) for blocks in page_blocks])
        labels = np.split(
            model.decode(extract_block_features(page_blocks), lengths),
            np.cumsum(lengths)[:-1],
        )
        content_lines = [
            [block.text for block in compress(*page)]
            for page in zip(page_blocks, labels)
        ]
        return {
            "text": ["\n".join(lines) for lines in content_lines],
            "n_blocks": lengths,
            "n_content_blocks": [len(lines) for lines in content_lines],
        }

    schema = "text string, n_blocks bigint, n_content_blocks bigint"
    return with_struct_fields(
        pages, map_text_slices(extract_batch, schema, "html", SLICE_BYTES)
    )
