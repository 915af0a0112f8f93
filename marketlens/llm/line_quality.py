"""Quality filtering: keep a text if a linear-chain CRF labels enough of its lines as content.

There are no hand-labelled lines, so the model is weakly supervised by seed rules. The rules label
only the clear cases, and the model infers the rest from their features and neighbouring lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import build_list_array
from marketlens.llm.batches import (
    Columns,
    map_text_slices,
    sample_by_hash,
    text_or_empty,
    with_struct_fields,
)
from marketlens.llm.chain_crf import (
    BOILERPLATE,
    CONTENT,
    UNLABELLED,
    LinearChainCrf,
    LabelledSequences,
    fit_crf,
)
from marketlens.llm.text_statistics import LineStatistics, compute_line_statistics

# A line is clearly boilerplate once a count reaches this fraction of its words or characters.
RATIO_THRESHOLDS = {
    "symbols": ("chars", 0.10),
    "digits": ("chars", 0.50),
    "letterless_words": ("words", 0.35),
    "exclaimed_words": ("words", 0.40),
    "upper_words": ("words", 0.60),
    "echo_words": ("words", 0.40),
    "repeat_words": ("words", 0.80),
}

# Common phrases in legal notices and web page boilerplate.
NOTICE_PATTERN = (
    r"(?i)all rights reserved|copyright|©|licen[sc]ed under|released under|privacy policy"
    r"|terms of (use|service)|uses? cookies|enable javascript|click here|lorem ipsum"
)
MAX_NOTICE_WORDS = 30
MIN_SENTENCE_WORDS = 8

LOW_QUALITY_FEATURES = (*RATIO_THRESHOLDS, "duplicate", "notice")
SHAPE_FEATURES = ("bias", "log_words", "has_sentence")

# Before training, predict content unless a low-quality feature clearly indicates boilerplate.
PRIOR_WEIGHTS = np.array([-8.0] * len(LOW_QUALITY_FEATURES) + [5.0, 0.0, 0.0])

RESULT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"""


def _extract_line_features(lines: LineStatistics) -> np.ndarray:
    """Return each line's low-quality features, scaled so 1 is the threshold, then its shape features."""
    counts = lines.counts
    # Smooth the denominator by 2 so that one unusual word does not flag a very short line.
    ratios = [
        counts[name] / (counts[unit] + 2) / threshold
        for name, (unit, threshold) in RATIO_THRESHOLDS.items()
    ]
    is_short = counts["words"] <= MAX_NOTICE_WORDS
    is_notice = np.zeros(len(is_short))
    is_notice[is_short] = pc.match_substring_regex(
        lines.texts.filter(is_short), NOTICE_PATTERN
    )
    shape_features = [
        np.ones(len(is_short)),
        np.log(counts["words"]) / 4,
        counts["sentence_ends"] > 0,
    ]
    return np.column_stack(
        [*np.minimum(ratios, 2), counts["duplicate"], is_notice, *shape_features]
    )


def _count_lines_per_text(lines: LineStatistics) -> np.ndarray:
    return np.bincount(lines.owners, minlength=lines.n_texts)


def _seed_labels(batch: pa.RecordBatch) -> LabelledSequences:
    lines = compute_line_statistics(batch["text"])
    features = _extract_line_features(lines)
    boilerplate_score = features[:, : len(LOW_QUALITY_FEATURES)].max(axis=1)
    is_prose = (lines.counts["words"] >= MIN_SENTENCE_WORDS) & (
        lines.counts["sentence_ends"] > 0
    )
    labels = np.select(
        [boilerplate_score >= 1, is_prose & (boilerplate_score < 0.5)],
        [BOILERPLATE, CONTENT],
        UNLABELLED,
    )
    return features, labels, _count_lines_per_text(lines)


def fit_line_model(docs: DataFrame, max_examples: int = 3_000) -> LinearChainCrf:
    """Fit the line model on at most `max_examples` documents and `max_examples` line sequences.

    Documents are sampled by a hash of their id. If `docs` is empty, the model uses `PRIOR_WEIGHTS`.
    """
    sampled_ids = sample_by_hash(docs.select("doc_id").distinct(), max_examples)
    sample = docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
    texts = sample.select(text_or_empty().alias("text")).distinct()
    return fit_crf(texts, _seed_labels, PRIOR_WEIGHTS, max_examples)


def with_line_quality(
    docs: DataFrame,
    model: LinearChainCrf,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Score each text's quality in one pass, with no shuffle. Words are split on ASCII whitespace.

    Adds these columns:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (any of `#*$%&|<>`).
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words in trigrams that occur at least twice in the text.
    - `base_failed`: whether the text has too few words or too many repeated words.
    - `kept`: whether `base_failed` is false and `content_share` is at least `min_content_share`.
    - `content_share`: the fraction of `word_chars` in lines that Viterbi decoding labels as content.
    - `boilerplate_lines`: the zero-based line numbers of the remaining non-blank lines.

    For a null or empty text, all counts and `content_share` are 0, and `kept` is false.
    """

    def score_texts(texts: pa.Array) -> Columns:
        lines = compute_line_statistics(texts)
        counts = lines.counts
        is_content = model.decode(
            _extract_line_features(lines), _count_lines_per_text(lines)
        )
        n_words = lines.total(counts["words"])
        n_repeated = lines.total(counts["repeat_words"])
        word_chars = lines.total(counts["chars"])
        content_share = lines.total(counts["chars"] * is_content) / np.maximum(
            word_chars, 1
        )
        base_failed = (n_words < min_words) | (
            100 * n_repeated > max_repeat_percent * n_words
        )
        boilerplate = lines.owners[~is_content], lines.numbers[~is_content].astype(
            np.int32
        )
        return {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": lines.total(counts["symbols"]),
            "n_dup_lines": lines.total(counts["duplicate"]),
            "n_repeat_words": n_repeated,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= min_content_share),
            "content_share": content_share,
            "boilerplate_lines": build_list_array(*boilerplate, len(texts)),
        }

    return with_struct_fields(docs, map_text_slices(score_texts, RESULT_SCHEMA))
