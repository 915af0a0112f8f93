"""A toxicity classifier: FTRL-proximal logistic regression (McMahan et al., 2013).

Features are unigrams, word stems, bigrams and skip-grams, hashed to 64 bits. The large hash space
keeps benign words in long texts from colliding with toxic terms, and adds no cost because only the
few nonzero weights left by L1 regularization are stored. Features are scaled by their density in a
text, since a rare word can appear once in a long text by chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.arrays import combine_hashes, changes, build_list_array
from marketlens.llm.batches import (
    Columns,
    map_text_slices,
    map_slices,
    temp_column_name,
    with_struct_fields,
)
from marketlens.llm.tables import sample_labelled_texts
from marketlens.llm.words import ALPHANUMERIC, Words, split_words
from marketlens.session import cached, materialize

# Word offsets relative to a feature's first word: a unigram, a bigram and two skip-grams.
NGRAM_OFFSETS = ((), (1,), (2,), (3,))

# Longer words also emit prefixes of these lengths as stems. In any language that inflects with
# suffixes, inflected forms then share learned weights and need no labels of their own.
STEM_LENGTHS = (4, 5, 6, 7)

# The top three hash bits encode the n-gram type or stem length. Multi-word features far outnumber
# unigrams, so they are scaled down and need more evidence to overcome the L1 penalty.
FEATURE_TYPE_SHIFT = 61
FEATURE_TYPE_SCALES = np.array([1.0, 0.25, 0.25, 0.25] + [1.0] * len(STEM_LENGTHS))

# Minimum number of distinct toxic texts a feature must appear in to be selected.
MIN_TOXIC_TEXTS = 2

# Features below this value are about as common in clean texts, so they are dropped.
MIN_FEATURE_VALUE = 0.003

EXAMPLES_PER_SHARD = 4_000

# A bitmap over the low bits of the known hashes rejects most unknown features without a search.
HASH_FILTER_SIZE = 1 << 22


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. A coordinate's learning rate is `alpha / (beta + ||past gradients||)`."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01
    n_rounds: int = 3
    epochs_per_round: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from adjusted gradient sums `z` and sums of squares `n`; 0 if |z| <= l1."""
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, active: np.ndarray, values: np.ndarray, label: float
    ):
        """Update the `z` and `n` rows of `state` in place for one example's active coordinates."""
        z, n = state[0, active], state[1, active]
        weights = self.weights(z, n)
        gradient = ((1 + math.tanh(weights @ values / 2)) / 2 - label) * values
        new_n = n + gradient * gradient
        state[0, active] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, active] = new_n


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted feature hashes and their nonzero weights."""

    intercept: float
    features: np.ndarray
    weights: np.ndarray


def _tokenize(texts: pa.Array) -> Words:
    return split_words(texts, ALPHANUMERIC, lower=True)


def _feature_densities(
    words: Words, text_ids: np.ndarray, term_counts: np.ndarray
) -> np.ndarray:
    """Normalize term counts by text length. The floor stops padding from masking a toxic term."""
    return np.clip(np.cbrt(150 * term_counts / (words.counts[text_ids] + 20)), 0.6, 2)


def _tag_feature_hashes(hashes: np.ndarray, feature_type: int) -> np.ndarray:
    return (
        hashes >> np.uint64(64 - FEATURE_TYPE_SHIFT)
        | np.uint64(feature_type << FEATURE_TYPE_SHIFT)
    ).view(np.int64)


def _extract_hashed_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and feature hashes for each n-gram type and stem length."""
    hashes = words.hashes()
    text_ids = words.text_numbers()
    for feature_type, offsets in enumerate(NGRAM_OFFSETS):
        max_offset = max(offsets, default=0)
        n_starts = max(len(hashes) - max_offset, 0)
        ngram_hashes = hashes[:n_starts]
        for offset in offsets:
            ngram_hashes = combine_hashes(
                ngram_hashes + np.uint64(offset), hashes[offset:][:n_starts]
            )
        in_same_text = text_ids[:n_starts] == text_ids[max_offset:]
        yield text_ids[:n_starts][in_same_text], _tag_feature_hashes(
            ngram_hashes[in_same_text], feature_type
        )
    for feature_type, (longer_words, stems) in enumerate(
        words.stem_hashes(STEM_LENGTHS), len(NGRAM_OFFSETS)
    ):
        yield text_ids[longer_words], _tag_feature_hashes(stems, feature_type)


def _count_known_features(
    words: Words, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, indices into `features` and term counts, sorted by text and feature."""
    hash_filter = np.zeros(HASH_FILTER_SIZE, bool)
    hash_filter[features & (HASH_FILTER_SIZE - 1)] = True
    pairs = []
    for text_ids, hashes in _extract_hashed_features(words):
        candidates = np.flatnonzero(hash_filter[hashes & (HASH_FILTER_SIZE - 1)])
        feature_ids = np.minimum(
            np.searchsorted(features, hashes[candidates]), len(features) - 1
        )
        pairs.append(
            (text_ids[candidates] << 32 | feature_ids)[
                features[feature_ids] == hashes[candidates]
            ]
        )
    pairs = np.sort(np.concatenate(pairs))
    run_starts = np.flatnonzero(changes(pairs))
    return (
        pairs[run_starts] >> 32,
        pairs[run_starts].astype(np.int32),
        np.diff(run_starts, append=len(pairs)),
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    learner: FtrlConfig = FtrlConfig(),
    max_examples: int = 40_000,
) -> ToxicityModel:
    """Train on at most `max_examples` labelled documents, where 1 means toxic.

    Examples are deduplicated by text and stay on the executors. In each round, every shard trains
    from the same initial state and the resulting states are averaged. The state has a coordinate
    for every recurring, discriminative feature, with no cap on the number of features.
    With no examples, every score is 0.5.
    """
    labelled = sample_labelled_texts(docs, labels, label, max_examples)
    examples = materialize(labelled.groupBy("text").agg(F.avg("label").alias("label")))
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.coalesce(F.sum("label"), F.lit(0))
    ).first()
    prior_odds = (n_toxic + 1) / (n_examples - n_toxic + 1)
    candidates = _select_features(examples.filter(F.col("label") >= 0.5))
    values = _compute_feature_values(examples, candidates, prior_odds)
    features = candidates[values >= MIN_FEATURE_VALUE]
    values = values[values >= MIN_FEATURE_VALUE]
    if not len(features):
        return ToxicityModel(math.log(prior_odds), features, np.zeros(0))

    def encode(texts: pa.Array) -> Columns:
        words = _tokenize(texts)
        text_ids, feature_ids, term_counts = _count_known_features(words, features)
        densities = _feature_densities(words, text_ids, term_counts).astype(np.float32)
        return {
            "active": build_list_array(text_ids, feature_ids, len(texts)),
            "strengths": build_list_array(text_ids, densities, len(texts)),
        }

    feature_struct = map_text_slices(
        encode, "active array<int>, strengths array<float>"
    )
    featurized = with_struct_fields(examples, feature_struct).withColumn(
        "order", F.xxhash64("text")
    )
    with cached(featurized.drop("text")) as encoded:
        # The last coordinate is the intercept.
        state = np.zeros((2, len(features) + 1))
        for _ in range(learner.n_rounds):
            state = _train_round(encoded, n_examples, learner, values, state)
    weights = learner.weights(*state) * np.append(values, 1)
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(float(weights[-1]), features[nonzero], weights[nonzero])


def _select_features(toxic: DataFrame) -> np.ndarray:
    """Return the sorted hashes of features found in at least `MIN_TOXIC_TEXTS` toxic texts."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_ids, hashes in _extract_hashed_features(_tokenize(batch["text"])):
                occurrences = pa.table({"feature": hashes, "text": text_ids})
                by_feature = occurrences.group_by("feature", use_threads=False)
                doc_frequencies = by_feature.aggregate([("text", "count_distinct")])
                yield from doc_frequencies.rename_columns(
                    ["feature", "n_texts"]
                ).to_batches()

    partial_counts = map_slices(
        toxic.select("text"), count_doc_frequencies, "feature bigint, n_texts bigint"
    )
    counts = partial_counts.groupBy("feature").agg(F.sum("n_texts").alias("n_texts"))
    frequent_features = counts.filter(F.col("n_texts") >= MIN_TOXIC_TEXTS)
    return np.sort(frequent_features.select("feature").toArrow()["feature"].to_numpy())


def _compute_feature_values(
    examples: DataFrame, features: np.ndarray, prior_odds: float
) -> np.ndarray:
    """Compute the value each feature takes when present, from its log-count ratio.

    As in Wang and Manning (2012), features equally common in both classes then get negligible
    updates, so few labels are needed. Term counts are scaled sublinearly, as 1 + floor(log2(count)).
    `prior_odds` is the ratio of toxic to clean examples.
    """
    features_bc = examples.sparkSession.sparkContext.broadcast(features)

    def count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = np.zeros((2, len(features_bc.value)))
        for batch in batches:
            text_ids, feature_ids, term_counts = _count_known_features(
                _tokenize(batch["text"]), features_bc.value
            )
            labels = batch["label"].to_numpy()[text_ids]
            sublinear_tf = 1 + np.floor(np.log2(term_counts))
            toxic += np.bincount(feature_ids, sublinear_tf * labels, len(toxic))
            clean += np.bincount(feature_ids, sublinear_tf * (1 - labels), len(clean))
        nonzero = np.flatnonzero(toxic + clean)
        yield pa.record_batch(
            {"coordinate": nonzero, "toxic": toxic[nonzero], "clean": clean[nonzero]}
        )

    partial_counts = map_slices(
        examples, count_by_class, "coordinate bigint, toxic double, clean double"
    )
    counts = partial_counts.groupBy("coordinate").sum("toxic", "clean").toArrow()
    features_bc.unpersist()
    _, toxic, clean = (column.to_numpy() for column in counts.sort_by("coordinate"))
    log_ratios = np.clip(np.log((toxic / prior_odds + 1) / (clean + 1)), 0, 4)
    return (log_ratios / 3) ** 3 * FEATURE_TYPE_SCALES[
        features.view(np.uint64) >> FEATURE_TYPE_SHIFT
    ]


def _train_round(
    encoded: DataFrame,
    n_examples: int,
    learner: FtrlConfig,
    values: np.ndarray,
    state: np.ndarray,
) -> np.ndarray:
    """Train on each shard of the examples starting from `state`, and average the results."""
    n_shards = math.ceil(n_examples / EXAMPLES_PER_SHARD)
    columns = ("active", "strengths", "label")
    params_bc = encoded.sparkSession.sparkContext.broadcast((values, state))

    def train_shard(shard: pa.Table) -> pa.Table:
        feature_values, initial_state = params_bc.value
        sorted_shard = shard.sort_by("order")
        local_state = initial_state.copy()
        examples = [
            (
                np.append(active, -1),
                np.append(feature_values[active] * densities, 1),
                label,
            )
            for active, densities, label in zip(
                *(sorted_shard[name].to_numpy() for name in columns)
            )
        ]
        for example in examples * learner.epochs_per_round:
            learner.learn(local_state, *example)
        updated_coordinates = np.flatnonzero(local_state[1] != initial_state[1])
        z, n = (local_state - initial_state)[:, updated_coordinates]
        return pa.table({"coordinate": updated_coordinates, "z": z, "n": n})

    shards = encoded.withColumn("shard", F.pmod("order", F.lit(n_shards))).groupBy(
        "shard"
    )
    deltas = shards.applyInArrow(train_shard, "coordinate bigint, z double, n double")
    # Decimal sums are order-independent, so a task retry cannot change the model.
    sum_exprs = [
        F.sum(F.col(name).cast("decimal(18, 9)")).cast("double") for name in ("z", "n")
    ]
    summed_deltas = deltas.groupBy("coordinate").agg(*sum_exprs).toArrow()
    params_bc.unpersist()
    coordinates, *totals = (column.to_numpy() for column in summed_deltas.columns)
    averaged_state = state.copy()
    averaged_state[:, coordinates] += np.array(totals) / n_shards
    return averaged_state


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return the probability that `text` is toxic. A text with no words uses only the intercept."""
    model_bc = spark.sparkContext.broadcast(
        (model.intercept, model.features, model.weights)
    )

    def score(texts: pa.Array) -> Columns:
        (intercept, features, weights), words = model_bc.value, _tokenize(texts)
        text_ids, feature_ids, term_counts = _count_known_features(words, features)
        contributions = weights[feature_ids] * _feature_densities(
            words, text_ids, term_counts
        )
        log_odds = intercept + np.bincount(text_ids, contributions, len(texts))
        return {"score": (1 + np.tanh(log_odds / 2)) / 2}

    return map_text_slices(score, "score double")["score"]


def with_toxicity_score(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the toxicity `score` and `predicted` (1 if `score >= threshold`) in a single pass."""
    scored = docs.withColumn("score", toxicity_score(docs.sparkSession, model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows with a toxicity score below `threshold`, leaving the schema unchanged."""
    score_col = temp_column_name()
    scored = docs.withColumn(score_col, toxicity_score(docs.sparkSession, model))
    return scored.filter(F.col(score_col) < threshold).drop(score_col)
