"""A quality classifier based on a small set of interpretable rules (Friedman and Popescu, 2008).

Gradient-boosted trees over text statistics generate one candidate rule per root-to-node path. Lasso
selects a sparse subset of the rules, which are then compiled to native Spark column expressions.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.batches import Columns, map_text_slices, temp_column_name
from marketlens.llm.tables import sample_labelled_texts
from marketlens.llm.text_statistics import compute_line_statistics

# Maps each ratio statistic to its (numerator, denominator) per-text counts.
RATIOS = {
    "word_length": ("chars", "words"),
    "line_length": ("words", "lines"),
    "symbol_share": ("symbols", "chars"),
    "digit_share": ("digits", "chars"),
    "letterless_share": ("letterless_words", "words"),
    "exclaimed_share": ("exclaimed_words", "words"),
    "upper_share": ("upper_words", "words"),
    "sentence_end_share": ("sentence_ends", "words"),
    "distinct_share": ("new_words", "words"),
    "echo_share": ("echo_words", "words"),
    "repeat_share": ("repeat_words", "words"),
    "duplicate_line_share": ("duplicate", "lines"),
}
STATISTICS = ("n_words", *RATIOS)

MIN_LEAF_EXAMPLES = 3
LEARNING_RATE = 0.3


class Condition(NamedTuple):
    """A predicate of the form `statistic > threshold` or `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the predicate on a mapping of NumPy arrays, or build it on a Spark struct."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def matches_rule(rule: Rule, statistics):
    """Return whether all of a rule's conditions hold."""
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as an intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Build the predicted probability as a single expression over a struct of statistics."""
        terms = (
            F.when(matches_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        rules = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.2f} always", *rules])


def text_statistics() -> Column:
    """Return a struct of `STATISTICS` for the `text` column. All are 0 for a text with no words."""

    def compute_statistics(texts: pa.Array) -> Columns:
        line_stats = compute_line_statistics(texts)
        totals = {
            name: line_stats.total(values) for name, values in line_stats.counts.items()
        }
        totals["lines"] = np.bincount(line_stats.owners, minlength=len(texts))
        ratios = {
            name: totals[a] / np.maximum(totals[b], 1)
            for name, (a, b) in RATIOS.items()
        }
        return {"n_words": totals["words"].astype(float), **ratios}

    return map_text_slices(
        compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 30_000,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most `max_examples` labelled documents, where 1 means good.

    Only their statistics are collected to the driver. With no examples, every score is 0.5.
    """
    examples = sample_labelled_texts(docs, labels, label, max_examples)
    with_stats = examples.select(
        "doc_id", "label", text_statistics().alias("statistics")
    )
    sample = (
        with_stats.select("doc_id", "label", "statistics.*").toArrow().sort_by("doc_id")
    )
    statistics = {name: sample[name].to_numpy() for name in STATISTICS}
    return fit_rules(statistics, sample["label"].to_numpy())


def with_quality_score(
    docs: DataFrame, rules: RuleEnsemble, threshold: float = 0.7
) -> DataFrame:
    """Add `score` (the probability of good quality) and `predicted` (1 if `score >= threshold`).

    Runs in a single pass with no shuffle. Null text is scored as an empty string.
    """
    stats_col = temp_column_name()
    with_stats = docs.withColumn(stats_col, text_statistics())
    scored = with_stats.withColumn("score", rules.probability(F.col(stats_col))).drop(
        stats_col
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, rules: RuleEnsemble, threshold: float = 0.7
) -> DataFrame:
    """Keep rows with a quality score of at least `threshold`, leaving the schema unchanged."""
    stats_col = temp_column_name()
    with_stats = docs.withColumn(stats_col, text_statistics())
    return with_stats.filter(rules.probability(F.col(stats_col)) >= threshold).drop(
        stats_col
    )


def fit_rules(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 24,
    max_depth: int = 3,
    l1: float = 0.03,
) -> RuleEnsemble:
    """Fit a rule ensemble. The lasso penalty is `l1` times the square root of the sample size."""
    base_log_odds = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    candidates = sorted(
        _generate_candidate_rules(
            statistics, labels, base_log_odds, n_trees, max_depth
        ),
        key=len,
    )
    # Deduplicate rules that match the same examples, keeping the shortest.
    rules = list(
        {
            matches_rule(rule, statistics).tobytes(): rule
            for rule in reversed(candidates)
        }.values()
    )
    if not rules:
        return RuleEnsemble(base_log_odds, {})
    rule_matrix = np.column_stack([matches_rule(rule, statistics) for rule in rules])
    intercept, weights = fit_lasso_logistic(
        rule_matrix, labels, l1 * np.sqrt(len(labels))
    )
    return RuleEnsemble(
        intercept, {rule: float(w) for rule, w in zip(rules, weights) if w}
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _generate_candidate_rules(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    base_log_odds: float,
    n_trees: int,
    max_depth: int,
) -> Iterator[Rule]:
    """Yield every root-to-node path of boosted trees, each fit on a random half of the features."""
    sort_orders = {
        name: np.argsort(values, kind="stable") for name, values in statistics.items()
    }
    log_odds = np.full(len(labels), base_log_odds)
    rng = np.random.default_rng(0)
    for _ in range(n_trees):
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        sampled_features = rng.permutation(list(statistics))[
            : (len(statistics) + 1) // 2
        ].tolist()
        nodes = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            splits = []
            for name in sampled_features if len(path) < max_depth else ():
                rows = sort_orders[name][node_mask[sort_orders[name]]]
                split = _find_best_split(
                    statistics[name][rows], residuals[rows], hessians[rows]
                )
                splits.append((*split, name))
            gain, threshold, name = max(splits, default=(0, 0, ""))
            if gain < 1:
                newton_step = residuals[node_mask].sum() / (
                    hessians[node_mask].sum() + 1
                )
                log_odds[node_mask] += LEARNING_RATE * newton_step
                continue
            for condition in (
                Condition(name, False, threshold),
                Condition(name, True, threshold),
            ):
                yield (*path, condition)
                nodes.append(
                    ((*path, condition), node_mask & condition.holds(statistics))
                )


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, float]:
    """Return the second-order gain and threshold of the best split of the sorted `values`."""
    splits = np.flatnonzero(values[1:] > values[:-1])
    splits = splits[
        (splits + 1 >= MIN_LEAF_EXAMPLES) & (len(values) - splits > MIN_LEAF_EXAMPLES)
    ]
    if not len(splits):
        return 0.0, 0.0
    cum_resid = np.cumsum(residuals)
    cum_hess = np.cumsum(hessians)
    left_scores = cum_resid[splits] ** 2 / (cum_hess[splits] + 1)
    right_scores = (cum_resid[-1] - cum_resid[splits]) ** 2 / (
        cum_hess[-1] - cum_hess[splits] + 1
    )
    gains = left_scores + right_scores - cum_resid[-1] ** 2 / (cum_hess[-1] + 1)
    best_split = splits[gains.argmax()]
    return float(gains.max()), float(values[best_split] + values[best_split + 1]) / 2


def fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights minimizing total log loss plus `penalty` times the L1 norm.

    Uses accelerated proximal gradient descent with restarts, on the distinct rows of `rule_matrix`.
    """
    packed = np.packbits(rule_matrix, axis=1)
    keys = packed.view(f"V{packed.shape[1]}").ravel()
    _, first_indices, inverse = np.unique(keys, return_index=True, return_inverse=True)
    counts = np.bincount(inverse)
    positives = np.bincount(inverse, labels)
    means = rule_matrix.mean(0)
    design = np.column_stack(
        [np.ones(len(first_indices)), rule_matrix[first_indices] - means]
    )
    # Derive per-coordinate step sizes from a diagonal upper bound on the Hessian of the loss.
    step_sizes = 4 / np.maximum(
        np.abs(design.T @ (design * counts[:, None])).sum(axis=1), 1e-9
    )
    shrinkage = step_sizes * penalty * (np.arange(len(step_sizes)) > 0)

    weights = lookahead = np.zeros(len(step_sizes))
    momentum_iters = 0
    while True:
        updated = lookahead - step_sizes * (
            (counts * _sigmoid(design @ lookahead) - positives) @ design
        )
        updated = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        prox_gradient = (lookahead - updated) / step_sizes
        if np.abs(prox_gradient).max() <= 0.01 * penalty:
            return float(updated[0] - means @ updated[1:]), updated[1:]
        momentum_iters = (
            0 if prox_gradient @ (updated - weights) > 0 else momentum_iters + 1
        )
        weights, lookahead = updated, updated + momentum_iters / (
            momentum_iters + 3
        ) * (updated - weights)
