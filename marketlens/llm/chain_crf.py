"""A linear-chain conditional random field (CRF) that labels items as boilerplate or content.

A label sequence's score is the sum of `features @ weights` over its content items, plus a
transition weight for each adjacent pair. Training marginalizes over missing labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketlens.llm.arrays import counts_to_offsets, concat_ranges
from marketlens.llm.batches import sample_by_hash, map_slices

BOILERPLATE, CONTENT, UNLABELLED = 0, 1, -1

# Training sequences are chunked to this length, so that capping the chunk count bounds memory use.
MAX_SEQUENCE_LENGTH = 64

# A batch of sequences: per-item feature rows, per-item labels, and the length of each sequence.
LabelledSequences = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF with one weight per feature and a transition matrix indexed by `[label, next label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Viterbi-decode each sequence and return a mask of content items. Ties go to content."""
        scores = (features @ self.weights).tolist()
        offsets = counts_to_offsets(lengths).tolist()
        labels = []
        for start, end in zip(offsets, offsets[1:]):
            labels += _viterbi(scores[start:end], self.transitions.tolist())
        return np.array(labels, bool)


def _viterbi(scores: list[float], transitions: list[list[float]]) -> list[bool]:
    if not scores:
        return []
    (stay_boilerplate, enter_content), (leave_content, stay_content) = transitions
    boilerplate = 0.0
    content = scores[0]
    backpointers = []
    for score in scores[1:]:
        to_boilerplate = (boilerplate + stay_boilerplate, content + leave_content)
        to_content = (boilerplate + enter_content, content + stay_content)
        backpointers.append(
            (to_boilerplate[1] >= to_boilerplate[0], to_content[1] >= to_content[0])
        )
        boilerplate = max(to_boilerplate)
        content = max(to_content) + score
    path = [content >= boilerplate]
    for backpointer in reversed(backpointers):
        path.append(backpointer[path[-1]])
    return path[::-1]


def fit_crf(
    examples: DataFrame,
    featurize: Callable[[pa.RecordBatch], LabelledSequences],
    prior: np.ndarray,
    max_chunks: int,
    l2: float = 1.0,
) -> LinearChainCrf:
    """Fit a CRF on at most `max_chunks` sequence chunks, sampled by hash.

    Executors call `featurize` to turn slices of `examples`, which needs a `text` column, into
    labelled sequences. Weights are regularized towards `prior`, and equal it for empty input.
    """

    def chunk_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for features, labels, lengths in map(featurize, batches):
            positions = concat_ranges(np.zeros_like(lengths), lengths)
            offsets = np.append(
                np.flatnonzero(positions % MAX_SEQUENCE_LENGTH == 0), len(labels)
            ).astype(np.int32)
            flat_features = features.astype(np.float32).ravel()
            yield pa.record_batch(
                {
                    "features": pa.ListArray.from_arrays(
                        offsets * len(prior), flat_features
                    ),
                    "labels": pa.ListArray.from_arrays(offsets, labels.astype(np.int8)),
                }
            )

    chunks = map_slices(
        examples, chunk_sequences, "features array<float>, labels array<tinyint>"
    )
    sample = sample_by_hash(chunks, max_chunks).toArrow()
    if not sample.num_rows:
        return LinearChainCrf(prior, np.zeros((2, 2)))
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(prior))
    labels = pc.list_flatten(sample["labels"]).to_numpy()
    lengths = pc.list_value_length(sample["labels"]).to_numpy()
    return maximize_likelihood((features, labels, lengths), prior, l2)


def maximize_likelihood(
    sequences: LabelledSequences, prior: np.ndarray, l2: float
) -> LinearChainCrf:
    """Fit a CRF to the observed labels by maximum likelihood, L2-regularized towards `prior`."""
    features, labels, lengths = sequences
    features = features.astype(np.float64)
    sequence_mask = np.arange(lengths.max()) < lengths[:, None]
    label_constraints = np.zeros((*sequence_mask.shape, 2))
    label_constraints[sequence_mask] = np.where(
        labels[:, None] == [CONTENT, BOILERPLATE], -np.inf, 0.0
    )
    prior_params = np.append(prior, np.zeros(4))

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.zeros_like(label_constraints)
        scores[sequence_mask, CONTENT] = features @ params[:-4]
        transitions = params[-4:].reshape(2, 2)
        unconstrained = _forward_backward(scores, transitions, sequence_mask)
        constrained = _forward_backward(
            scores + label_constraints, transitions, sequence_mask
        )
        nll, emission_grad, transition_grad = (
            expected - observed
            for expected, observed in zip(unconstrained, constrained)
        )
        deviation = params - prior_params
        gradient = np.append(emission_grad @ features, transition_grad) + l2 * deviation
        return nll + l2 * (deviation @ deviation) / 2, gradient

    best_params = _minimize_bfgs(compute_loss_and_gradient, prior_params)
    return LinearChainCrf(best_params[:-4], best_params[-4:].reshape(2, 2))


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, sequence_mask: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total log partition, per-item content marginals and expected transition counts."""
    max_scores = scores.max(axis=2)
    exp_emissions = np.exp(scores - max_scores[..., None])
    exp_transitions = np.exp(transitions)
    forward = np.empty_like(exp_emissions)
    scale = np.empty_like(max_scores)
    for step in range(sequence_mask.shape[1]):
        unnormalized = exp_emissions[:, step] * (
            forward[:, step - 1] @ exp_transitions if step else 1
        )
        scale[:, step] = unnormalized[:, 0] + unnormalized[:, 1]
        forward[:, step] = unnormalized / scale[:, step, None]
    backward = np.ones_like(exp_emissions)
    transition_counts = np.zeros((2, 2))
    for step in range(sequence_mask.shape[1] - 1, 0, -1):
        rows = np.flatnonzero(sequence_mask[:, step])
        weighted_backward = (
            exp_emissions[rows, step] * backward[rows, step] / scale[rows, step, None]
        )
        backward[rows, step - 1] = weighted_backward @ exp_transitions.T
        transition_counts += (
            forward[rows, step - 1].T @ weighted_backward * exp_transitions
        )
    log_partition = (np.log(scale[sequence_mask]) + max_scores[sequence_mask]).sum()
    return (
        log_partition,
        forward[sequence_mask, CONTENT] * backward[sequence_mask, CONTENT],
        transition_counts,
    )


def _minimize_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run BFGS with backtracking line search until the relative improvement is at most 1e-6."""
    loss, gradient = objective(params)
    inverse_hessian = np.eye(len(params))
    while True:
        step = -inverse_hessian @ gradient
        step /= max(1, np.abs(step).max())
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if loss - trial[0] <= 1e-6 * (1 + loss):
            return params + step
        gradient_delta = trial[1] - gradient
        if (curvature := gradient_delta @ step) > 1e-12:
            projection = (
                np.eye(len(params)) - np.outer(step, gradient_delta) / curvature
            )
            inverse_hessian = (
                projection @ inverse_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
        params, (loss, gradient) = params + step, trial
