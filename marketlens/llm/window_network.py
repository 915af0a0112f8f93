"""A small neural network that predicts a masked word from its left and right context.

The context word embeddings are concatenated and fed into one hidden layer. A two-level hierarchical
softmax then selects one of `FANOUT` branches and one of that branch's `FANOUT` leaves. This gives
exact probabilities over all leaves at the cost of two small softmaxes.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np

from marketlens.llm.arrays import counts_to_offsets

CONTEXT_RADIUS = 2
FANOUT = 32
N_LEAVES = FANOUT * FANOUT
# Padding token for context positions beyond either end of a text.
EDGE = N_LEAVES
EMBEDDING_SIZE = 12
HIDDEN_SIZE = 32

CONTEXT_OFFSETS = np.array([*range(-CONTEXT_RADIUS, 0), *range(1, CONTEXT_RADIUS + 1)])
INPUTS_BY_UNIT = (
    np.arange(len(CONTEXT_OFFSETS) * EMBEDDING_SIZE)
    .reshape(len(CONTEXT_OFFSETS), -1)
    .T.ravel()
)
LAYER_SHAPES = {
    "embeddings": (N_LEAVES + 1, EMBEDDING_SIZE),
    "hidden": (HIDDEN_SIZE, len(CONTEXT_OFFSETS) * EMBEDDING_SIZE),
    "hidden_bias": (HIDDEN_SIZE, 1),
    "branch": (FANOUT, HIDDEN_SIZE),
    "branch_bias": (FANOUT, 1),
    "leaf": (FANOUT, FANOUT, HIDDEN_SIZE),
    "leaf_bias": (FANOUT, FANOUT, 1),
}
LAYER_OFFSETS = counts_to_offsets(
    [math.prod(shape) for shape in LAYER_SHAPES.values()]
).tolist()

# BLAS multiplies up to this many columns without copying; wider inputs are copied first.
TILE_COLUMNS = 256


def unpack_layers(parameters: np.ndarray) -> dict[str, np.ndarray]:
    """Return a view into the flat parameter vector for each layer in `LAYER_SHAPES`."""
    spans = zip(LAYER_SHAPES.items(), LAYER_OFFSETS, LAYER_OFFSETS[1:])
    return {
        name: parameters[start:end].reshape(shape)
        for (name, shape), start, end in spans
    }


def initial_parameters(leaf_counts: np.ndarray) -> np.ndarray:
    """Initialize the network so that it predicts leaves by frequency, regardless of context."""
    parameters = np.zeros(LAYER_OFFSETS[-1], np.float32)
    rng = np.random.default_rng(0)
    weights = unpack_layers(parameters)
    counts = leaf_counts.reshape(FANOUT, FANOUT, 1)
    weights["embeddings"][:] = rng.normal(0, 0.3, LAYER_SHAPES["embeddings"])
    weights["hidden"][:] = rng.normal(
        0, LAYER_SHAPES["hidden"][1] ** -0.5, LAYER_SHAPES["hidden"]
    )
    weights["branch_bias"][:] = np.log(counts.sum(axis=1) / counts.sum())
    weights["leaf_bias"][:] = np.log(counts / counts.sum(axis=1, keepdims=True))
    return parameters


def widths_to_slices(widths: list[int]) -> list[slice]:
    """Return consecutive slices with the given widths."""
    bounds = [0, *accumulate(widths)]
    return list(map(slice, bounds, bounds[1:]))


def tiled_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left @ right`, in tiles if the width of `right` is a multiple of `TILE_COLUMNS`."""
    if right.shape[1] % TILE_COLUMNS:
        return left @ right
    result = np.empty((len(left), right.shape[1]), np.result_type(left, right))
    tiles, out = (
        x.reshape(len(x), -1, TILE_COLUMNS).swapaxes(0, 1) for x in (right, result)
    )
    np.matmul(np.asfortranarray(left), tiles, out=out)
    return result


class ForwardPass:
    """A forward pass over the masked `positions` of a padded sequence of leaf IDs.

    Examples are stored as columns and sorted by branch, so each branch needs one matrix product.
    Activations are freed after use so that the next layer reuses memory already in the CPU cache.
    """

    def __init__(
        self, parameters: np.ndarray, sequence: np.ndarray, positions: np.ndarray
    ) -> None:
        self.weights = unpack_layers(parameters)
        self._sequence = sequence
        leaves = sequence.take(positions)
        order = np.argsort(leaves, kind="stable")
        self.places = positions.take(order)
        self.leaves = leaves.take(order).astype(np.intp)
        self.branches = self.leaves // FANOUT
        self._widths = np.bincount(self.branches, minlength=FANOUT)
        self._columns = widths_to_slices(self._widths.tolist())
        self._windows = CONTEXT_OFFSETS[:, None] + self.places
        self.inputs = self._embed().reshape(len(positions), -1)

    def _embed(self) -> np.ndarray:
        return self.weights["embeddings"].take(
            self._sequence.take(self._windows).T, axis=0
        )

    def _hidden(self) -> np.ndarray:
        hidden = tiled_matmul(self.weights["hidden"], self.inputs.T)
        hidden += self.weights["hidden_bias"]
        return hidden.clip(0, np.inf, out=hidden)

    def _branch(self, hidden: np.ndarray) -> _Softmax:
        logits = tiled_matmul(self.weights["branch"], hidden)
        logits += self.weights["branch_bias"]
        return _Softmax(logits, self.branches)

    def _twig(self, hidden: np.ndarray) -> _Softmax:
        logits = np.empty_like(hidden)
        for leaf_weights, columns in zip(self.weights["leaf"], self._columns):
            np.matmul(leaf_weights, hidden[:, columns], out=logits[:, columns])
        logits += self.weights["leaf_bias"][:, :, 0].T.repeat(self._widths, axis=1)
        return _Softmax(logits, self.leaves - FANOUT * self.branches)

    def log_chances(self) -> np.ndarray:
        """Return the log-probability of the target leaf at each position in `self.places`."""
        hidden = self._hidden()
        return np.log(
            self._branch(hidden).chances.astype(np.float64) * self._twig(hidden).chances
        )

    def gradient(self) -> np.ndarray:
        """Return the gradient of the total negative log-likelihood as a flat vector."""
        flat_grad, input_grads = self._backward()
        embedding_grads = unpack_layers(flat_grad)["embeddings"]
        context_ids = self._sequence.take(self._windows).ravel()
        for dim, dim_grads in enumerate(input_grads):
            embedding_grads[:, dim] = np.bincount(
                context_ids, dim_grads.ravel(), N_LEAVES + 1
            )
        return flat_grad

    def _backward(self) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate the loss to the inputs.

        Return the flat parameter gradient, with the embedding entries left at zero, and the input
        gradients with shape (embedding dimension, context offset, example).
        """
        hidden, weights = self._hidden(), self.weights
        flat_grad = np.zeros(LAYER_OFFSETS[-1], hidden.dtype)
        layer_grads = unpack_layers(flat_grad)
        logit_grads = self._branch(hidden).into_errors()
        np.matmul(logit_grads, hidden.T, out=layer_grads["branch"])
        layer_grads["branch_bias"][:, 0] = logit_grads.sum(axis=1)
        hidden_grads = tiled_matmul(weights["branch"].T, logit_grads)
        del logit_grads

        logit_grads = self._twig(hidden).into_errors()
        relu_mask = hidden > 0
        for branch, columns in enumerate(self._columns):
            leaf_logit_grads = logit_grads[:, columns]
            activations = hidden[:, columns]
            np.matmul(leaf_logit_grads, activations.T, out=layer_grads["leaf"][branch])
            np.add.reduce(
                leaf_logit_grads, axis=1, out=layer_grads["leaf_bias"][branch, :, 0]
            )
            # These activations are no longer needed, so overwrite them with their gradients.
            np.matmul(weights["leaf"][branch].T, leaf_logit_grads, out=activations)
        hidden_grads += hidden
        del logit_grads, hidden, leaf_logit_grads, activations

        hidden_grads *= relu_mask
        np.matmul(hidden_grads, self.inputs, out=layer_grads["hidden"])
        layer_grads["hidden_bias"][:, 0] = hidden_grads.sum(axis=1)
        weights_by_dim = weights["hidden"].take(INPUTS_BY_UNIT, axis=1)
        return flat_grad, tiled_matmul(weights_by_dim.T, hidden_grads).reshape(
            EMBEDDING_SIZE, len(CONTEXT_OFFSETS), -1
        )


class _Softmax:
    """A column-wise softmax that stores each target class probability in `chances`.

    The logits are overwritten in place to avoid copies.
    """

    def __init__(self, logits: np.ndarray, targets: np.ndarray) -> None:
        logits -= logits.max(axis=0)
        # Clip the logits so that no probability underflows to 0.
        self._powers = np.exp(logits.clip(-40, 0, out=logits), out=logits)
        self._totals = self._powers.sum(axis=0)
        self._cells = targets, np.arange(len(targets))
        self.chances = self._powers[self._cells] / self._totals

    def into_errors(self) -> np.ndarray:
        """Return the cross-entropy gradient with respect to the logits.

        This overwrites the internal buffer, so it can only be called once.
        """
        logit_grads = np.divide(self._powers, self._totals, out=self._powers)
        logit_grads[self._cells] = self.chances - 1
        return logit_grads


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015), holding parameters and their moment estimates."""

    def __init__(self, parameters: np.ndarray, learning_rate: float) -> None:
        self.parameters = parameters.copy()
        self._rate = learning_rate
        self._n_steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        """Update the parameters using the gradient of one batch."""
        self._n_steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        bias_correction = math.sqrt(1 - 0.99**self._n_steps) / (1 - 0.9**self._n_steps)
        self.parameters -= (
            self._rate * bias_correction * self._mean / (np.sqrt(self._square) + 1e-3)
        )
