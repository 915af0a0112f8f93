"""Embeddings and hierarchical softmax that distinguish words sharing a leaf of the window network.

The vocabulary slots of each leaf are the terminal nodes (tips) of a balanced binary tree, and every
node has a vector. A terminal node's vector is added to its leaf's embedding. The dot product of an
internal node's vector with the summed context embeddings shifts the count-based log-odds of its two
children, as in Mikolov et al. (2013). The slot probabilities within a leaf therefore sum to 1 in
every context, and scoring a word only evaluates the internal nodes on its path.
"""

from __future__ import annotations

import numpy as np

from marketlens.llm.arrays import changes, counts_to_offsets, concat_ranges
from marketlens.llm.window_network import (
    CONTEXT_OFFSETS,
    EDGE,
    EMBEDDING_SIZE,
    N_LEAVES,
    ForwardPass,
    unpack_layers,
    widths_to_slices,
)

# NumPy is slow along rows as short as an embedding, so transpose and sum via matrix products.
IDENTITY = np.eye(EMBEDDING_SIZE, dtype=np.float32)
CONTEXT_SUM_MATRIX = np.tile(IDENTITY, (len(CONTEXT_OFFSETS), 1))

# Vectors per update chunk, sized to stay in the CPU cache between the read and the write-back.
CACHED_VECTORS = 2_048


class SoftmaxTrees:
    """Hierarchical softmax trees, built from the per-slot `leaves` and `counts`.

    Nodes use heap indexing relative to their leaf's offset in `origins`: the root is 1, and node
    `n` has children `2n` and `2n + 1`.
    """

    def __init__(self, leaves: np.ndarray, counts: np.ndarray) -> None:
        self.sizes = np.bincount(leaves, minlength=N_LEAVES + 1)
        self.origins = 2 * counts_to_offsets(self.sizes)[:-1]
        self.n_nodes = 2 * len(leaves)
        self.tips = np.empty(len(leaves), np.int32)
        self.tips[np.argsort(leaves, kind="stable")] = concat_ranges(
            self.origins + self.sizes, self.sizes
        )
        depth_order, widths, parents, nodes = self.paths(leaves, self.tips)
        slots = _expand_to_steps(depth_order, widths)
        parent_counts, node_counts = (
            np.bincount(ids, counts[slots]) for ids in (parents, nodes)
        )
        # Prior probability of each node: its count divided by its parent's count.
        self.shares = np.ones(self.n_nodes, np.float32)
        self.shares[nodes] = node_counts[nodes] / parent_counts[parents]

    def paths(
        self, leaves: np.ndarray, terminals: np.ndarray
    ) -> tuple[np.ndarray, list[int], np.ndarray, np.ndarray]:
        """Trace the path from each terminal node to its root.

        Return the indices that sort `terminals` by descending depth, the width of each level, and
        the parent and child node of each step. Steps are grouped by level, from the bottom up. A
        level of width `n` has one step for each of the `n` deepest terminals, so callers can use
        slices instead of index lookups.
        """
        offsets = self.origins.astype(np.int32).take(leaves)
        heap_indices = terminals - offsets
        depths = np.frexp(heap_indices)[1].astype(np.int8) - 1
        depth_order = np.argsort(-depths, kind="stable")
        widths = (len(terminals) - np.bincount(depths).cumsum()[:-1]).tolist()
        path_nodes = _expand_to_steps(heap_indices.take(depth_order), widths)
        path_nodes >>= np.arange(len(widths), dtype=np.int32).repeat(widths)
        offsets = _expand_to_steps(offsets.take(depth_order), widths)
        return depth_order, widths, offsets + (path_nodes >> 1), offsets + path_nodes

    def leaves_of(
        self, terminals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group sorted `terminals` by leaf and return each group's leaf, start index and size."""
        # Node 0 belongs to no tree and represents padding at text boundaries.
        ends = terminals.searchsorted(self.origins + 1)
        starts = np.concatenate([[0], ends[:-1]])
        nonempty = np.flatnonzero(ends > starts)
        return (
            np.where(nonempty, nonempty - 1, EDGE),
            starts.take(nonempty),
            (ends - starts).take(nonempty),
        )


def _expand_to_steps(path_values: np.ndarray, widths: list[int]) -> np.ndarray:
    """Repeat each path's value for all of its steps. Paths must be sorted by descending depth."""
    return np.concatenate([path_values[:width] for width in (0, *widths)])


class _TreePaths:
    """Paths to terminal nodes, with each step's lift: its probability in context over its prior."""

    def __init__(
        self,
        vectors: np.ndarray,
        trees: SoftmaxTrees,
        leaves: np.ndarray,
        terminals: np.ndarray,
        context: np.ndarray,
    ) -> None:
        depth_order, widths, self.forks, nodes = trees.paths(leaves, terminals)
        self._levels = list(zip(widths, widths_to_slices(widths)))
        self._ranks = np.empty_like(depth_order)
        self._ranks[depth_order] = np.arange(len(depth_order))
        self._signs = (2 * (nodes & 1) - 1).astype(np.float32)
        self._shares = priors = trees.shares.take(nodes)
        self._around = context = context.take(
            depth_order[: max(widths, default=0)], axis=0
        )
        self._fork_vectors = vectors.take(self.forks, axis=0)
        logit_shifts = np.empty(len(nodes), context.dtype)
        for width, steps in self._levels:
            np.einsum(
                "ij,ij->i",
                context[:width],
                self._fork_vectors[steps],
                out=logit_shifts[steps],
            )
        logit_shifts *= self._signs
        self._lifts = 1 / (
            priors + (1 - priors) * np.exp(np.clip(-logit_shifts, -40, 40))
        )

    def log_lifts(self) -> np.ndarray:
        """Return the sum of the log-lifts along the path to each terminal node."""
        step_log_lifts = np.log(self._lifts).astype(np.float64)
        sums = np.zeros(len(self._ranks))
        for width, steps in self._levels:
            sums[:width] += step_log_lifts[steps]
        return sums.take(self._ranks)

    def into_errors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients for the summed contexts and for each step's parent vector.

        Both have one row per embedding dimension. This overwrites the gathered parent vectors, so
        it can only be called once.
        """
        logit_grads = (self._shares * self._lifts - 1) * self._signs
        context_grads = np.zeros((len(self._around) + 1, EMBEDDING_SIZE))
        for width, steps in self._levels:
            terms = logit_grads[steps].repeat(EMBEDDING_SIZE).reshape(width, -1)
            terms *= self._fork_vectors[steps]
            context_grads[:width] += terms
        # Terminals without a parent sort last, so clipping maps them to the extra row of zeros.
        context_grads = (
            IDENTITY
            @ context_grads.astype(logit_grads.dtype)
            .take(self._ranks, axis=0, mode="clip")
            .T
        )
        step_grads = self._fork_vectors.reshape(EMBEDDING_SIZE, -1)
        context = IDENTITY @ self._around.T
        for width, steps in self._levels:
            np.multiply(
                context[:, :width], logit_grads[steps], out=step_grads[:, steps]
            )
        return context_grads, step_grads


class WordPass(ForwardPass):
    """A `ForwardPass` with vocabulary slots as inputs and targets.

    `terminals` holds the terminal node for each position in `sequence`.
    """

    def __init__(
        self,
        parameters: np.ndarray,
        vectors: np.ndarray,
        trees: SoftmaxTrees,
        sequence: np.ndarray,
        terminals: np.ndarray,
        positions: np.ndarray,
    ) -> None:
        self._vectors = vectors
        self._trees = trees
        self._tips = terminals
        super().__init__(parameters, sequence, positions)
        # Skip the most frequent words, which sort first. Each has its own leaf and an empty path.
        self._forked = slice(np.argmax(trees.sizes.take(self.leaves) > 1), None)
        self._around = self.inputs[self._forked] @ CONTEXT_SUM_MATRIX

    def _embed(self) -> np.ndarray:
        """Embed the context windows, looking up each distinct slot only once."""
        start = self._windows[0].min()
        end = self._windows[-1].max() + 1
        # Windows of consecutive words overlap, so it is cheaper to sort the range they cover.
        if end - start < self._windows.size:
            terminals, codes = _unique_with_inverse(
                self._tips[start:end], self._trees.n_nodes
            )
            codes = codes.take(self._windows.ravel() - start)
        else:
            terminals, codes = _unique_with_inverse(
                self._tips.take(self._windows.ravel()), self._trees.n_nodes
            )
        leaves, starts, counts = self._trees.leaves_of(terminals)
        self._context = terminals, codes, leaves, starts
        embeddings = self._vectors.take(terminals, axis=0)
        embeddings += (
            self.weights["embeddings"].take(leaves, axis=0).repeat(counts, axis=0)
        )
        return embeddings.take(
            np.column_stack(np.split(codes, len(CONTEXT_OFFSETS))), axis=0
        )

    def _walk(self) -> _TreePaths:
        targets = self.leaves[self._forked], self._tips.take(self.places[self._forked])
        return _TreePaths(self._vectors, self._trees, *targets, self._around)

    def log_lifts(self) -> np.ndarray:
        """Return log(P(slot | leaf, context) / P(slot | leaf)) at each of `self.places`."""
        return np.concatenate([np.zeros(self._forked.start), self._walk().log_lifts()])

    def gradients(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flat parameter gradient, the distinct nodes used, and their gradients."""
        flat_grad, input_grads = self._backward()
        paths, (terminals, codes, leaves, starts) = self._walk(), self._context
        context_grads, step_grads = paths.into_errors()
        parents, parent_codes = _unique_with_inverse(paths.forks, self._trees.n_nodes)
        node_grads = np.empty(
            (EMBEDDING_SIZE, len(parents) + len(terminals)), flat_grad.dtype
        )
        parent_grads = node_grads[:, : len(parents)]
        terminal_grads = node_grads[:, len(parents) :]
        for dim, terms in enumerate(step_grads):
            parent_grads[dim] = np.bincount(parent_codes, terms)

        # A leaf with a single slot only needs the leaf embedding, not a separate slot vector.
        singletons = starts[self._trees.sizes.take(leaves) <= 1]
        leaf_grads = np.empty((EMBEDDING_SIZE, len(starts)))
        for dim, dim_grads in enumerate(input_grads):
            dim_grads[:, self._forked] += context_grads[dim]
            sums = np.bincount(codes, dim_grads.ravel(), len(terminals))
            # A leaf's terminals are contiguous, and their gradients sum to its embedding gradient.
            np.add.reduceat(sums, starts, out=leaf_grads[dim])
            sums[singletons] = 0
            terminal_grads[dim] = sums
        unpack_layers(flat_grad)["embeddings"][leaves] = leaf_grads.T
        return flat_grad, np.concatenate([parents, terminals]), node_grads.T


def _unique_with_inverse(
    nodes: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique `nodes` and the index of each input node in that array."""
    sorted_nodes = np.sort(nodes.astype(np.int32, copy=False))
    unique_nodes = sorted_nodes.compress(changes(sorted_nodes)).astype(np.intp)
    node_to_index = np.empty(n_nodes, np.min_scalar_type(len(unique_nodes)))
    node_to_index[unique_nodes] = np.arange(
        len(unique_nodes), dtype=node_to_index.dtype
    )
    return unique_nodes, node_to_index.take(nodes).astype(np.intp)


class Adagrad:
    """A sparse Adagrad optimizer (Duchi et al., 2011) with a decaying learning rate per vector."""

    def __init__(self, vectors: np.ndarray, learning_rate: float) -> None:
        self.vectors = vectors.copy()
        self._rate = learning_rate
        self._squares = np.ones(len(vectors), np.float32)

    def step(self, nodes: np.ndarray, gradients: np.ndarray) -> None:
        """Update the vectors of `nodes`, which must be unique, using the gradients of one batch."""
        sum_squares = self._squares.take(nodes) + np.einsum(
            "ij,ij->i", gradients, gradients
        )
        self._squares[nodes] = sum_squares
        learning_rates = self._rate / np.sqrt(sum_squares)
        # View each vector as a single item to copy it as a block instead of element by element.
        row_dtype = np.dtype((np.void, EMBEDDING_SIZE * self.vectors.itemsize))
        for start in range(0, len(nodes), CACHED_VECTORS):
            chunk = slice(start, start + CACHED_VECTORS)
            updated = self.vectors.take(nodes[chunk], axis=0)
            updated -= (gradients[chunk] * learning_rates[chunk, None]) @ IDENTITY
            self.vectors.view(row_dtype).put(nodes[chunk], updated.view(row_dtype))
