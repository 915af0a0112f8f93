"""Document scoring by pseudo-log-likelihood under a masked language model.

The model is `P(word | context) = P(leaf | context) * P(slot | leaf, context) * P(word | slot)`. The
window network gives the first factor, the softmax trees the second, and exact corpus counts the
third. Frequent words have their own leaf, and rarer ones share leaves with words of similar
frequency. Text is split on whitespace, and ASCII letters are case-folded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import (
    changes,
    build_list_array,
    counts_to_offsets,
    counts_to_row_indices,
)
from marketlens.llm.batches import (
    BATCH_BYTES,
    Columns,
    from_slices,
    map_slices,
    text_or_empty,
    temp_column_name,
    with_struct_fields,
)
from marketlens.llm.window_network import (
    EDGE,
    EMBEDDING_SIZE,
    N_LEAVES,
    CONTEXT_RADIUS,
    Adam,
    initial_parameters,
)
from marketlens.llm.word_hashes import hash_words
from marketlens.llm.word_trees import Adagrad, SoftmaxTrees, WordPass
from marketlens.llm.words import Words
from marketlens.session import materialize

BATCH_WORDS = 4_096

# Each task needs roughly this many words per round for its model replica to learn anything.
MIN_WORDS_PER_TASK = 250_000

# Node embeddings are updated sparsely, so they use a higher learning rate than dense parameters.
EMBEDDING_LR_MULTIPLIER = 20

# Model deltas are shuffled in blocks of this many rows to reduce Spark's per-record overhead.
BLOCK_ROWS = 512
BLOCK_SCHEMA = "block bigint, n_words bigint, rows binary, moves binary"

# Pack this many rows at a time to limit memory use, since each packing step copies them.
ROWS_PER_DELTA_BATCH = 16 * BLOCK_ROWS


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A vocabulary of slots, a trained network, and exact word counts.

    The most frequent words each have a dedicated slot, ordered by their `hashes`. Out-of-vocabulary
    (OOV) words, seen in training or not, are hashed into the shared slots that follow. The OOV
    count table grows with the corpus, so it stays in a DataFrame.
    """

    hashes: np.ndarray
    leaves: np.ndarray  # leaf index per slot
    log_shares: (
        np.ndarray
    )  # log P(word | leaf) per slot; shared slots assume a word count of 1
    parameters: np.ndarray
    trees: SoftmaxTrees
    vectors: np.ndarray  # embedding per tree node
    unlisted: DataFrame | None = (
        None  # hash (`word`) and count (`uses`) of each OOV word
    )

    def arrays(self) -> dict:
        """Return the fields that can be broadcast to tasks."""
        return vars(replace(self, unlisted=None))

    def slots(self, words: Words) -> np.ndarray:
        """Return the slot of each word."""
        return self.slots_of_hashes(words.vocabulary_hashes().view(np.int64)).take(
            words.codes
        )

    def slots_of_hashes(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the slot for each word hash."""
        vocab_hashes, prefix_offsets, shift = self._directory
        slots = prefix_offsets.take(
            (hashes >> shift) + len(prefix_offsets) // 2
        ).astype(np.intp)
        pending = misses = np.flatnonzero(vocab_hashes.take(slots) != hashes)
        while len(
            pending := pending[vocab_hashes.take(slots[pending]) < hashes[pending]]
        ):
            slots[pending] += 1
        slots[misses[vocab_hashes.take(slots[misses]) != hashes[misses]]] = len(
            self.hashes
        )
        oov_indices = np.flatnonzero(slots == len(self.hashes))
        slots[oov_indices] += hashes[oov_indices] % (
            len(self.leaves) - len(self.hashes)
        )
        return slots

    @cached_property
    def _directory(self) -> tuple[np.ndarray, np.ndarray, int]:
        """A prefix index: sentinel-terminated hashes, each prefix's offset, and the prefix shift.

        Hashes are uniformly distributed and there are more prefixes than hashes, so most lookups
        succeed on the first probe.
        """
        vocab_hashes = np.append(self.hashes, np.iinfo(np.int64).max)
        n_bits = len(vocab_hashes).bit_length()
        prefixes = (vocab_hashes >> (64 - n_bits)) + (1 << (n_bits - 1))
        return (
            vocab_hashes,
            counts_to_offsets(np.bincount(prefixes))[:-1].astype(np.int32),
            64 - n_bits,
        )

    def sequence(self, counts: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, ...]:
        """Build the model input for texts with the given word `counts`.

        Returns the leaf sequence with `EDGE` padding around each text, the corresponding
        `trees.tips` entries, and the position of each word in the sequence.
        """
        positions = np.arange(len(slots))
        positions += np.repeat(CONTEXT_RADIUS * np.arange(1, len(counts) + 1), counts)
        padded_length = len(slots) + CONTEXT_RADIUS * (len(counts) + 1)
        sequence = np.full(padded_length, EDGE, np.int16)
        tips = np.zeros(padded_length, np.int32)
        sequence[positions], tips[positions] = (
            self.leaves[slots],
            self.trees.tips[slots],
        )
        return sequence, tips, positions


def fit_masked_model(
    docs: DataFrame,
    n_listed_words: int = 1 << 17,
    n_shared_slots: int = 1 << 14,
    n_rounds: int = 3,
    learning_rate: float = 0.01,
) -> MaskedLanguageModel:
    """Count all words in the corpus, then train for one epoch, masking every word once.

    The epoch has `n_rounds` rounds over disjoint sets of documents. In each round, every task
    trains a model replica on its own partition, and the replicas are averaged, weighted by word
    count. This avoids shuffling text, but the weights vary slightly with the input partitioning.
    Texts are not deduplicated. On an empty corpus, all words are equally likely.
    """
    texts = docs.select(text_or_empty().alias("text"))
    word_counts_df = _count_words(texts)
    hashes, raw_counts, n_distinct = _count_slots(
        word_counts_df, n_listed_words, n_shared_slots
    )
    vocab_df = docs.sparkSession.createDataFrame(pa.table({"word": hashes}))
    oov_df = word_counts_df.join(F.broadcast(vocab_df), "word", "left_anti")
    # Add a pseudocount of 1 to each shared slot to reserve probability for unseen words.
    is_shared = np.arange(len(raw_counts)) >= len(hashes)
    counts = raw_counts + is_shared
    n_distinct = n_distinct + is_shared
    leaves = _assign_leaves(counts, counts / n_distinct)
    leaf_counts = np.bincount(leaves, counts, N_LEAVES)
    log_shares = np.log(np.where(is_shared, 1, counts) / leaf_counts[leaves])
    parameters = initial_parameters(leaf_counts + 1e-9)
    trees = SoftmaxTrees(leaves, counts)
    vectors = np.zeros((trees.n_nodes, EMBEDDING_SIZE), np.float32)
    model = MaskedLanguageModel(
        hashes, leaves, log_shares, parameters, trees, vectors, oov_df
    )

    n_tasks = max(1, math.ceil(raw_counts.sum() / n_rounds / MIN_WORDS_PER_TASK))
    for round_index in range(n_rounds):
        round_df = texts.filter(
            F.pmod(F.xxhash64("text"), F.lit(n_rounds)) == round_index
        )
        model = _train_round(
            round_df.coalesce(n_tasks), model, learning_rate / (1 + round_index)
        )
    return model


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the hash (`word`) and count (`uses`) of every distinct word."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = np.unique(hash_words(batch["text"])[0], return_counts=True)
            yield pa.record_batch({"word": hashes, "uses": counts})

    partial_counts_df = map_slices(
        texts, count_partition, "word bigint, uses bigint", BATCH_BYTES
    )
    return materialize(
        partial_counts_df.groupBy("word").agg(F.sum("uses").alias("uses"))
    )


def _count_slots(
    counts: DataFrame, vocab_size: int, n_shared_slots: int
) -> tuple[np.ndarray, ...]:
    """Return the sorted vocabulary hashes, and the total and distinct word counts per slot."""
    frequent_df = counts.filter(
        F.col("uses") >= _min_vocabulary_count(counts, vocab_size)
    )
    vocab = (
        frequent_df.orderBy(F.desc("uses"), "word")
        .limit(vocab_size)
        .toArrow()
        .sort_by("word")
    )
    hashes, vocab_counts = (column.to_numpy() for column in vocab.columns)
    slot_totals_df = counts.groupBy(F.pmod("word", F.lit(n_shared_slots))).agg(
        F.sum("uses"), F.count("*")
    )
    slots, *totals = (column.to_numpy() for column in slot_totals_df.toArrow().columns)

    vocab_totals = np.array([vocab_counts, np.ones_like(vocab_counts)])
    shared_totals = np.zeros((2, n_shared_slots), np.int64)
    shared_totals[:, slots] = totals
    np.subtract.at(shared_totals.T, hashes % n_shared_slots, vocab_totals.T)
    return hashes, *np.hstack([vocab_totals, shared_totals])


def _min_vocabulary_count(counts: DataFrame, vocab_size: int) -> int:
    """Return the lowest count among the top `vocab_size` words, or 0 if there are fewer words.

    Without this threshold, every partition would send `vocab_size` words to a single ranking task.
    """
    histogram = (
        counts.groupBy("uses")
        .count()
        .orderBy(F.desc("uses"))
        .limit(vocab_size)
        .toArrow()
    )
    frequencies, n_words = (column.to_numpy() for column in histogram.columns)
    return int(frequencies[np.cumsum(n_words) >= vocab_size].max(initial=0))


def _assign_leaves(counts: np.ndarray, mean_word_counts: np.ndarray) -> np.ndarray:
    """Dedicate half the leaves to one frequent word each, and bin the rest by equal frequency."""
    ranked_slots = np.argsort(-mean_word_counts, kind="stable")
    n_dedicated = N_LEAVES // 2
    tail = counts[ranked_slots[n_dedicated:]]
    leaves = np.empty(len(counts), np.int16)
    leaves[ranked_slots[:n_dedicated]] = np.arange(min(n_dedicated, len(counts)))
    leaves[ranked_slots[n_dedicated:]] = n_dedicated + (
        np.cumsum(tail) - tail
    ) * n_dedicated // max(tail.sum(), 1)
    return leaves


def _train_round(
    texts: DataFrame, model: MaskedLanguageModel, learning_rate: float
) -> MaskedLanguageModel:
    model_bc = texts.sparkSession.sparkContext.broadcast(model.arrays())

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_model = MaskedLanguageModel(**model_bc.value)
        n_words = 0
        dense_optimizer = Adam(initial_model.parameters, learning_rate)
        rng = np.random.default_rng(0)
        sparse_optimizer = Adagrad(
            initial_model.vectors, learning_rate * EMBEDDING_LR_MULTIPLIER
        )
        for batch in batches:
            hashes, counts = hash_words(batch["text"])
            sequence, tips, positions = initial_model.sequence(
                counts, initial_model.slots_of_hashes(hashes)
            )
            for masked_positions in _iter_batches(rng.permutation(positions)):
                network = (
                    dense_optimizer.parameters,
                    sparse_optimizer.vectors,
                    initial_model.trees,
                )
                dense_grads, nodes, node_grads = WordPass(
                    *network, sequence, tips, masked_positions
                ).gradients()
                sparse_optimizer.step(nodes, node_grads)
                dense_optimizer.step(dense_grads)
            n_words += len(positions)
        if n_words:
            trained = replace(
                initial_model,
                parameters=dense_optimizer.parameters,
                vectors=sparse_optimizer.vectors,
            )
            yield from _iter_packed_deltas(initial_model, trained, n_words)

    mean_deltas = _average_replica_deltas(
        map_slices(texts, train_partition, BLOCK_SCHEMA)
    ).toArrow()
    model_bc.unpersist()
    updated_rows, *deltas = (column.to_numpy() for column in mean_deltas.columns)
    matrix = _to_parameter_matrix(model.vectors, model.parameters)
    matrix[updated_rows] += np.column_stack(deltas)
    vectors, dense_rows = np.split(matrix, [len(model.vectors)])
    return replace(
        model, vectors=vectors, parameters=dense_rows.ravel()[: len(model.parameters)]
    )


def _to_parameter_matrix(vectors: np.ndarray, parameters: np.ndarray) -> np.ndarray:
    """Stack all trainable parameters into one matrix, so tasks can send only the updated rows."""
    padded = np.pad(parameters, (0, -len(parameters) % EMBEDDING_SIZE))
    return np.vstack([vectors, padded.reshape(-1, EMBEDDING_SIZE)])


def _iter_packed_deltas(
    start: MaskedLanguageModel, trained: MaskedLanguageModel, n_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield parameter deltas packed by `_pack_delta_blocks`, without copying the whole model."""
    for first_row in range(0, len(start.vectors), ROWS_PER_DELTA_BATCH):
        rows = slice(first_row, first_row + ROWS_PER_DELTA_BATCH)
        delta = trained.vectors[rows] - start.vectors[rows]
        if rows.stop >= len(start.vectors):
            delta = _to_parameter_matrix(delta, trained.parameters - start.parameters)
        yield _pack_delta_blocks(delta, n_words, first_row)


def _pack_delta_blocks(
    change: np.ndarray, n_words: int, first_row: int = 0
) -> pa.RecordBatch:
    """Return one record per updated block, with its local row indices and deltas as bytes."""
    updated_rows = np.flatnonzero(change.any(axis=1))
    block_ids, local_rows = np.divmod(first_row + updated_rows, BLOCK_ROWS)
    block_starts = np.flatnonzero(changes(block_ids))
    columns = {
        "block": block_ids[block_starts],
        "n_words": np.full(len(block_starts), n_words),
    }
    for name, values in ("rows", local_rows.astype(np.int16)), (
        "moves",
        change.take(updated_rows, axis=0),
    ):
        chunks = np.split(values, block_starts)[1:]
        columns[name] = pa.array([chunk.tobytes() for chunk in chunks], pa.binary())
    return pa.record_batch(columns)


def _average_replica_deltas(blocks_df: DataFrame) -> DataFrame:
    """Average each `row`'s deltas, weighted by the word counts of the replicas that updated it."""
    delta_columns = [f"unit_{i}" for i in range(EMBEDDING_SIZE)]

    def average_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Integer sums are order-independent, so a task retry cannot change the model.
        sums = np.zeros((BLOCK_ROWS, EMBEDDING_SIZE), np.int64)
        weights = np.zeros(BLOCK_ROWS, np.int64)
        for batch in batches:
            for record in batch.to_pylist():
                first_row = record["block"] * BLOCK_ROWS
                weight = record["n_words"] * 100
                rows = np.frombuffer(record["rows"], np.int16).astype(np.intp)
                deltas = np.frombuffer(record["moves"], np.float32).reshape(
                    -1, EMBEDDING_SIZE
                )
                with np.errstate(invalid="raise"):
                    sums[rows] += (deltas.astype(np.float64) * weight).astype(np.int64)
                weights[rows] += weight
        updated_rows = np.flatnonzero(weights)
        means = (sums[updated_rows].T / weights[updated_rows]).astype(
            np.float32, order="C"
        )
        yield pa.record_batch(
            [first_row + updated_rows, *means], ["row", *delta_columns]
        )

    schema = ", ".join(["row bigint", *(f"{column} float" for column in delta_columns)])
    return blocks_df.groupBy("block").applyInArrow(average_block, schema)


def _iter_batches(positions: np.ndarray) -> Iterator[np.ndarray]:
    return (
        positions[start : start + BATCH_WORDS]
        for start in range(0, len(positions), BATCH_WORDS)
    )


def with_pseudo_likelihood(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Score every word of each text using its exact corpus count, or 1 for unseen words.

    Adds `n_words`, `log_likelihood` (the sum of each word's natural log probability given its
    context) and `perplexity`, which is `exp(-log_likelihood / n_words)`. Lower perplexity means
    more typical text. A text with no words gets 0, 0 and null respectively.

    Inference runs eagerly. Scores are joined back to `docs` on a digest of the text, so the text
    itself is shuffled only if the caller keeps that column.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model.arrays())

    def score_batch(local_model: MaskedLanguageModel, texts: pa.Array) -> Columns:
        hashes, counts = hash_words(texts)
        slots = local_model.slots_of_hashes(hashes)
        doc_indices = counts_to_row_indices(counts)
        sequence, tips, positions = local_model.sequence(counts, slots)
        log_probs = np.zeros(len(sequence))
        network = local_model.parameters, local_model.vectors, local_model.trees
        for masked_positions in _iter_batches(positions):
            forward_pass = WordPass(*network, sequence, tips, masked_positions)
            log_probs[forward_pass.places] = (
                forward_pass.log_chances() + forward_pass.log_lifts()
            )
            # Free the buffers so the next pass can reuse memory that is still in the CPU cache.
            del forward_pass
        word_log_probs = log_probs[positions] + local_model.log_shares[slots]
        doc_log_probs = np.bincount(doc_indices, word_log_probs, len(texts))
        oov_indices = np.flatnonzero(slots >= len(local_model.hashes))
        oov_hashes = build_list_array(
            doc_indices[oov_indices], hashes[oov_indices], len(texts)
        )
        return {"n_words": counts, "base": doc_log_probs, "unlisted": oov_hashes}

    join_key = temp_column_name()
    result_column = temp_column_name()
    keyed_df = docs.withColumn(join_key, F.unhex(F.sha2(text_or_empty(), 256)))
    schema = "n_words bigint, base double, unlisted array<bigint>"
    scores = from_slices(
        lambda: partial(score_batch, MaskedLanguageModel(**model_bc.value)),
        schema,
        text_or_empty(),
    )
    base_scores_df = with_struct_fields(keyed_df.select(join_key, "text"), scores).drop(
        "text"
    )
    scored_df = _with_log_counts(base_scores_df, model.unlisted, join_key)
    log_likelihood = F.col("base") + F.col("log_counts")
    perplexity = F.exp(F.try_divide(-log_likelihood, "n_words"))
    result_struct = F.struct(
        "n_words",
        log_likelihood.alias("log_likelihood"),
        perplexity.alias("perplexity"),
    )
    joined_df = keyed_df.join(
        scored_df.select(join_key, result_struct.alias(result_column)), join_key, "left"
    )
    return with_struct_fields(joined_df, F.col(result_column)).drop(
        join_key, result_column
    )


def _with_log_counts(texts: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Deduplicate by `key` and add `log_counts`, the sum of the `unlisted` words' log counts.

    The word arrays dominate row size, so they are dropped before deduplication to shuffle them
    only once.
    """
    indexed_df = materialize(
        texts.withColumn("number", F.monotonically_increasing_id())
    )
    oov_df = indexed_df.select("number", F.explode("unlisted").alias("word"))
    # Skip words with a count of 1, since log(1) is 0.
    oov_counts_df = oov_df.join(counts.filter(F.col("uses") > 1).hint("merge"), "word")
    log_counts_df = oov_counts_df.groupBy("number").agg(
        F.sum(F.log("uses")).alias("log_counts")
    )
    deduplicated_df = indexed_df.drop("unlisted").dropDuplicates([key])
    return deduplicated_df.join(log_counts_df, "number", "left").fillna(
        {"log_counts": 0}
    )
