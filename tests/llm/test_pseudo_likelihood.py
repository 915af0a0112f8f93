"""Test the window network's numerics and the trained model's scores on held-out texts."""

import tracemalloc
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from marketlens.llm import pseudo_likelihood, queries
from marketlens.llm.batches import map_slices
from marketlens.llm.pseudo_likelihood import fit_masked_model, with_pseudo_likelihood
from marketlens.llm.window_network import (
    LAYER_OFFSETS,
    EDGE,
    FANOUT,
    N_LEAVES,
    ForwardPass,
    unpack_layers,
)
from marketlens.llm.word_trees import (
    CACHED_VECTORS,
    EMBEDDING_SIZE,
    Adagrad,
    SoftmaxTrees,
    WordPass,
)
from marketlens.llm.words import split_words
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.stages import stages_run

PARAMETERS = np.random.default_rng(0).normal(0, 0.3, LAYER_OFFSETS[-1])


def generate_word_pairs(rng, n_pairs):
    """Generate synthetic text in which `leftN` is always followed by `rightN`."""
    return " ".join(f"left{n} right{n}" for n in rng.choices(range(20), k=n_pairs))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    return fit_masked_model(
        documents(spark, [generate_word_pairs(rng, 300) for _ in range(700)])
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    sequence = rng.integers(N_LEAVES, size=300)
    positions = np.arange(2, 298)
    gradient = ForwardPass(PARAMETERS, sequence, positions).gradient()
    for start, end in zip(LAYER_OFFSETS, LAYER_OFFSETS[1:]):
        delta = np.zeros(len(PARAMETERS))
        delta[start:end] = 1e-7 * rng.normal(size=end - start)
        logp_minus, logp_plus = (
            ForwardPass(PARAMETERS + d, sequence, positions).log_chances()
            for d in (-delta, delta)
        )
        assert (logp_minus - logp_plus).sum() / 2 == pytest.approx(
            gradient @ delta, rel=1e-4
        )


def test_probabilities_sum_to_one_for_fixed_context():
    windows = np.tile([5, 900, 0, 17, EDGE], (N_LEAVES, 1))
    windows[:, 2] = np.arange(N_LEAVES)
    forward_pass = ForwardPass(
        PARAMETERS, windows.ravel(), np.arange(2, windows.size, 5)
    )
    assert np.exp(forward_pass.log_chances()).sum() == pytest.approx(1)


def test_predictions_use_bidirectional_context(spark, model):
    rng = Random(1)
    fluent = generate_word_pairs(rng, 200)
    shuffled = " ".join(rng.sample(fluent.split(), 400))
    scored_df = with_pseudo_likelihood(
        documents(spark, [fluent, shuffled, generate_text(rng, 400)]), model
    )
    fluent, shuffled, out_of_domain = (
        value for _, value in to_sorted_rows(scored_df, "doc_id", "perplexity")
    )
    # With one-sided context, every other word is unpredictable, so perplexity is at least sqrt(20).
    assert fluent < 2 and 20 < shuffled < out_of_domain


def test_context_distinguishes_words_in_same_leaf(spark):
    rng = Random(0)

    def sample_words(language):
        """Sample words uniformly from one of two synthetic 2,000-word vocabularies."""
        return [f"{language}{n}" for n in rng.choices(range(2_000), k=200)]

    large_model = fit_masked_model(
        documents(spark, [" ".join(sample_words(name)) for name in "ab" * 2_500])
    )
    words = [f"{language}{n}" for language in "ab" for n in range(2_000)]
    leaf_by_word = dict(
        zip(words, large_model.leaves[large_model.slots(split_words(pa.array(words)))])
    )
    b_word_by_leaf = {leaf_by_word[word]: word for word in words[2_000:]}
    a_words = [word for word in words[:2_000] if leaf_by_word[word] in b_word_by_leaf]
    fluent = [rng.sample(a_words, 5) for _ in range(200)]
    swapped = [
        [*text[:2], b_word_by_leaf[leaf_by_word[text[2]]], *text[3:]] for text in fluent
    ]
    scored_df = with_pseudo_likelihood(
        documents(spark, list(map(" ".join, fluent + swapped))), large_model
    )
    scores = np.array(to_sorted_rows(scored_df, "doc_id", "log_likelihood"))[:, 1]
    assert np.mean(scores[:200] > scores[200:] + 1) >= 0.95


def test_tree_probabilities_sum_to_one_and_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    leaves = np.append(np.arange(N_LEAVES), rng.integers(900, N_LEAVES, size=2_000))
    counts = rng.integers(1, 50, size=len(leaves))
    trees = SoftmaxTrees(leaves, counts)
    within_leaf_probs = counts / np.bincount(leaves, counts)[leaves]
    vectors = rng.normal(0, 0.3, (trees.n_nodes, EMBEDDING_SIZE))
    windows = np.tile([1_500, 2_900, 0, 1_700, 2_000], (len(leaves), 1))
    windows[:, 2] = np.arange(len(leaves))
    slots = windows.ravel()
    positions = np.arange(2, windows.size, 5)

    def run_forward_pass(parameters, vectors):
        forward_pass = WordPass(
            parameters, vectors, trees, leaves[slots], trees.tips[slots], positions
        )
        return forward_pass, forward_pass.log_chances() + forward_pass.log_lifts()

    forward_pass, log_scores = run_forward_pass(PARAMETERS, vectors)
    assert np.exp(log_scores) @ within_leaf_probs[
        slots[forward_pass.places]
    ] == pytest.approx(1, rel=1e-5)
    gradient, nodes, node_gradients = forward_pass.gradients()
    for param_std, vector_std in ((1e-7, 0), (0, 1e-7)):
        param_delta, vector_delta = rng.normal(
            0, param_std, LAYER_OFFSETS[-1]
        ), rng.normal(0, vector_std, vectors.shape)
        scores_minus, scores_plus = (
            run_forward_pass(
                PARAMETERS + sign * param_delta, vectors + sign * vector_delta
            )[1]
            for sign in (-1, 1)
        )
        expected = gradient @ param_delta + (node_gradients * vector_delta[nodes]).sum()
        assert (scores_minus - scores_plus).sum() / 2 == pytest.approx(
            expected, rel=1e-4
        )


def test_score_is_sum_of_masked_word_log_probabilities(spark, model):
    text = "left1 right1 Left2 stranger right2"
    weights = unpack_layers(model.parameters.astype(float))
    slots = model.slots(split_words(pa.array([text]), lower=True))
    padded = [EDGE, EDGE, *model.leaves[slots], EDGE, EDGE]
    expected = model.log_shares[slots].sum()
    for start in range(len(slots)):
        window = padded[start : start + 5]
        branch, leaf_offset = divmod(window.pop(2), FANOUT)
        inputs = weights["embeddings"][window].reshape(-1, 1)
        hidden = np.maximum(weights["hidden"] @ inputs + weights["hidden_bias"], 0)
        branch_logits = weights["branch"] @ hidden + weights["branch_bias"]
        leaf_logits = weights["leaf"][branch] @ hidden + weights["leaf_bias"][branch]
        expected += (
            branch_logits[branch, 0]
            + leaf_logits[leaf_offset, 0]
            - np.log(np.exp(branch_logits + leaf_logits.T).sum())
        )
    scored_df = with_pseudo_likelihood(
        documents(spark, ["before", text, "after"]).coalesce(1), model
    )
    assert to_sorted_rows(scored_df, "doc_id", "log_likelihood")[1][1] == pytest.approx(
        expected, rel=1e-4
    )


def test_leaf_probability_mass_includes_out_of_vocabulary_words(spark):
    texts = [generate_text(Random(0), 3_000), *EDGE_CASE_TEXTS]
    small_model = fit_masked_model(
        documents(spark, texts), n_listed_words=50, n_shared_slots=2_000
    )
    vocabulary = split_words(
        pa.array([text or "" for text in texts]), lower=True
    ).vocabulary
    words = split_words(vocabulary)
    oov_counts = dict(to_sorted_rows(small_model.unlisted, "word", "uses"))
    slots = np.append(small_model.slots(words), np.arange(50, 2_050))
    counts = [
        oov_counts.get(word_hash, 1) for word_hash in words.hashes().view(np.int64)
    ] + [1] * 2_000
    mass = np.bincount(
        small_model.leaves[slots], np.exp(small_model.log_shares[slots]) * counts
    )
    assert np.allclose(mass[mass > 0], 1)


def test_words_that_share_a_slot_are_scored_by_their_own_counts(spark):
    corpus = documents(spark, ["the " * 50 + "often " * 9 + "twice " * 2 + "once"])
    small_model = fit_masked_model(corpus, n_listed_words=1, n_shared_slots=1)
    words = ["the", "often", "twice", "once", "never"]
    texts = [
        *words,
        "often the twice often",
        "once the once once",
        (1, "twice"),
        (None, "often"),
    ]
    rows = to_sorted_rows(
        with_pseudo_likelihood(documents(spark, texts), small_model),
        "text",
        "log_likelihood",
    )
    assert len(rows) == 9 and len(set(rows)) == 7
    probs = {text: np.exp(value) for text, value in rows}
    assert [probs[word] / probs["once"] for word in words[1:]] == pytest.approx(
        [9, 2, 1, 1]
    )
    assert probs[texts[5]] / probs[texts[6]] == pytest.approx(9 * 2 * 9)
    assert sum(probs[word] for word in words) == pytest.approx(1, rel=1e-4)


@pytest.mark.parametrize(
    ("n_words", "n_listed"), [(900, 100), (900, 108), (9, 0), (9, 20), (0, 5)]
)
def test_only_vocabulary_candidates_are_ranked(spark, n_words, n_listed):
    counts_df = spark.range(n_words, numPartitions=9).selectExpr(
        "-id AS word", "id % 50 + 1 AS uses"
    )
    expected = sorted(
        sorted(to_sorted_rows(counts_df), key=lambda row: (-row[1], row[0]))[:n_listed]
    )
    with stages_run(spark) as stages:
        hashes, counts, n_distinct = pseudo_likelihood._count_slots(
            counts_df, n_listed, 2
        )
    assert list(zip(hashes, counts)) == expected and n_distinct.sum() == n_words
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 900


def test_scoring_shuffles_rare_words_once(spark):
    corpus = documents(
        spark, [" ".join(f"w{n}.{k}" for k in range(500)) for n in [0, *range(40)]]
    )
    small_model = fit_masked_model(
        corpus, n_listed_words=1, n_shared_slots=1, n_rounds=1
    )
    with stages_run(spark) as stages:
        assert (
            len(with_pseudo_likelihood(corpus, small_model).drop("text").collect())
            == 41
        )
    hash_bytes = 8 * 500 * 40
    assert sum(stage.shuffleWriteBytes() > hash_bytes / 2 for stage in stages) == 1


def test_duplicates_and_null_ids_do_not_affect_scores(spark):
    corpus = documents(spark, ["the " * 50 + "often " * 9 + "twice " * 2 + "once"])
    small_model = fit_masked_model(
        corpus, n_listed_words=1, n_shared_slots=1, n_rounds=1
    )
    texts = ["often twice often", "once never", "the", "", None]
    columns = ("text", "perplexity")
    baseline = dict(
        to_sorted_rows(
            with_pseudo_likelihood(documents(spark, texts), small_model), *columns
        )
    )
    rows = [(doc_id, text) for doc_id in (1, 1, 2, None) for text in texts]
    scored_df = with_pseudo_likelihood(
        documents(spark, rows).repartition(3), small_model
    )
    expected = [(doc_id, text, baseline[text]) for doc_id, text in rows]
    assert_same_rows(scored_df.select("doc_id", *columns), expected, tolerance=1e-6)


def test_training_shuffles_far_fewer_records_than_updated_vectors(spark, monkeypatch):
    outputs = []

    def spy_map_slices(*args):
        outputs.append(map_slices(*args))
        return outputs[-1]

    monkeypatch.setattr(pseudo_likelihood, "map_slices", spy_map_slices)
    corpus = documents(spark, [" ".join(f"word{n % 5_000}" for n in range(20_000))])
    n_updated = fit_masked_model(corpus, n_rounds=1).vectors.any(axis=1).sum()
    assert n_updated > 5_000 and 0 < outputs[-1].count() < n_updated / 50


@pytest.fixture
def task_functions(monkeypatch):
    """Capture the task functions passed to `map_slices` during fitting."""
    functions = []

    def spy_map_slices(df, function, *args):
        functions.append(function)
        return map_slices(df, function, *args)

    monkeypatch.setattr(pseudo_likelihood, "map_slices", spy_map_slices)
    return functions


def test_training_task_copies_vectors_only_once(spark, task_functions):
    texts = [" ".join(f"word{n}" for n in range(1_000))]
    large_model = fit_masked_model(
        documents(spark, texts), n_shared_slots=1 << 18, n_rounds=1
    )
    train = task_functions[-1]
    batches = [pa.record_batch({"text": texts})]
    n_records = sum(map(len, train(batches)))
    tracemalloc.start()
    try:
        assert sum(map(len, train(batches))) == n_records > 0
        assert tracemalloc.get_traced_memory()[1] < 2 * large_model.vectors.nbytes
    finally:
        tracemalloc.stop()


def test_fitting_falls_back_to_scalar_hashing_only_for_long_words(
    spark, task_functions, monkeypatch
):
    texts = [" ".join("w" * size for size in range(1, 18))]
    fit_masked_model(documents(spark, texts), n_rounds=1)
    hashed_words = []
    original_digest = xxhash.xxh3_64_intdigest
    monkeypatch.setattr(
        xxhash,
        "xxh3_64_intdigest",
        lambda word: hashed_words.append(word) or original_digest(word),
    )
    for function in task_functions:
        assert list(function([pa.record_batch({"text": texts})]))
    assert hashed_words == [b"w" * 17] * 2


@pytest.mark.parametrize(
    "listed", [[], [0], [-(2**63), 2**63 - 1], list(range(-90, 90, 3))]
)
def test_slot_lookup_handles_any_hash_distribution(model, listed):
    small_model = replace(
        model, hashes=np.array(listed, np.int64), leaves=np.zeros(len(listed) + 7)
    )
    hashes = [-(2**63), 2**62, 2**63 - 2, 2**63 - 1, *range(-100, 100)]
    expected = [listed.index(n) if n in listed else len(listed) + n % 7 for n in hashes]
    assert small_model.slots_of_hashes(np.array(hashes)).tolist() == expected


def test_full_batch_matches_sum_of_strided_batches():
    rng = np.random.default_rng(5)
    leaves = np.append(np.arange(N_LEAVES), rng.integers(900, N_LEAVES, size=2_000))
    trees = SoftmaxTrees(leaves, rng.integers(1, 50, size=len(leaves)))
    vectors = rng.normal(0, 0.3, (trees.n_nodes, EMBEDDING_SIZE))
    slots = rng.integers(len(leaves), size=1_024)
    positions = np.arange(2, 1_026)
    padded_inputs = np.pad(leaves[slots], 2, constant_values=EDGE), np.pad(
        trees.tips[slots], 2
    )

    def run_forward_backward(masked_positions):
        forward_pass = WordPass(
            PARAMETERS, vectors, trees, *padded_inputs, masked_positions
        )
        log_scores = np.zeros(1_028)
        vector_gradients = np.zeros_like(vectors)
        gradient, nodes, node_gradients = forward_pass.gradients()
        log_scores[forward_pass.places] = (
            forward_pass.log_chances() + forward_pass.log_lifts()
        )
        vector_gradients[nodes] = node_gradients
        return np.concatenate([log_scores, gradient, vector_gradients.ravel()])

    assert np.allclose(
        run_forward_backward(positions),
        sum(run_forward_backward(positions[offset::7]) for offset in range(7)),
    )


def test_row_deltas_are_weighted_by_word_counts_of_contributing_replicas(
    spark, set_conf
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    rng = np.random.default_rng(3)
    n_words = np.array([30_000, 500, 70_000, 1_000, 9_000])
    is_updated = rng.random((len(n_words), 2 * pseudo_likelihood.BLOCK_ROWS + 7)) < 0.4
    is_updated[-1] = False
    deltas = (
        rng.normal(size=(*is_updated.shape, EMBEDDING_SIZE)).astype(np.float32)
        * is_updated[..., None]
    )
    replica_batches = list(map(pseudo_likelihood._pack_delta_blocks, deltas, n_words))

    def average_deltas(batches):
        blocks_df = spark.createDataFrame(pa.Table.from_batches(batches))
        return np.array(
            sorted(pseudo_likelihood._average_replica_deltas(blocks_df).collect())
        )

    means = average_deltas(replica_batches)
    updated_rows = np.flatnonzero(is_updated.any(axis=0))
    expected = (
        np.tensordot(n_words, deltas, 1)[updated_rows]
        / (n_words @ is_updated)[updated_rows, None]
    )
    assert np.array_equal(means[:, 0], updated_rows) and np.allclose(
        means[:, 1:], expected, atol=2e-5
    )
    assert np.array_equal(means, average_deltas(replica_batches[::-1]))


def test_adagrad_updates_only_selected_vectors_with_per_vector_learning_rates():
    rng = np.random.default_rng(4)
    expected = rng.normal(size=(4 * CACHED_VECTORS, EMBEDDING_SIZE)).astype(np.float32)
    optimizer = Adagrad(expected, 0.2)
    squared_grad_sums = np.ones(len(expected))
    for n_nodes in (2 * CACHED_VECTORS + 1, 0, CACHED_VECTORS):
        nodes = rng.permutation(len(expected))[:n_nodes]
        gradients = rng.normal(size=(EMBEDDING_SIZE, n_nodes)).astype(np.float32).T
        optimizer.step(nodes, gradients)
        squared_grad_sums[nodes] += (gradients**2).sum(axis=1)
        expected[nodes] -= 0.2 * gradients / np.sqrt(squared_grad_sums[nodes, None])
    assert np.allclose(optimizer.vectors, expected, atol=1e-6)


def test_handles_edge_case_rows_and_empty_corpus(spark):
    untrained_model = fit_masked_model(documents(spark, []))
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, generate_text(Random(0), 400_000), (3, "one")]
    )
    scored_df = with_pseudo_likelihood(
        with_conflicting_columns(docs, "perplexity"), untrained_model
    )
    rows = to_sorted_rows(scored_df, "n_words", "log_likelihood", "perplexity")
    assert (
        rows[:3] == [(0, 0.0, None)] * 3
        and rows[3] == rows[4]
        and rows[-1][0] == 400_000
    )
    assert all(row[2] == pytest.approx(1 << 14, rel=1e-3) for row in rows[3:])
    assert with_pseudo_likelihood(docs.limit(0), untrained_model).collect() == []


def test_query_scores_every_document(spark, tiny_data):
    rows = to_sorted_rows(
        queries.pseudo_likelihood(spark, tiny_data), "doc_id", "perplexity"
    )
    assert [doc_id for doc_id, _ in rows] == list(range(200))
    assert all(1 < perplexity < 1e6 for _, perplexity in rows)
