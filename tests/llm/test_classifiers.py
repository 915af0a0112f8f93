"""Tests for the rule ensemble and toxicity model: training, held-out accuracy and edge cases."""

import math
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlens.llm import queries, toxicity
from marketlens.llm.rule_ensemble import (
    drop_low_quality,
    matches_rule,
    fit_quality_rules,
    fit_rules,
    fit_lasso_logistic,
    with_quality_score,
)
from marketlens.llm.tables import sample_labelled_texts, read_corpus_table
from marketlens.llm.toxicity import (
    FtrlConfig,
    drop_toxic,
    fit_toxicity_model,
    with_toxicity_score,
)
from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

CLASSIFIERS = {
    "quality": (fit_quality_rules, with_quality_score, drop_low_quality),
    "toxic": (fit_toxicity_model, with_toxicity_score, drop_toxic),
}


def create_labels_df(spark, label_col, rows):
    return spark.createDataFrame(list(rows), f"doc_id long, {label_col} int").coalesce(
        1
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((500, 12)) < 0.4
    labels = (rng.random(500) < np.where(features[:, 0], 0.9, 0.2)).astype(float)
    intercept, weights = fit_lasso_logistic(features, labels, penalty=10.0)
    gradient = (labels - 1 / (1 + np.exp(-intercept - features @ weights))) @ features
    assert weights[0] > 1 and np.count_nonzero(weights) <= 3
    assert np.allclose(
        gradient[weights != 0], 10 * np.sign(weights[weights != 0]), atol=0.3
    )
    assert np.abs(gradient).max() <= 10.3


def test_learns_conjunction_with_few_rules_and_spark_matches_numpy(spark):
    features = dict(zip("abcd", np.random.default_rng(0).random((4, 2_000))))
    is_good = ~((features["a"] > 0.5) & (features["b"] <= 0.3))
    model = fit_rules(features, is_good.astype(float))
    log_odds = model.intercept + sum(
        w * matches_rule(r, features) for r, w in model.weights.items()
    )
    df = spark.createDataFrame(pa.table(features))
    spark_scores = (
        df.select(model.probability(F.struct(*"abcd"))).toArrow().column(0).to_numpy()
    )
    assert np.allclose(spark_scores, 1 / (1 + np.exp(-log_odds)))
    assert np.mean((spark_scores >= 0.7) == is_good) > 0.995
    assert len(model.weights) <= 10
    assert "a > 0.5" in str(model) or "a > 0.49" in str(model)


def test_ftrl_matches_published_update_rule():
    learner = FtrlConfig(alpha=0.5, beta=1.0, l1=0.2, l2=0.1)
    rng = Random(0)
    state = np.zeros((2, 4))
    z = [0.0] * 4
    n = [0.0] * 4

    def compute_weight(i):
        shrunk_z = z[i] - math.copysign(0.2, z[i])
        return (
            0.0 if abs(z[i]) <= 0.2 else -shrunk_z / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
        )

    for _ in range(50):
        active, label = rng.sample(range(4), 2), rng.randrange(2)
        weights = {i: compute_weight(i) for i in active}
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - label
        for i in active:
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * weights[i]
            )
            n[i] += gradient**2
        learner.learn(state, np.array(active), np.ones(2), label)
    assert np.allclose(state, [z, n])


def test_sharded_training_learns_unigram_bigram_and_skip_gram(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "EXAMPLES_PER_SHARD", 300)
    rng = Random(0)
    # Synthetic insults. The same words are non-toxic in a different order.
    toxic_phrases = ["Blarg!", "go yonder", "you {} dunce"]
    benign_phrases = ["yonder go", "dunce {} you", ""]
    toxic_flags = [rng.random() < 0.3 for _ in range(1_100)]
    phrases = [
        rng.choice(toxic_phrases if is_toxic else benign_phrases)
        for is_toxic in toxic_flags
    ]
    texts = [
        f"{generate_text(rng, 30)} {phrase.format(generate_text(rng, 1))} {generate_text(rng, 9)}"
        for phrase in phrases
    ]
    long_text = generate_text(rng, 100_000)
    docs = documents(spark, [*texts, long_text, f"{long_text} blarg, you big dunce"])
    labels = create_labels_df(spark, "toxic", enumerate(map(int, toxic_flags[:900])))
    model = fit_toxicity_model(docs, labels)
    actual = to_sorted_rows(with_toxicity_score(docs, model), "doc_id", "predicted")
    assert [predicted for _, predicted in actual[900:]] == [
        *toxic_flags[900:],
        False,
        True,
    ]
    assert len(model.weights) < 100
    refitted = fit_toxicity_model(docs.repartition(5), labels)
    assert np.array_equal(refitted.weights, model.weights)


def test_detects_unseen_inflection_by_stem(spark):
    rng = Random(0)
    # A synthetic insult with a different suffix in every text.
    toxic_flags = [index % 4 == 0 for index in range(400)]
    texts = [
        f"{generate_text(rng, 40)} {f'blarg{n}' * is_toxic}"
        for n, is_toxic in enumerate(toxic_flags)
    ]
    docs = documents(spark, texts)
    model = fit_toxicity_model(
        docs, create_labels_df(spark, "toxic", enumerate(map(int, toxic_flags[:300])))
    )
    actual = to_sorted_rows(with_toxicity_score(docs, model), "doc_id", "predicted")
    assert [predicted for _, predicted in actual[300:]] == toxic_flags[300:]


def test_learns_rare_toxic_feature_despite_frequent_benign_features(spark):
    rng = Random(0)
    # Both classes share about 300,000 bigrams and skip-grams more frequent than the synthetic insult.
    passage = generate_text(rng, 120_000)
    texts = [f"{passage} {n}" for n in range(14)]
    texts += [f"{generate_text(rng, 10)} {'blarg' * (n % 2)}" for n in range(16)]
    docs = documents(spark, texts)
    model = fit_toxicity_model(
        docs, create_labels_df(spark, "toxic", [(n, n % 2) for n in range(26)])
    )
    actual = to_sorted_rows(
        with_toxicity_score(docs.filter("doc_id >= 26"), model), "doc_id", "predicted"
    )
    assert [predicted for _, predicted in actual] == [0, 1, 0, 1]


def test_sample_labelled_texts_respects_limit_and_handles_nulls_and_duplicates(spark):
    docs = documents(spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d")])
    labels = create_labels_df(
        spark, "toxic", [(1, 0), (1, 1), (2, 1), (3, None), (None, 1), (9, 1)]
    )
    actual = to_sorted_rows(
        sample_labelled_texts(docs, labels, "toxic", 10), "doc_id", "text", "label"
    )
    assert actual == [(1, "a", 0.5), (2, "", 1.0)]
    assert sample_labelled_texts(docs, labels, "toxic", 1).count() == 1


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_handles_edge_case_rows_single_class_and_no_labels(spark, name):
    fit, score, drop = CLASSIFIERS[name]
    docs = documents(spark, [*EDGE_CASE_TEXTS, (3, "one"), (None, "no id")])
    docs = with_conflicting_columns(docs, "score", "predicted", "label", name)
    model = fit(
        docs, create_labels_df(spark, name, [(doc_id, 1) for doc_id in range(9)])
    )
    scored = to_sorted_rows(score(docs, model), "text", "score", "my.notes")
    assert len(scored) == 11 and all(0 <= value <= 1 for _, value, _ in scored)
    assert scored[0][1] == scored[1][1]
    assert drop(docs, model).schema == docs.schema

    untrained = fit(documents(spark, []), create_labels_df(spark, name, []))
    assert set(to_sorted_rows(score(docs, untrained), "score")) == {(0.5,)}
    assert drop(documents(spark, []), untrained).collect() == []


# About 6% of the toxic sample texts contain no term that can be learned from the other toxic texts,
# so 95% recall is not achievable for that class.
@pytest.mark.parametrize(
    "query, name, fold, n_folds, least_recalls",
    [
        (queries.quality_scores, "quality", 2, 4, (0.95, 0.95)),
        (queries.toxicity_scores, "toxic", 0, 5, (0.99, 0.9)),
    ],
)
def test_held_out_accuracy(
    spark, large_data, query, name, fold, n_folds, least_recalls
):
    scored = query(spark, large_data).join(
        read_corpus_table(spark, large_data, "labels"), "doc_id"
    )
    rows = to_sorted_rows(scored, "doc_id", "held_out", name, "predicted")
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % n_folds == fold)
        for doc_id, held_out, *_ in rows
    )
    for expected, min_recall in enumerate(least_recalls):
        hits = [
            predicted == expected
            for _, held_out, label, predicted in rows
            if held_out and label == expected
        ]
        assert np.mean(hits) >= min_recall
