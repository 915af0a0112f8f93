"""Test that trained models beat their baselines on holdout data and recover synthetic patterns."""

import json
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.jobs import training
from marketlens.models import classifiers, peer_groups, sentiment, topics
from marketlens.operators.filings import current_filings
from marketlens.plans import inputs
from marketlens.plans.filings import queries as filing_queries
from marketlens.plans.forecasts.queries import direction_classifier
from marketlens.plans.posts import queries as post_queries
from marketlens.session import materialize_with_metric
from marketlens.sources.post_archive import with_post_times
from tests.comparing import read_part_file_lines, records, to_sorted_rows
from tests.samples import entry, table


def auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum() - n_positive * (n_positive + 1) / 2
    return rank_sum / (n_positive * (len(labels) - n_positive))


def test_direction_classifier_auc_is_comparable_to_vote_baseline(spark, large_data):
    scored_df = direction_classifier(spark, large_data)
    votes_df = inputs.signals(spark, large_data).select("symbol", "trade_date", "votes")
    daily_pdf = scored_df.join(votes_df, ["symbol", "trade_date"]).toArrow().to_pandas()
    assert len(daily_pdf) > 10_000 and daily_pdf.p_rise.between(0, 1).all()
    assert (daily_pdf.predicted == (daily_pdf.p_rise > 0.5)).all()
    assert (
        auc(daily_pdf.p_rise, daily_pdf.rose)
        >= auc(daily_pdf.votes, daily_pdf.rose) - 0.01
    )


def test_distress_classifier_beats_persistence_baseline(spark, large_data):
    scored_df = filing_queries.distress_classifier(spark, large_data)
    current_df = current_filings(inputs.ratios(spark, large_data))
    yearly_pdf = (
        scored_df.join(current_df, ["ticker", "fiscal_year"]).toArrow().to_pandas()
    )
    assert yearly_pdf.fiscal_year.min() == 2015
    baseline_auc = auc(yearly_pdf.screen == "distressed", yearly_pdf.distressed_next)
    assert auc(yearly_pdf.risk, yearly_pdf.distressed_next) > baseline_auc


def test_holdout_labels_affect_metrics_but_not_model(spark, tmp_path):
    def train(name, holdout_label_fn):
        rows = [(n, [n % 2], n % 2, False) for n in range(20)]
        rows += [(20 + n, [n], holdout_label_fn(n), True) for n in (0, 1)]
        examples_df = table(
            spark, "id int, features array<double>, label int, held_out boolean", rows
        )
        scored_df = training.train_logistic_model(examples_df, f"{tmp_path}/{name}")
        (metrics,) = map(json.loads, read_part_file_lines(f"{tmp_path}/{name}/metrics"))
        return to_sorted_rows(scored_df, "id", "chance"), (
            metrics["auc"],
            metrics["accuracy"],
        )

    probabilities, metrics = train("agreeing", lambda n: n)
    assert metrics == (1, 1)
    assert train("contrary", lambda n: 1 - n) == (probabilities, (0, 0))


def test_logistic_model_learns_small_scale_feature_and_scores_holdout(spark):
    rows = [(n, [0.1 if n % 2 else -0.1], n % 2, n >= 40) for n in range(50)]
    input_df = table(
        spark, "id int, features array<double>, label int, held_out boolean", rows
    )
    examples_df, _ = materialize_with_metric(input_df, F.count("*"))
    scored_df = classifiers.score_holdout(
        examples_df, classifiers.fit_logistic(examples_df)
    )
    assert all(
        abs(prob - label) < 0.1
        for label, prob in to_sorted_rows(scored_df, "label", "chance")
    )


def test_sentiment_classifier_beats_majority_class_baseline(spark, small_data, output):
    examples_df = sentiment.build_sentiment_examples(inputs.posts(spark, small_data))
    predictions_df = training.train_sentiment_classifier(examples_df, output)
    labels = to_sorted_rows(predictions_df, "sentiment", "predicted")
    accuracy = np.mean([actual == predicted for actual, predicted in labels])
    assert (
        accuracy
        > max(Counter(actual for actual, _ in labels).values()) / len(labels) + 0.15
    )
    (metrics,) = map(json.loads, read_part_file_lines(f"{output}/metrics"))
    assert metrics["accuracy"] == pytest.approx(accuracy)
    confusion_matrix = {
        (cell["sentiment"], cell["predicted"]): cell["count"]
        for cell in metrics["confusion"]
    }
    assert confusion_matrix == Counter(labels)


def test_saved_model_labels_posts_from_sentence_predictions(spark, output):
    # The posts and their labels are synthetic test data.
    word_labels = {"sunny": "positive", "stormy": "negative", "cloudy": "neutral"}
    train_posts = [
        entry(n, word, sentiment=word_labels[word])
        for n, word in enumerate([*word_labels] * 5)
    ]
    examples_df = sentiment.build_sentiment_examples(
        with_post_times(table(spark, "post_archive", train_posts))
    )
    sentiment.fit_sentiment_classifier(examples_df).save(output)

    titles = ["Sunny! Stormy, stormy.\nSUNNY", "cloudy. stormy", "123", None]
    posts_df = table(
        spark, "post_archive", [entry(*post) for post in enumerate(titles)]
    )
    assert to_sorted_rows(training.label_with_saved_model(posts_df, output)) == [
        (0, 3, 2, 1, "positive"),
        (1, 2, 0, 1, "negative"),
        (2, 0, 0, 0, "neutral"),
        (3, 0, 0, 0, "neutral"),
    ]


def test_cross_fitted_labels_cover_all_entries_and_beat_majority_class(
    spark, small_data
):
    labelled_df = post_queries.cross_fitted_sentiment(spark, small_data)
    predictions = dict(to_sorted_rows(labelled_df, "entry_id", "sentiment"))
    true_labels = dict(
        to_sorted_rows(inputs.posts(spark, small_data), "entry_id", "sentiment")
    )
    assert predictions.keys() == true_labels.keys()
    accuracy = np.mean(
        [predictions[entry_id] == label for entry_id, label in true_labels.items()]
    )
    assert (
        accuracy > max(Counter(true_labels.values()).values()) / len(true_labels) + 0.1
    )


def test_cross_fitting_does_not_leak_labels(spark):
    # Each synthetic post has a unique word, so only label leakage could recover its label.
    labels = random.Random(0).choices(["positive", "negative"], k=100)
    posts = [entry(n, "x" * (n + 1), sentiment=label) for n, label in enumerate(labels)]
    labelled_df = sentiment.label_cross_fitted(
        with_post_times(table(spark, "post_archive", posts))
    )
    predictions = to_sorted_rows(labelled_df, "entry_id", "sentiment")
    assert sum(label == labels[n] for n, label in predictions) < 70


def test_topic_model_finds_rare_word_topics_per_language(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 30)
    # Synthetic posts are generated from these words.
    topic_words = {
        ("en", "positive"): "launch phone orders design".split(),
        ("en", "negative"): "court fines probe trial".split(),
        ("de", "positive"): "umsatz rekord gewinn auftrag".split(),
        ("de", "negative"): "klage strafe prozess urteil".split(),
    }
    profiles = {"en": ["about"], "de": ["und"]}
    rng = random.Random(0)
    posts = [
        entry(
            n,
            " ".join(profiles[lang] + rng.choices(topic_words[lang, label], k=5)),
            sentiment=label,
        )
        for n, (lang, label) in enumerate([*topic_words] * 25)
    ]
    frequent_words = [
        "".join(rng.choices("bcdfghjklm", k=8)) for _ in range(5_000)
    ] * 50
    posts += [
        entry(-1, None),
        entry(-2, "about it"),
        entry(-3, " ".join(frequent_words)),
    ]

    topics_df = topics.post_topics(
        table(spark, "post_archive", posts),
        table(spark, "word string", [("about",)]),
        table(spark, "language_profiles", profiles.items()),
        n_topics=2,
        n_top_words=4,
    )

    rows = {
        (row["lang"], *sorted((row["top_words"] or "").split())): row
        for row in records(topics_df)
    }
    assert rows[("en",)]["n_posts"] == rows[("unknown",)]["n_posts"] == 1
    for (lang, label), words in topic_words.items():
        topic = rows[lang, *sorted(words)]
        assert (topic["n_posts"], topic[f"{label}_share"]) == (25, 0.5)


def test_topic_query_counts_every_tagged_post(spark, odd_data):
    actual_df = (
        post_queries.post_topics(spark, odd_data).groupBy("cashtag").sum("n_posts")
    )
    tagged_df = (
        inputs.posts(spark, odd_data).select("cashtag", "post_id").dropna().distinct()
    )
    assert to_sorted_rows(actual_df) == to_sorted_rows(
        tagged_df.groupBy("cashtag").count()
    )


def test_peer_groups_recover_synthetic_clusters_despite_outliers_and_nulls(spark):
    noise = np.random.default_rng(0).normal(
        0, 0.05, (90, len(peer_groups.PROFILE_FEATURES))
    )
    rows = [[f"{n % 3} {n}", *(n % 3 + noise[n]).tolist()] for n in range(90)]
    rows[2][1], rows[3][5] = 1e12, None
    schema = ", ".join(
        [
            "ticker string",
            *(f"{feature} double" for feature in peer_groups.PROFILE_FEATURES),
        ]
    )
    labels_by_group = defaultdict(set)
    for row in records(
        peer_groups.cluster_companies(table(spark, schema, rows), n_groups=3)
    ):
        labels_by_group[row["peer_group"]].add(row["ticker"][0])
    assert sorted(map(sorted, labels_by_group.values())) == [["0"], ["1"], ["2"]]


def test_every_company_gets_one_peer_group(spark, odd_data):
    companies_df = filing_queries.cluster_companies(spark, odd_data)
    clustered_df = companies_df.dropna(subset=["peer_group", "distance"])
    tickers_df = (
        current_filings(inputs.ratios(spark, odd_data)).select("ticker").distinct()
    )
    assert to_sorted_rows(clustered_df, "ticker") == to_sorted_rows(tickers_df)
