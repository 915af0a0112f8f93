"""Supervised training jobs.

Each classifier job saves its `model`, reloads it to score the holdout set and writes `metrics`.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame

from marketlens.models import classifiers, sentiment
from marketlens.operators.posts import distinct_posts
from marketlens.operators.words import learn_lexicon
from marketlens.session import materialize
from marketlens.sources.sinks import require_new_paths


def train_logistic_model(examples: DataFrame, output: str) -> DataFrame:
    """Train on direction or distress examples; return the scored holdout set."""
    model_path = f"{output}/model"
    metrics_path = f"{output}/metrics"
    require_new_paths(examples.sparkSession, model_path, metrics_path)
    examples = materialize(examples)
    model = classifiers.fit_logistic(examples)
    if model is not None:
        model.save(model_path)
        model = LogisticRegressionModel.load(model_path)
    scored = materialize(classifiers.score_holdout(examples, model))
    classifiers.holdout_metrics(scored).write.json(metrics_path)
    return scored


def train_sentiment_classifier(examples: DataFrame, output: str) -> DataFrame:
    """Train on labelled posts; return the holdout set with its predicted labels."""
    model_path = f"{output}/model"
    metrics_path = f"{output}/metrics"
    require_new_paths(examples.sparkSession, model_path, metrics_path)
    examples = materialize(examples)
    sentiment.fit_sentiment_classifier(examples).save(model_path)
    scored = sentiment.with_predicted_sentiment(
        examples.filter("held_out"), PipelineModel.load(model_path)
    )
    predictions = materialize(scored.select("post_id", "sentiment", "predicted"))
    sentiment.confusion_report(predictions).write.json(metrics_path)
    return predictions


def label_with_saved_model(posts: DataFrame, model_path: str) -> DataFrame:
    """Label every post by applying a saved sentiment model to each of its sentences."""
    return sentiment.label_by_sentences(posts, PipelineModel.load(model_path))


def train_lexicon(posts: DataFrame, path: str) -> DataFrame:
    """Learn and write a lexicon of `word` and `score`; return it with its supporting statistics."""
    require_new_paths(posts.sparkSession, path)
    lexicon = materialize(learn_lexicon(distinct_posts(posts, "title", "sentiment")))
    lexicon.select("word", "score").write.parquet(path)
    return lexicon
