"""Train a sentiment classifier on labelled posts and label posts with a saved model."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.mood import (
    LABELS,
    score_to_label,
    has_sentiment_label,
    polarity_counts,
)
from marketlens.functions.text import letter_tokens, sentences
from marketlens.functions.times import utc_timestamp_literal
from marketlens.operators.posts import distinct_posts
from marketlens.session import materialize


def build_sentiment_examples(
    posts: DataFrame, holdout_from: datetime = datetime(2017, 5, 11)
) -> DataFrame:
    """Deduplicate labelled posts and flag those from `holdout_from` onward as `held_out`."""
    is_recent = F.col("created_at") >= utc_timestamp_literal(holdout_from)
    return (
        distinct_posts(posts, "created_at", "title", "sentiment")
        .filter(F.col("title").isNotNull() & has_sentiment_label(*LABELS))
        .select(
            "post_id",
            "sentiment",
            "title",
            F.coalesce(is_recent, F.lit(False)).alias("held_out"),
        )
    )


def _with_distinct_tokens(posts: DataFrame, text_col: str) -> DataFrame:
    return posts.withColumn("tokens", F.array_distinct(letter_tokens(text_col)))


def fit_sentiment_classifier(
    examples: DataFrame, n_buckets: int = 1 << 16
) -> PipelineModel:
    """Fit Naive Bayes on hashed tokens, so the model size is independent of the vocabulary.

    One empty example per label is added as a prior. This keeps the class indices stable and the
    model well defined when a label is missing from the training data.
    """
    posts = examples.filter(~F.col("held_out")).select("sentiment", "title")
    prior = examples.sparkSession.tvf.explode(F.lit(list(LABELS))).toDF("sentiment")
    training = _with_distinct_tokens(
        posts.unionByName(prior, allowMissingColumns=True), "title"
    )
    label_index = F.array_position(F.lit(list(LABELS)), F.col("sentiment")) - 1
    # Declare the classes in the metadata so MLlib skips a pass over the data to count them.
    label = label_index.alias(
        "label", metadata={"ml_attr": {"type": "nominal", "vals": list(LABELS)}}
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=n_buckets
    )
    naive_bayes = NaiveBayes(rawPredictionCol="", probabilityCol="")
    return Pipeline(stages=[hashing_tf, naive_bayes]).fit(
        training.select("tokens", label)
    )


def with_predicted_sentiment(
    posts: DataFrame, model: PipelineModel, text_col: str = "title"
) -> DataFrame:
    """Add a `predicted` column with the fitted classifier's sentiment label for each text."""
    predicted = F.get(F.lit(list(LABELS)), F.col("prediction").cast("int"))
    scored = model.transform(_with_distinct_tokens(posts, text_col))
    return scored.select(*posts.columns, predicted.alias("predicted"))


def label_by_sentences(posts: DataFrame, model: PipelineModel) -> DataFrame:
    """Label each entry by comparing its counts of predicted positive and negative sentences.

    `model` can be any pipeline that reads a `sentence`, or its distinct `tokens`, and outputs an
    index into `LABELS` as `prediction`. Entries without sentences are labelled neutral.
    """
    sentence_rows = posts.select(
        "entry_id", F.explode_outer(sentences("title")).alias("sentence")
    )
    sentence_label = F.when(F.col("sentence").isNotNull(), F.col("predicted"))
    return (
        with_predicted_sentiment(sentence_rows, model, "sentence")
        .withColumn("sentiment", sentence_label)
        .groupBy("entry_id")
        .agg(F.count("sentence").alias("n_sentences"), *polarity_counts())
        .withColumn(
            "sentiment", score_to_label(F.col("n_positive") - F.col("n_negative"))
        )
    )


def label_cross_fitted(posts: DataFrame, n_folds: int = 2) -> DataFrame:
    """Run `label_by_sentences` out of fold on an archive to cross-check its noisy labels.

    Posts are hashed into folds by ID, and each fold is labelled by a model trained on the others.
    """
    examples = materialize(build_sentiment_examples(posts))
    fold = F.pmod(F.xxhash64("post_id"), F.lit(n_folds))
    labelled_folds = []
    for fold_index in range(n_folds):
        model = fit_sentiment_classifier(
            examples.withColumn("held_out", fold == fold_index)
        )
        labelled_folds.append(
            label_by_sentences(posts.filter(fold == fold_index), model)
        )
    return reduce(DataFrame.union, labelled_folds)


def confusion_report(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy and the confusion matrix of stored vs. predicted labels."""
    pair_counts = predictions.groupBy("sentiment", "predicted").count()
    n_correct = F.when(
        F.col("sentiment") == F.col("predicted"), F.col("count")
    ).otherwise(0)
    return pair_counts.agg(
        (F.sum(n_correct) / F.sum("count")).alias("accuracy"),
        F.sort_array(F.collect_list(F.struct(*pair_counts.columns))).alias("confusion"),
    )
