"""Queries for loading, labelling, aggregation and graph analysis of stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.text import letter_tokens
from marketlens.jobs import post_reports, post_upkeep, training
from marketlens.models import sentiment, topics
from marketlens.operators import labelling, networks, post_activity, posts, words
from marketlens.plans import inputs
from marketlens.session import scratch_folder
from marketlens.sources.stored_table import Change
from marketlens.sources.tables import read_table


def load_post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived posts with parsed timestamps."""
    return inputs.posts(spark, data_dir).select(
        *("entry_id", "post_id", "cashtag", "created_at", "post_day"),
        *("author", "title", "retweet_count", "sentiment"),
    )


def load_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct words from a stop-word file with encoding errors."""
    return inputs.stop_words(spark, data_dir)


def parse_post_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw feed lines into posts and delete notices, quarantining malformed lines."""
    lines = inputs.dump_lines(spark, data_dir)
    return post_upkeep.validate_dump_lines(lines, scratch_folder(spark, "dump-lines"))


def export_post_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each delivery into a search index record and export as JSON Lines."""
    return post_upkeep.export_index_records(
        inputs.deliveries(spark, data_dir),
        read_table(spark, data_dir, "lexicon"),
        scratch_folder(spark, "index-records"),
    )


def compact_post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive and rewrite it partitioned by day."""
    path = scratch_folder(spark, "compacted-archive")
    return post_upkeep.write_compacted_archive(inputs.posts(spark, data_dir), path)


def merge_post_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a post table with inserts, retweet count increases and deletes from feed lines."""
    table = post_upkeep.PostTable(spark, scratch_folder(spark, "post-table"))
    table.start_from(inputs.posts(spark, data_dir))
    table.backfill(Change("post_dumps"), inputs.dump_lines(spark, data_dir))
    return table.posts.read()


def posts_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries for watchlist cashtags in the report date range, with their hour bucket."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return posts.posts_in_range(inputs.posts(spark, data_dir), watchlist).select(
        "entry_id",
        "cashtag",
        "created_at",
        "title",
        "retweet_count",
        "sentiment",
        "timeslice",
    )


def hourly_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly sentiment counts per watchlist cashtag for the report date range as text."""
    return post_reports.store_hourly_report(
        inputs.posts(spark, data_dir),
        read_table(spark, data_dir, "watchlist"),
        scratch_folder(spark, "hourly-report"),
    )


def word_cloud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top 600 positive and negative words per watchlist cashtag, with font sizes."""
    return post_reports.store_word_report(
        inputs.posts(spark, data_dir),
        read_table(spark, data_dir, "watchlist"),
        inputs.stop_words(spark, data_dir),
        scratch_folder(spark, "word-report"),
    )


def classify_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each entry as positive, negative or neutral using the lexicon."""
    entries = inputs.post_texts(spark, data_dir).select("entry_id", "title")
    lexicon = read_table(spark, data_dir, "lexicon")
    labelled = labelling.with_sentiment(
        entries, letter_tokens("title"), lexicon, ["entry_id"]
    )
    return labelled.drop("title")


def cross_fitted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each entry by sentence, using a model trained on other posts' stored labels."""
    return sentiment.label_cross_fitted(inputs.post_texts(spark, data_dir))


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each entry a language code using the word profiles, defaulting to "unknown"."""
    entries = inputs.post_texts(spark, data_dir).select("entry_id", "title")
    profiles = read_table(spark, data_dir, "language_profiles")
    labelled = labelling.with_language(
        entries, letter_tokens("title"), profiles, ["entry_id"]
    )
    return labelled.drop("title")


def sentiment_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between lexicon labels and stored labels per language."""
    return post_activity.label_agreement(
        inputs.post_texts(spark, data_dir),
        read_table(spark, data_dir, "lexicon"),
        read_table(spark, data_dir, "language_profiles"),
    )


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words by cashtag and sentiment across the full archive."""
    stop_words = inputs.stop_words(spark, data_dir)
    return words.word_frequencies(inputs.post_texts(spark, data_dir), stop_words)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words per sentiment across all cashtags using sketches."""
    stop_words = inputs.stop_words(spark, data_dir)
    return words.frequent_words(inputs.post_texts(spark, data_dir), stop_words)


def learn_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment lexicon on the archive's labels and save it."""
    return training.train_lexicon(
        inputs.posts(spark, data_dir), scratch_folder(spark, "lexicon")
    )


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on earlier posts and predict sentiment for the latest ones."""
    examples = sentiment.build_sentiment_examples(inputs.posts(spark, data_dir))
    return training.train_sentiment_classifier(
        examples, scratch_folder(spark, "sentiment-model")
    )


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics per language and their share of each cashtag's positive and negative posts."""
    stop_words = inputs.stop_words(spark, data_dir)
    profiles = read_table(spark, data_dir, "language_profiles")
    return topics.post_topics(inputs.posts(spark, data_dir), stop_words, profiles)


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted and retweet-weighted daily sentiment indices per cashtag."""
    return inputs.moods(spark, data_dir)


def post_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when a cashtag's post volume far exceeds its trailing 24-hour rate."""
    return post_activity.find_volume_spikes(inputs.posts(spark, data_dir))


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent hashtags per cashtag, with the sentiment of their posts."""
    return post_activity.top_hashtags(inputs.posts(spark, data_dir))


def top_retweeted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most retweeted posts per cashtag and day."""
    return post_activity.top_retweeted(inputs.posts(spark, data_dir))


def geo_sentiment_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate geotagged posts and their sentiment on a one-degree grid."""
    return post_activity.geo_sentiment_grid(inputs.posts(spark, data_dir))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and overall distinct author counts per cashtag."""
    return post_activity.estimate_distinct_authors(inputs.posts(spark, data_dir))


def cashtag_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often cashtags co-occur in the same post."""
    return networks.co_mentions(inputs.posts(spark, data_dir))


def cashtag_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph of frequently co-mentioned cashtags."""
    return networks.cashtag_groups(inputs.posts(spark, data_dir))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by mentions received from other influential accounts."""
    return networks.author_influence(inputs.posts(spark, data_dir))
