"""Queries that run streaming jobs to completion over a recorded feed.

Order-independent jobs stream the recorded files directly. Order-sensitive jobs replay the feed
in arrival order.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs.sentiment_run import run_sentiment
from marketlens.operators.deliveries import labelled_mentions
from marketlens.plans import inputs
from marketlens.session import scratch_folder
from marketlens.sources.feeds import read_feed
from marketlens.sources.tables import SCHEMAS, read_table, table_path
from marketlens.streaming import ingest, post_counts, post_tables, prices
from marketlens.streaming.late_posts import HourlyCountFinalizer
from marketlens.streaming.replay import replay_in_order
from marketlens.streaming.running import RunningJob

# Sort keys that define each feed's arrival order.
_ARRIVAL_ORDER = {
    "post_stream": ("received_at", "delivery_id"),
    "price_rows": ("fetched_at", "symbol", "trade_date"),
}


def _read_input_feed(
    spark: SparkSession, data_dir: str, table_name: str = "post_stream"
) -> DataFrame:
    return read_feed(spark, table_path(data_dir, table_name), SCHEMAS[table_name])


def _replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    start_job: Callable[[DataFrame], RunningJob],
) -> DataFrame:
    recorded_feed = read_table(spark, data_dir, table_name)
    return replay_in_order(
        recorded_feed,
        _ARRIVAL_ORDER[table_name],
        scratch_folder(spark, "replay"),
        start_job,
    )


def _label_deliveries(deliveries: DataFrame, data_dir: str) -> DataFrame:
    watchlist = read_table(deliveries.sparkSession, data_dir, "watchlist")
    lexicon = read_table(deliveries.sparkSession, data_dir, "lexicon")
    return labelled_mentions(deliveries, watchlist, lexicon)


def ingest_post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten, label and archive streaming posts that mention a watchlist cashtag."""
    posts = _label_deliveries(_read_input_feed(spark, data_dir), data_dir)
    return ingest.archive_posts(posts, scratch_folder(spark, "ingest")).finish()


def preview_post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the first ten flattened, labelled posts of each micro-batch while the stream runs."""
    output_dir = scratch_folder(spark, "preview")

    def start_job(deliveries: DataFrame) -> RunningJob:
        return ingest.preview_posts(_label_deliveries(deliveries, data_dir), output_dir)

    return _replay(spark, data_dir, "post_stream", start_job)


def publish_post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each post that mentions a watchlist cashtag to a JSON Lines sink as a flat record."""
    return ingest.publish_posts(
        _read_input_feed(spark, data_dir),
        read_table(spark, data_dir, "watchlist"),
        read_table(spark, data_dir, "lexicon"),
        scratch_folder(spark, "published-posts"),
    ).finish()


def sentiment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed, write both reports from the new archive, and summarise them."""
    return run_sentiment(
        _read_input_feed(spark, data_dir),
        read_table(spark, data_dir, "watchlist"),
        read_table(spark, data_dir, "lexicon"),
        inputs.stop_words(spark, data_dir),
        scratch_folder(spark, "sentiment-run"),
    )


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly sentiment counts per watchlist cashtag as posts arrive."""
    posts = _label_deliveries(_read_input_feed(spark, data_dir), data_dir)
    return post_counts.keep_hourly_sentiment(
        posts, scratch_folder(spark, "hourly")
    ).finish()


def stream_negative_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain alerts for six-hour windows when a watchlist cashtag's posts are mostly negative."""
    posts = _label_deliveries(_read_input_feed(spark, data_dir), data_dir)
    return post_counts.keep_negative_alerts(
        posts, scratch_folder(spark, "alerts")
    ).finish()


def stream_tag_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each watchlist cashtag's posts into session windows with a 30-minute gap."""
    posts = _label_deliveries(_read_input_feed(spark, data_dir), data_dir)
    return post_counts.keep_tag_sessions(
        posts, scratch_folder(spark, "sessions")
    ).finish()


def stream_late_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize hourly counts after a 10-minute grace period; route late posts to a side output."""
    watchlist = read_table(spark, data_dir, "watchlist")
    finalizer = HourlyCountFinalizer(spark, scratch_folder(spark, "hourly-closing"))
    counts = _replay(
        spark, data_dir, "post_stream", partial(finalizer.start, watchlist=watchlist)
    )
    finalizer.close_remaining_hours()
    return counts


def stream_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the post stream, dropping redeliveries and already archived posts."""
    archive = inputs.posts(spark, data_dir)
    output_dir = scratch_folder(spark, "new-posts")
    start_job = partial(
        post_tables.pass_on_new_posts, archive=archive, output=output_dir
    )
    return _replay(spark, data_dir, "post_stream", start_job)


def stream_upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest state of each post into a table."""
    output_dir = scratch_folder(spark, "post-states")
    return post_tables.upsert_post_states(
        _read_input_feed(spark, data_dir), output_dir
    ).finish()


def stream_price_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each symbol's current signal as new, late and corrected prices arrive."""
    start_job = partial(
        prices.keep_current_signals, output=scratch_folder(spark, "live-signals")
    )
    return _replay(spark, data_dir, "price_rows", start_job)


def stream_posts_with_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streaming post to its day's open and close from the price stream."""
    return prices.start_posts_with_bars_job(
        _label_deliveries(_read_input_feed(spark, data_dir), data_dir),
        _read_input_feed(spark, data_dir, "price_rows"),
        read_table(spark, data_dir, "watchlist"),
        scratch_folder(spark, "priced-posts"),
    ).finish()
