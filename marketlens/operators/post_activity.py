"""Post volume, author and sentiment metrics by cashtag, time and location.

The inputs are typed archive entries. Popular cashtags can skew the data heavily, so every function
here aggregates before ranking or applying a sliding window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.mood import (
    LABELS,
    NEGATIVE,
    POLAR_LABELS,
    has_sentiment_label,
    sentiment_sign,
    net_sentiment,
    polarity_counts,
)
from marketlens.functions.text import letter_tokens, lower_case
from marketlens.functions.times import HOUR, time_bucket
from marketlens.operators.labelling import with_language, with_sentiment
from marketlens.operators.posts import distinct_posts, latest_entries
from marketlens.operators.scans import with_pushdown_barrier
from marketlens.operators.skew import top_per_group


def filter_with_cashtag_and_time(posts: DataFrame) -> DataFrame:
    """Return the entries that have a cashtag and a valid timestamp."""
    entries = with_pushdown_barrier(posts, "created_at", "post_day")
    return entries.filter("cashtag IS NOT NULL AND post_day IS NOT NULL")


def hourly_sentiment_counts(posts: DataFrame) -> DataFrame:
    """Count rows by cashtag, stored label and `timeslice`. Hours without posts are omitted."""
    grouped = posts.groupBy("cashtag", "sentiment", "timeslice")
    counts = grouped.agg(F.count("*").alias("sentiment_count"))
    return counts.select("cashtag", "sentiment", "sentiment_count", "timeslice")


def daily_sentiment(posts: DataFrame) -> DataFrame:
    """Compute unweighted and retweet-weighted net sentiment (-1 to 1) per cashtag and day."""
    weight = 1.0 + F.greatest("retweet_count", F.lit(0))
    daily_stats = (
        filter_with_cashtag_and_time(posts)
        .groupBy("cashtag", "post_day")
        .agg(
            F.count("*").alias("n_posts"),
            *polarity_counts(),
            (F.sum(weight * sentiment_sign()) / F.sum(weight)).alias("weighted_net"),
        )
    )
    return daily_stats.select(
        *daily_stats.columns[:-1], net_sentiment().alias("net"), "weighted_net"
    )


def find_volume_spikes(
    posts: DataFrame, lookback_hours: int = 24, min_lift: int = 4, min_posts: int = 3
) -> DataFrame:
    """Find hours when a cashtag's post count exceeds `min_lift` times its trailing hourly mean."""
    hourly_counts = (
        filter_with_cashtag_and_time(posts)
        .groupBy("cashtag", time_bucket("created_at").alias("timeslice"))
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if(has_sentiment_label(NEGATIVE)).alias("n_negative"),
        )
    )
    time_window = Window.partitionBy("cashtag").orderBy(F.unix_seconds("timeslice"))
    trailing_count = F.sum("n_posts").over(
        time_window.rangeBetween(-lookback_hours * HOUR, -HOUR)
    )
    n_posts = F.col("n_posts")
    n_prior = F.col("n_prior")
    return (
        hourly_counts.withColumn("n_prior", F.coalesce(trailing_count, F.lit(0)))
        .filter(
            (n_posts >= min_posts) & (lookback_hours * n_posts > min_lift * n_prior)
        )
        .withColumn("lift", F.try_divide(lookback_hours * n_posts, n_prior))
        .select("cashtag", "timeslice", "n_posts", "n_prior", "n_negative", "lift")
    )


def top_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return each cashtag's top `k` hashtags by post count, with sentiment counts."""
    post_hashtags = (
        posts.filter(F.col("cashtag").isNotNull())
        .select(
            "cashtag", "post_id", "sentiment", F.explode("hashtags").alias("written")
        )
        .filter(F.col("written") != "")
        .groupBy("cashtag", lower_case("written").alias("hashtag"), "post_id")
        .agg(
            *[
                F.bool_or(has_sentiment_label(label)).alias(label)
                for label in POLAR_LABELS
            ]
        )
    )
    counts = post_hashtags.groupBy("cashtag", "hashtag").agg(
        F.count("*").alias("n_posts"),
        *[F.count_if(label).alias(f"n_{label}") for label in POLAR_LABELS],
    )
    ranked = top_per_group(
        counts, ["cashtag"], [F.desc("n_posts"), "hashtag"], k, "place"
    )
    return ranked.select(
        "cashtag", "place", "hashtag", "n_posts", "n_positive", "n_negative"
    )


def top_retweeted(posts: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` most retweeted posts per cashtag and day, using each post's latest entry."""
    output_cols = ["retweet_count", "author", "title", "sentiment"]
    tagged = posts.filter(F.col("cashtag").isNotNull())
    latest = latest_entries(tagged, ["post_id", "cashtag"], ["post_day", *output_cols])
    retweeted = latest.filter(
        F.col("post_day").isNotNull() & (F.col("retweet_count") > 0)
    )
    sort_order = [F.desc("retweet_count"), "post_id"]
    ranked = top_per_group(retweeted, ["cashtag", "post_day"], sort_order, k, "place")
    return ranked.select("cashtag", "post_day", "place", "post_id", *output_cols)


def geo_sentiment_grid(posts: DataFrame) -> DataFrame:
    """Aggregate post counts and sentiment per one-degree grid cell, treating (0, 0) as missing."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_bounds = latitude.between(-90, 90) & longitude.between(-180, 180)
    return (
        distinct_posts(posts, "latitude", "longitude", "sentiment")
        .filter(in_bounds & ((latitude != 0) | (longitude != 0)))
        .groupBy(
            F.floor(latitude).cast("int").alias("cell_lat"),
            F.floor(longitude).cast("int").alias("cell_lon"),
        )
        .agg(F.count("*").alias("n_posts"), *polarity_counts())
        .withColumn("net", net_sentiment())
    )


def estimate_distinct_authors(posts: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Estimate distinct authors per cashtag by day, by month and overall.

    Daily HyperLogLog sketches are built from the entries and merged for longer periods. The default
    sketch size has a standard error of 0.8%, and small counts are nearly exact.
    """

    def build_period(name: str, start: Column) -> Column:
        return F.struct(F.lit(name).alias("period"), start.alias("period_start"))

    daily_sketches = (
        filter_with_cashtag_and_time(posts)
        .groupBy("cashtag", "post_day")
        .agg(
            F.count("*").alias("n_entries"),
            # The sketch ignores empty strings, so add a prefix to count empty author names too.
            F.hll_sketch_agg(
                F.concat(F.lit("@"), lower_case("author")), log2_registers
            ).alias("authors"),
        )
    )
    periods = F.array(
        build_period("day", F.col("post_day")),
        build_period("month", F.trunc("post_day", "month")),
        build_period("all", F.lit(None).cast("date")),
    )
    # Union the sketch with itself to make its estimate independent of insertion order.
    merged_sketch = F.hll_union(F.hll_union_agg("authors"), F.hll_union_agg("authors"))
    return (
        daily_sketches.select("*", F.inline(periods))
        .groupBy("cashtag", "period", "period_start")
        .agg(
            F.sum("n_entries").alias("n_entries"),
            F.hll_sketch_estimate(merged_sketch).alias("n_authors"),
        )
    )


def label_agreement(
    posts: DataFrame, lexicon: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Build a confusion matrix of stored versus lexicon sentiment labels for each language."""
    stored_label = F.when(has_sentiment_label(*LABELS), F.col("sentiment")).otherwise(
        "other"
    )
    words = letter_tokens("title").alias("words")
    entries = posts.select("entry_id", words, stored_label.alias("stored_label"))
    entries = with_language(entries, F.col("words"), profiles, key=["entry_id"])
    entries = with_sentiment(entries, F.col("words"), lexicon, key=["entry_id"])
    grouped = entries.groupBy(
        "lang", "stored_label", F.col("sentiment").alias("computed_label")
    )
    row_total = F.sum("n_entries").over(Window.partitionBy("lang", "stored_label"))
    counts = grouped.agg(F.count("*").alias("n_entries"))
    return counts.withColumn("share", F.col("n_entries") / row_total)
