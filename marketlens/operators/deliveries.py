"""Flatten live feed deliveries. All functions support both streaming and batch DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.parsing import is_finite
from marketlens.functions.text import (
    is_cashtag,
    letter_tokens,
    mentioned_cashtags,
    upper_case,
)
from marketlens.functions.times import format_post_time, parse_post_time, utc_day
from marketlens.operators.labelling import with_sentiment
from marketlens.operators.lists import filter_by_word_list, listed

# Maps each search-index record key to its source column.
RECORD_KEYS = {
    "user": "author",
    "createdAt": "created_text",
    "latitude": "latitude",
    "longitude": "longitude",
    "text": "post_text",
    "retweet": "retweet_count",
    "sentiment": "sentiment",
    "hashtags": "hashtags",
}
_COORDINATES = ("latitude", "longitude")


def flatten(deliveries: DataFrame) -> DataFrame:
    """Flatten each delivery to a typed row. Missing fields are null; missing hashtags are empty."""
    flattened = deliveries.select(
        "delivery_id",
        "received_at",
        "post_id",
        F.col("author.screen_name").alias("author"),
        parse_post_time(F.col("created_at")).alias("created_at"),
        "geo.latitude",
        "geo.longitude",
        "post_text",
        "retweet_count",
        F.coalesce(F.array_compact("entities.hashtags.tag_text"), F.array()).alias(
            "hashtags"
        ),
    )
    return flattened.withColumn("post_day", utc_day("created_at"))


def mentionable_tags(watchlist: DataFrame) -> DataFrame:
    """Return the watchlist's well-formed cashtags in upper case."""
    well_formed = watchlist.filter(is_cashtag(F.col("cashtag")))
    return well_formed.select(upper_case("cashtag").alias("cashtag"))


def explode_watched_mentions(posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Explode flattened posts to one row per watchlist `cashtag` mentioned, ignoring case."""
    mentions = posts.withColumn("cashtag", F.explode(mentioned_cashtags("post_text")))
    return listed(mentions, "cashtag", mentionable_tags(watchlist))


def filter_watched_deliveries(deliveries: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep deliveries that mention any watchlist cashtag, without duplicating rows."""
    tags = mentioned_cashtags("post_text")
    return filter_by_word_list(
        deliveries, tags, mentionable_tags(watchlist).toDF("word")
    )


def enrich(deliveries: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Flatten deliveries and add a `sentiment` label for each post's text."""
    return with_sentiment(
        flatten(deliveries), letter_tokens("post_text"), lexicon, ["delivery_id"]
    )


def labelled_mentions(
    deliveries: DataFrame, watchlist: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Build the post streams' input: one flat, labelled row per delivery and watchlist cashtag.

    Labelling is the most expensive step, so it runs after filtering by the watchlist.
    """
    mentions = explode_watched_mentions(flatten(deliveries), watchlist)
    return with_sentiment(
        mentions, letter_tokens("post_text"), lexicon, ["delivery_id", "cashtag"]
    )


def flatten_deliveries(deliveries: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each delivery's ID and the source columns listed in `RECORD_KEYS`."""
    # JSON cannot represent NaN or infinity as a number.
    finite_coords = {
        name: F.when(is_finite(F.col(name)), F.col(name)) for name in _COORDINATES
    }
    posts = enrich(deliveries, lexicon).withColumns(finite_coords)
    formatted = posts.withColumn("created_text", format_post_time("created_at"))
    return formatted.select("delivery_id", *RECORD_KEYS.values())


def index_records(deliveries: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Serialize each delivery as one line of flat JSON for a search index, keeping null fields."""
    fields = F.struct(
        *[F.col(column).alias(key) for key, column in RECORD_KEYS.items()]
    )
    return flatten_deliveries(deliveries, lexicon).select(
        "delivery_id",
        "created_text",
        "sentiment",
        F.to_json(fields, {"ignoreNullFields": "false"}).alias("record"),
    )
