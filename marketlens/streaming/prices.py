"""Streaming jobs over the live feed of raw price records.

Late or corrected records can be years old, so the history they are reconciled against is kept in
a stored table rather than in the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.indicators import lead_bars
from marketlens.functions.mood import POLAR_LABELS, POSITIVE, has_sentiment_label
from marketlens.functions.parsing import parse_symbol
from marketlens.functions.text import to_cashtag
from marketlens.jobs.price_updates import RESUME_SCHEMA, PriceStore
from marketlens.operators.bars import BAR_SCHEMA, accepted_rows, settle_bars
from marketlens.operators.deliveries import mentionable_tags
from marketlens.operators.posts import filter_by_watchlist
from marketlens.operators.scans import with_pushdown_barrier
from marketlens.operators.skew import salted_join
from marketlens.session import materialize
from marketlens.sources.stored_table import (
    BY_DATE,
    BY_YEAR,
    Change,
    PartitionedTable,
    by_hash,
)
from marketlens.streaming.running import RunningJob, start_foreach_batch

_SIGNAL_SCHEMA = f"""
    symbol string, n_bars bigint, trade_date date, close_price double, ma double, momentum double,
    k double, rsi double, obv bigint, votes int, signal int, {RESUME_SCHEMA}"""
_PRICED_POST_SCHEMA = """
    delivery_id bigint, cashtag string, post_day date, sentiment string, open_price double,
    close_price double, agrees boolean"""
_POST_COLUMNS = ("delivery_id", "cashtag", "post_day", "sentiment")
_TAG_DAY_KEY = ["post_day", "cashtag"]


def keep_current_signals(
    price_rows: DataFrame, output: str, live: bool = False
) -> RunningJob:
    """Maintain the `signals` table (latest indicators per symbol), plus `bars` and `rejected`.

    When only new days are appended, a symbol is updated incrementally from its stored signal and
    last few bars. Its full history is reread only for a late or corrected day.
    """
    spark = price_rows.sparkSession
    price_store = PriceStore(spark, output)
    table = PartitionedTable(
        spark, f"{output}/signals", _SIGNAL_SCHEMA, {"symbol": by_hash(spark)}
    )

    def write_batch(change_id: Change, batch: DataFrame) -> None:
        price_store.merge_load(change_id, batch)
        signals = price_store.signals_affected_by(batch, table)
        latest = signals.withColumn("is_last", lead_bars("trade_date").isNull()).filter(
            "is_last"
        )
        table.upsert(
            change_id, latest.withColumn("n_bars", F.col("bar_no") + 1), ["symbol"]
        )

    query = start_foreach_batch(price_rows, write_batch, output, live)
    return RunningJob(query, lambda: table.read().drop("bar_no", "resume_from"))


def start_posts_with_bars_job(
    posts: DataFrame,
    price_rows: DataFrame,
    watchlist: DataFrame,
    output: str,
    live: bool = False,
) -> RunningJob:
    """Maintain the `posts` table: `labelled_mentions` with daily open and close, once available.

    Spark's stream-stream join cannot update a row when a price is corrected. Instead, the feeds are
    unioned into one stream with one checkpoint, and each batch rejoins prices for the affected
    (day, cashtag) keys. Only watchlist symbols can match a post, so `bars` stores only those.
    """
    spark = posts.sparkSession
    bars = PartitionedTable(
        spark, f"{output}/bars", BAR_SCHEMA, {"trade_date": BY_YEAR}
    )
    table = PartitionedTable(
        spark, f"{output}/posts", _PRICED_POST_SCHEMA, {"post_day": BY_DATE}
    )

    tagged_prices = price_rows.withColumn(
        "cashtag", to_cashtag(parse_symbol(F.col("symbol")))
    )
    price_events = accepted_rows(
        filter_by_watchlist(tagged_prices, mentionable_tags(watchlist))
    ).select(
        "cashtag",
        F.col("trade_date").alias("post_day"),
        F.struct(*bars.columns).alias("line"),
    )
    post_events = with_pushdown_barrier(
        posts.select(*_POST_COLUMNS), "post_day"
    ).dropna(subset="post_day")
    is_post = F.col("line").isNull()

    def refresh_prices(existing: DataFrame, events: DataFrame) -> DataFrame:
        affected_posts = existing.select(*_POST_COLUMNS).union(
            events.filter(is_post).select(*_POST_COLUMNS)
        )
        return _join_daily_prices(materialize(affected_posts), bars)

    def write_batch(change_id: Change, events: DataFrame) -> None:
        price_updates = events.filter(~is_post).select("line.*")
        bars.fold(change_id, price_updates, settle_bars)
        table.merge(change_id, events, _TAG_DAY_KEY, refresh_prices)

    events = post_events.unionByName(price_events, allowMissingColumns=True)
    return RunningJob(
        start_foreach_batch(events, write_batch, output, live), table.read
    )


def _join_daily_prices(posts: DataFrame, bars: PartitionedTable) -> DataFrame:
    partitions = bars.parts_like(posts.select(F.col("post_day").alias("trade_date")))
    daily_prices = bars.read(partitions).select(
        F.col("trade_date").alias("post_day"),
        to_cashtag("symbol").alias("cashtag"),
        "open_price",
        "close_price",
    )
    is_up_day = F.col("close_price") > F.col("open_price")
    agrees = F.when(
        has_sentiment_label(*POLAR_LABELS), has_sentiment_label(POSITIVE) == is_up_day
    )
    return salted_join(
        posts, daily_prices, _TAG_DAY_KEY, ["delivery_id"], "left"
    ).withColumn("agrees", agrees)
