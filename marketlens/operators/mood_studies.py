"""Studies of whether post sentiment leads, lags or coincides with stock returns.

The `sentiment` argument is the output of `post_activity.daily_sentiment`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.indicators import (
    symbol_window,
    lead_bars,
    lag_bars,
    daily_return,
    cumulative_window,
)
from marketlens.functions.mood import (
    NEGATIVE,
    POLAR_LABELS,
    POSITIVE,
    has_sentiment_label,
)
from marketlens.functions.statistics import correlation, has_multiple_values
from marketlens.functions.text import to_cashtag, lower_case
from marketlens.operators.as_of import as_of_join, build_daily_facts
from marketlens.operators.bars import BAR_KEY
from marketlens.operators.post_activity import filter_with_cashtag_and_time
from marketlens.operators.skew import salted_join
from marketlens.session import materialize

# Two regressors are treated as collinear when 1 - r^2 between them is at most this value.
_COLLINEARITY_TOLERANCE = 1e-12


def with_day_mood(bars: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Add the `net` sentiment for each bar's symbol and date, or null on days without posts.

    Call this before any window function. Freshly deduplicated bars are already partitioned by
    symbol and date, so the join does not shuffle them.
    """
    symbol_sentiment = sentiment.filter(F.col("cashtag").startswith("$")).select(
        F.substr("cashtag", F.lit(2)).alias("symbol"),
        F.col("post_day").alias("trade_date"),
        "net",
    )
    return bars.join(symbol_sentiment, list(BAR_KEY), "left")


def _moods_and_returns(bars: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Pair sentiment with daily returns, keeping null returns so leads and lags count every bar."""
    return with_day_mood(bars, sentiment).select(
        *BAR_KEY, "net", daily_return().alias("daily_return")
    )


def mood_return_correlation(
    bars: DataFrame,
    sentiment: DataFrame,
    leads: Sequence[int] = (-1, 0, 1),
    min_days: int = 10,
) -> DataFrame:
    """Correlate each symbol's daily sentiment with its return `lead_bars` bars later."""
    shifted_returns = [
        F.struct(
            F.lit(lead).alias("lead_bars"),
            lead_bars("daily_return", lead).alias("shifted"),
        )
        for lead in leads
    ]
    return (
        _moods_and_returns(bars, sentiment)
        .withColumn("returns", F.array(*shifted_returns))
        .filter(F.col("net").isNotNull())
        .select("symbol", "net", F.inline("returns"))
        .filter(F.col("shifted").isNotNull())
        .groupBy("symbol", "lead_bars")
        .agg(
            F.count("*").alias("n_days"),
            correlation("net", "shifted").alias("correlation"),
        )
        .filter(F.col("n_days") >= min_days)
    )


def fit_mood_return_model(
    bars: DataFrame, sentiment: DataFrame, min_days: int = 15
) -> DataFrame:
    """Regress each symbol's next return on the current day's net sentiment and return.

    With two regressors, least squares has a closed-form solution in terms of covariances, so all
    symbols are fitted in one aggregation. Coefficients are null if the solution is not unique.
    """
    net = F.col("net")
    ret = F.col("daily_return")
    target = F.col("next_return")
    observations = (
        _moods_and_returns(bars, sentiment)
        .withColumn("next_return", lead_bars(ret))
        .dropna()
    )
    var_net = F.var_pop(net)
    var_ret = F.var_pop(ret)
    cov_net_ret = F.covar_pop(net, ret)
    cov_net_target = F.covar_pop(net, target)
    cov_ret_target = F.covar_pop(ret, target)
    determinant = var_net * var_ret - cov_net_ret * cov_net_ret
    is_full_rank = (
        has_multiple_values(net)
        & has_multiple_values(ret)
        & (determinant > _COLLINEARITY_TOLERANCE * var_net * var_ret)
    )
    divisor = F.when(is_full_rank, determinant)
    net_coef = (cov_net_target * var_ret - cov_ret_target * cov_net_ret) / divisor
    ret_coef = (cov_ret_target * var_net - cov_net_target * cov_net_ret) / divisor
    r_squared = F.try_divide(
        net_coef * cov_net_target + ret_coef * cov_ret_target, F.var_pop(target)
    )
    models = observations.groupBy("symbol").agg(
        F.count("*").alias("n_days"),
        (F.avg(target) - net_coef * F.avg(net) - ret_coef * F.avg(ret)).alias(
            "intercept"
        ),
        net_coef.alias("mood_weight"),
        ret_coef.alias("return_weight"),
        F.when(has_multiple_values(target), r_squared).alias("r_squared"),
    )
    return models.filter(F.col("n_days") >= min_days)


def _mark_near_events(bars: DataFrame, n_before: int, n_after: int) -> DataFrame:
    """Add `near_event`, true from `n_before` bars before an event to `n_after` bars after it.

    An event is a bar with a non-null `net`. Comparing a running event count at the two window
    boundaries detects an event between them, regardless of the window size.
    """
    full_window = symbol_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_counts = bars.withColumn(
        "n_seen", F.count("net").over(cumulative_window(symbol_window()))
    )
    start_count = F.coalesce(lag_bars("n_seen", n_after + 1), F.lit(0))
    end_count = F.coalesce(
        lead_bars("n_seen", n_before), F.max("n_seen").over(full_window)
    )
    return running_counts.select(
        *bars.columns, (end_count > start_count).alias("near_event")
    )


def event_study(
    bars: DataFrame,
    sentiment: DataFrame,
    min_posts: int = 3,
    min_net: float = 0.5,
    reach: int = 5,
    fit_bars: int = 120,
    min_returns: int = 60,
) -> DataFrame:
    """Compute mean abnormal returns within `reach` bars of days with strong net sentiment.

    Each event has its own market model, fitted on the `fit_bars` bars before its event window.
    Events and surrounding bars are read in one sorted pass per symbol, which avoids joining events
    to price history. Only aggregates per sentiment and offset are shuffled afterwards. All bars
    contribute to the market return, but only those an event needs are shuffled for that pass.
    """
    stock_return = F.col("daily_return")
    market_return = F.col("market_return")
    strong_sentiment = sentiment.filter(
        (F.col("n_posts") >= min_posts) & (F.abs("net") >= min_net)
    )
    flagged = materialize(
        _mark_near_events(
            _moods_and_returns(bars, strong_sentiment), reach + fit_bars, reach
        )
    )
    # Safe to broadcast: one row per date, regardless of the number of symbols.
    market_by_date = F.broadcast(
        flagged.groupBy("trade_date").agg(F.avg(stock_return).alias("market_return"))
    )
    # Repartition by symbol before the join to keep the market return out of the shuffle.
    near_events = flagged.filter("near_event").drop("near_event").repartition("symbol")

    estimation_window = symbol_window().rowsBetween(-reach - fit_bars, -reach - 1)
    paired_market = F.when(stock_return.isNotNull(), market_return)
    offset_returns = [
        F.struct(
            F.lit(offset).alias("offset_bars"),
            lead_bars(stock_return, offset).alias("daily_return"),
            lead_bars(market_return, offset).alias("market_return"),
        )
        for offset in range(-reach, reach + 1)
    ]
    fitted = near_events.join(market_by_date, "trade_date").select(
        F.when(F.col("net") > 0, POSITIVE)
        .when(F.col("net") < 0, NEGATIVE)
        .alias("mood"),
        F.count(stock_return).over(estimation_window).alias("n_returns"),
        (
            F.min(paired_market).over(estimation_window)
            < F.max(paired_market).over(estimation_window)
        ).alias("market_varies"),
        F.regr_intercept(stock_return, market_return)
        .over(estimation_window)
        .alias("alpha"),
        F.regr_slope(stock_return, market_return).over(estimation_window).alias("beta"),
        F.array(*offset_returns).alias("nearby"),
    )
    has_valid_fit = (F.col("n_returns") >= min_returns) & F.col("market_varies")
    events = fitted.filter(F.col("mood").isNotNull() & has_valid_fit)
    event_returns = events.select("mood", "alpha", "beta", F.inline("nearby")).filter(
        stock_return.isNotNull()
    )
    abnormal_return = stock_return - F.col("alpha") - F.col("beta") * market_return
    offset_stats = event_returns.groupBy("mood", "offset_bars").agg(
        F.count("*").alias("n_events"),
        F.avg(abnormal_return).alias("mean_abnormal"),
        F.stddev_samp(abnormal_return).alias("sd_abnormal"),
    )
    offset_window = cumulative_window(Window.partitionBy("mood").orderBy("offset_bars"))
    return offset_stats.withColumn(
        "cumulative_abnormal", F.sum("mean_abnormal").over(offset_window)
    )


def with_prices(df: DataFrame, bars: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add the latest close as of each row's `post_day` and the growth to the next bar.

    Prices are looked up once per cashtag and day, then joined back with a salted join because a
    single cashtag and day can account for a large share of all posts.
    """
    join_keys = ["cashtag", "post_day"]
    closes = build_daily_facts(
        bars,
        key=to_cashtag("symbol"),
        known_from=F.col("trade_date"),
        fact=F.struct("trade_date", "close_price", "adj_close"),
    )
    key_counts = materialize(df.groupBy(*join_keys).count())
    prices = as_of_join(key_counts.select(*join_keys), closes, *join_keys).select(
        *join_keys,
        F.col("known.trade_date").alias("base_date"),
        F.col("known.close_price").alias("base_close"),
        F.col("upcoming.trade_date").alias("next_date"),
        (F.col("upcoming.adj_close") / F.col("known.adj_close")).alias("next_growth"),
    )
    enriched = salted_join(
        df, prices, join_keys, spread_by, "left", key_counts=key_counts
    )
    return enriched.select(*df.columns, *prices.drop(*join_keys).columns)


def posts_with_prices(posts: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the as-of close and next-bar growth for each entry with a cashtag and timestamp."""
    entries = filter_with_cashtag_and_time(posts).select(
        "entry_id", "cashtag", "post_day"
    )
    return with_prices(entries, bars, spread_by=["entry_id"])


def author_track_record(
    posts: DataFrame, bars: DataFrame, min_calls: int = 5
) -> DataFrame:
    """Compute each author's hit rate on the next price move, deduplicating calls within a day."""
    calls = materialize(
        filter_with_cashtag_and_time(posts)
        .filter(F.col("author").isNotNull() & has_sentiment_label(*POLAR_LABELS))
        .select(
            lower_case("author").alias("author"), "cashtag", "post_day", "sentiment"
        )
        .distinct()
    )
    growth = F.col("next_growth")
    return (
        with_prices(calls, bars, spread_by=["author"])
        .filter(growth.isNotNull())
        .groupBy("author")
        .agg(
            F.count("*").alias("n_calls"),
            F.count_if(has_sentiment_label(POSITIVE) == (growth > 1)).alias("n_right"),
            F.count_distinct("cashtag").alias("n_cashtags"),
        )
        .filter(F.col("n_calls") >= min_calls)
        .withColumn("hit_rate", F.col("n_right") / F.col("n_calls"))
    )
