"""Point-in-time analyses of company screens against signals, forward returns and sentiment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.indicators import lead_bars
from marketlens.functions.mood import NEGATIVE, POSITIVE
from marketlens.functions.statistics import sum_where
from marketlens.functions.text import to_cashtag
from marketlens.functions.votes import HOLD
from marketlens.operators.as_of import as_of_join, build_daily_facts
from marketlens.operators.bars import BAR_KEY
from marketlens.operators.filings import has_filing_keys, original_filings
from marketlens.operators.mood_studies import with_day_mood
from marketlens.operators.signals import with_next_label, with_signals
from marketlens.operators.skew import exact_median, ranked_values, salted_join
from marketlens.session import materialize


def with_screen_as_of(df: DataFrame, ratios: DataFrame) -> DataFrame:
    """As-of join each symbol and trade date to the filing known at the start of that day.

    Uses the latest amendment of the most recent fiscal year, so a late amendment to an earlier
    year does not override a newer year's filing.
    """
    filings = build_daily_facts(
        ratios.filter(has_filing_keys()),
        key=F.col("ticker"),
        known_from=F.date_add("filed_on", 1),
        fact=F.struct("fiscal_year", "filed_on", "filing_id", "screen"),
    )
    return as_of_join(df, filings, "symbol", "trade_date").select(
        *df.columns,
        "known.filing_id",
        "known.fiscal_year",
        "known.screen",
        F.datediff("trade_date", "known.filed_on").alias("filing_age_days"),
    )


def screened_signals(signals: DataFrame, ratios: DataFrame) -> DataFrame:
    """Return buy and sell signals with the company's screen as of the trade date."""
    trade_signals = signals.filter(F.col("signal") != HOLD).select(*BAR_KEY, "signal")
    return with_screen_as_of(trade_signals, ratios)


def signal_outcomes(
    bars: DataFrame, ratios: DataFrame, daily_sentiment: DataFrame
) -> DataFrame:
    """Compute the next-bar hit rate of buy and sell signals by screen and daily sentiment."""
    trade_signals = with_next_label(
        with_signals(with_day_mood(bars, daily_sentiment))
    ).filter(F.col("signal") != HOLD)
    net = F.col("net")
    sentiment = F.when(net > 0, POSITIVE).when(net < 0, NEGATIVE).when(net == 0, "even")
    return (
        with_screen_as_of(
            trade_signals.select(*BAR_KEY, "signal", "next_label", "net"), ratios
        )
        .groupBy(
            "signal",
            F.coalesce("screen", F.lit("unfiled")).alias("screen"),
            sentiment.otherwise("silent").alias("mood"),
        )
        .agg(
            F.count("*").alias("n_signals"),
            F.count_distinct("symbol").alias("n_symbols"),
            F.count_if(F.col("signal") == F.col("next_label")).alias("n_correct"),
        )
        .withColumn("hit_rate", F.col("n_correct") / F.col("n_signals"))
    )


def forward_returns(
    ratios: DataFrame, bars: DataFrame, bars_held: int = 60, max_wait_days: int = 7
) -> DataFrame:
    """Summarise gross returns from the first bar after a filing, by fiscal year and screen."""
    holding_returns = build_daily_facts(
        bars.withColumn(
            "growth", lead_bars("adj_close", bars_held) / F.col("adj_close")
        ),
        key=F.col("symbol"),
        known_from=F.col("trade_date"),
        fact=F.struct("trade_date", "growth"),
    )
    cohort_keys = ["fiscal_year", "screen"]
    growth = F.col("growth")
    originals = original_filings(ratios).select("ticker", "filed_on", *cohort_keys)
    within_max_wait = F.datediff("upcoming.trade_date", "filed_on") <= max_wait_days
    outcomes = materialize(
        as_of_join(originals, holding_returns, "ticker", "filed_on").select(
            *cohort_keys,
            F.when(within_max_wait, F.col("upcoming.growth")).alias("growth"),
        )
    )
    totals = outcomes.groupBy(*cohort_keys).agg(
        F.count("*").alias("n_filings"),
        F.count(growth).alias("n_priced"),
        F.count_if(growth > 1).alias("n_gained"),
        F.avg(growth).alias("mean_growth"),
    )
    medians = exact_median(
        ranked_values(outcomes, cohort_keys, "growth"), cohort_keys, "growth"
    )
    return totals.join(
        medians.withColumnRenamed("median", "median_growth"), cohort_keys, "left"
    )


def filing_sentiment_shift(
    ratios: DataFrame, daily_sentiment: DataFrame, n_days: int = 7
) -> DataFrame:
    """Compute post counts and net sentiment for the `n_days` before and after each filing.

    The "after" period includes the filing date. Each filing date is exploded into a fixed list of
    dates, which turns the range join into an equi-join.
    """
    join_keys = ["ticker", "filed_on"]
    filings = ratios.filter(has_filing_keys()).select("filing_id", *join_keys, "screen")
    date_range = F.sequence(
        F.date_sub("filed_on", n_days), F.date_add("filed_on", n_days - 1)
    )
    window_days = (
        filings.select(*join_keys)
        .distinct()
        .withColumns(
            {"cashtag": to_cashtag("ticker"), "post_day": F.explode(date_range)}
        )
    )

    def build_period_aggs(period: str, in_period: Column) -> list[Column]:
        n_posts = sum_where(F.col("n_posts"), in_period)
        net_count = sum_where(F.col("n_positive") - F.col("n_negative"), in_period)
        return [
            n_posts.alias(f"n_{period}"),
            F.try_divide(net_count, n_posts).alias(f"net_{period}"),
        ]

    is_before = F.col("post_day") < F.col("filed_on")
    shifts = (
        window_days.join(daily_sentiment, ["cashtag", "post_day"])
        .groupBy(*join_keys)
        .agg(
            *build_period_aggs("before", is_before),
            *build_period_aggs("after", ~is_before),
        )
    )
    joined = salted_join(filings, shifts, join_keys, spread_by=["filing_id"])
    return joined.select(
        *filings.columns, "n_before", "n_after", "net_before", "net_after"
    )
