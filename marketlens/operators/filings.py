"""Financial ratios, screens and amendment histories for annual filings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.parsing import parse_amount, parse_symbol
from marketlens.functions.ratios import (
    AMOUNT_COLUMNS,
    NEITHER,
    RATIOS,
    ratio_columns,
    screen_name,
)
from marketlens.operators.scans import with_pushdown_barrier
from marketlens.operators.skew import (
    exact_median,
    with_running_totals,
    ranked_values,
    salted_join,
)
from marketlens.session import materialize

COMPANY_YEAR = ("ticker", "fiscal_year")
FILING_ORDER = ("filed_on", "filing_id")


def with_ratios(amounts: DataFrame) -> DataFrame:
    """Replace the parsed amount columns with the four ratios and the resulting `screen`."""
    return (
        amounts.select("*", *ratio_columns())
        .drop(*AMOUNT_COLUMNS)
        .withColumn("screen", screen_name())
    )


def compute_filing_ratios(filings: DataFrame) -> DataFrame:
    """Parse the string amounts and compute each row's ratios and screen, keeping duplicates.

    Skipping deduplication saves a shuffle for callers that later select one filing per company-year.
    """
    parsed = filings.withColumns(
        {
            "ticker": parse_symbol(F.col("ticker")),
            **{col_name: parse_amount(F.col(col_name)) for col_name in AMOUNT_COLUMNS},
        }
    )
    return with_ratios(with_pushdown_barrier(parsed, *AMOUNT_COLUMNS))


def financial_ratios(filings: DataFrame) -> DataFrame:
    """Return deduplicated ratios and screens. Rows sharing a `filing_id` are exact duplicates."""
    return compute_filing_ratios(filings).distinct()


def filter_screened(ratios: DataFrame) -> DataFrame:
    """Return the filings that pass the distressed or healthy screen."""
    screened = ratios.filter(F.col("screen") != NEITHER)
    return screened.select("filing_id", "fiscal_year", "screen", *RATIOS, "ticker")


def has_filing_keys() -> Column:
    """Check that the ticker, fiscal year and filing date needed for versioning are non-null."""
    return F.expr(
        "ticker IS NOT NULL AND fiscal_year IS NOT NULL AND filed_on IS NOT NULL"
    )


def _deduplicate_company_years(
    ratios: DataFrame, agg_func: Callable[..., Column]
) -> DataFrame:
    filing = agg_func(
        F.struct(*ratios.drop(*COMPANY_YEAR).columns), F.struct(*FILING_ORDER)
    )
    deduplicated = (
        ratios.filter(has_filing_keys())
        .groupBy(*COMPANY_YEAR)
        .agg(filing.alias("filing"))
    )
    return deduplicated.select(*COMPANY_YEAR, "filing.*")


def current_filings(ratios: DataFrame) -> DataFrame:
    """Return the latest filing for each company-year, including amendments."""
    return _deduplicate_company_years(ratios, F.max_by)


def original_filings(ratios: DataFrame) -> DataFrame:
    """Return the earliest filing for each company-year, which is the one the market reacted to."""
    return _deduplicate_company_years(ratios, F.min_by)


def filing_versions(ratios: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per company-year, with version numbers and validity dates."""
    valid_filings = ratios.filter(has_filing_keys()).select(
        *COMPANY_YEAR, *FILING_ORDER, "screen"
    )
    history = with_running_totals(
        valid_filings, COMPANY_YEAR, FILING_ORDER, neighbour=["filed_on", "screen"]
    )
    screen_changed = F.coalesce(
        F.col("screen") != F.col("previous.screen"), F.lit(False)
    )
    return history.select(
        "filing_id",
        *COMPANY_YEAR,
        (F.col("before") + 1).cast("int").alias("version_no"),
        "filed_on",
        F.col("next.filed_on").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
        "screen",
        screen_changed.alias("screen_changed"),
    )


def value_at_year_offset(column: str, offset: int) -> Column:
    """Return a company's value for the next (1) or previous (-1) year, or null if it did not file.

    Evaluate this over current filings, which have one row per company-year.
    """
    window = Window.partitionBy("ticker").orderBy("fiscal_year")
    year = F.col("fiscal_year").cast("bigint")
    return F.when(
        F.lead(year, offset).over(window) == year + offset,
        F.lead(column, offset).over(window),
    )


def screen_transitions(latest_filings: DataFrame) -> DataFrame:
    """Count companies by screen transition from each fiscal year to the next."""
    transitions = latest_filings.select(
        "fiscal_year",
        F.col("screen").alias("from_screen"),
        F.coalesce(value_at_year_offset("screen", 1), F.lit("absent")).alias(
            "to_screen"
        ),
    )
    counts = transitions.groupBy(*transitions.columns).agg(
        F.count("*").alias("n_companies")
    )
    cohort_size = F.sum("n_companies").over(
        Window.partitionBy("fiscal_year", "from_screen")
    )
    return counts.withColumn("share", F.col("n_companies") / cohort_size)


def ratio_percentile_ranks(latest_filings: DataFrame) -> DataFrame:
    """Compute the exact percentile rank of each company's ratios within the fiscal year.

    All rows fall into a few years, so ranking uses a sliced scan to avoid the oversized partitions
    of a window by year.
    """
    peer_keys = ["fiscal_year", "ratio"]
    companies = materialize(latest_filings.select(*COMPANY_YEAR, *RATIOS))
    values = companies.unpivot(list(COMPANY_YEAR), list(RATIOS), "ratio", "ratio_value")
    values = values.filter(F.col("ratio_value").isNotNull())
    ranked = materialize(ranked_values(values, peer_keys, "ratio_value"))
    medians = exact_median(ranked, peer_keys, "ratio_value")
    rank_stats = salted_join(ranked, medians, peer_keys, spread_by=["ratio_value"])
    join_keys = [*peer_keys, "ratio_value"]
    joined = salted_join(
        values,
        rank_stats,
        join_keys,
        ["ticker"],
        key_counts=ranked.select(*join_keys, "count"),
    )
    return joined.select(
        *COMPANY_YEAR,
        "ratio",
        "ratio_value",
        F.col("total").alias("n_peers"),
        (F.col("before") / F.greatest(F.col("total") - 1, F.lit(1))).alias(
            "percentile"
        ),
        F.col("median").alias("peer_median"),
    )
