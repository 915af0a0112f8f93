"""Financial ratios and the distressed and healthy screens based on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_COLUMNS = (
    "cash",
    "current_assets",
    "current_liabilities",
    "long_term_debt",
    "total_equity",
    "net_cash_flow",
)

# Maps each ratio to its numerator and denominator columns.
RATIOS = {
    "cash_ratio": ("cash", "current_liabilities"),
    "current_ratio": ("current_assets", "current_liabilities"),
    "debt_ratio": ("long_term_debt", "total_equity"),
    "cash_flow_to_debt": ("net_cash_flow", "long_term_debt"),
}

# For these ratios, a value of at least 1 means the company can cover its obligations.
COVERAGE_RATIOS = ("cash_ratio", "current_ratio", "cash_flow_to_debt")
COVERAGE_THRESHOLD = 1
DEBT_TO_EQUITY_THRESHOLD = 2

DISTRESSED = "distressed"
HEALTHY = "healthy"
NEITHER = "neither"


def ratio_columns() -> list[Column]:
    """Return one column per ratio. A null amount or zero denominator yields null."""
    return [F.try_divide(*operands).alias(name) for name, operands in RATIOS.items()]


def is_distressed() -> Column:
    """Check for high debt-to-equity with every coverage ratio below the threshold."""
    condition = F.col("debt_ratio") >= DEBT_TO_EQUITY_THRESHOLD
    for name in COVERAGE_RATIOS:
        condition &= F.col(name) < COVERAGE_THRESHOLD
    return condition


def is_healthy() -> Column:
    """Check for low debt-to-equity with every coverage ratio at or above the threshold.

    A negative debt ratio caused by negative equity does not count as low debt.
    """
    condition = (F.col("debt_ratio") >= 0) & (
        F.col("debt_ratio") < DEBT_TO_EQUITY_THRESHOLD
    )
    for name in COVERAGE_RATIOS:
        condition &= F.col(name) >= COVERAGE_THRESHOLD
    return condition


def screen_name() -> Column:
    """Classify a row as distressed, healthy or neither. Any null ratio yields neither."""
    return (
        F.when(is_distressed(), DISTRESSED)
        .when(is_healthy(), HEALTHY)
        .otherwise(NEITHER)
    )
