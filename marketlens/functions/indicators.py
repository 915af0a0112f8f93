"""Technical indicators as window expressions over a table of bars.

Periods are measured in bars, not calendar days, and include the current bar. Input must be
deduplicated to one bar per symbol and day. This bounds each window partition at about 250 rows per
year, regardless of the symbol's raw row count.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Default lookback period for each indicator.
MOMENTUM_PERIOD = 10
SMA_PERIOD = 10
STOCHASTIC_PERIOD = 5
RSI_PERIOD = 9


def symbol_window() -> WindowSpec:
    """Return a per-symbol window ordered by date. Derived windows share one shuffle and sort."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def global_date_window() -> WindowSpec:
    """Return an unpartitioned window ordered by date. Use only on tables with one row per date."""
    return Window.orderBy("trade_date")


def rolling_window(n: int) -> WindowSpec:
    """Return a window over the current bar and the preceding `n - 1` bars."""
    return symbol_window().rowsBetween(1 - n, Window.currentRow)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return `window` with a frame from the start of the partition to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def bar_index() -> Column:
    """Return the bar's zero-based index within its symbol."""
    return F.row_number().over(symbol_window()) - 1


def lag_bars(value: Column | str, n: int = 1) -> Column:
    """Return the value `n` bars earlier."""
    return F.lag(value, n).over(symbol_window())


def lead_bars(value: Column | str, n: int = 1) -> Column:
    """Return the value `n` bars later."""
    return F.lead(value, n).over(symbol_window())


def momentum(n: int = MOMENTUM_PERIOD) -> Column:
    """Return the close minus the close `n` bars earlier."""
    return F.col("close_price") - lag_bars("close_price", n)


def price_change() -> Column:
    """Return the close minus the previous close, or null on a symbol's first bar."""
    return momentum(1)


def daily_return() -> Column:
    """Compute the daily return, using the adjusted close to account for splits and dividends."""
    return F.col("adj_close") / lag_bars("adj_close") - 1


def lowest_low(n: int = STOCHASTIC_PERIOD) -> Column:
    """Return the minimum non-null low over the last `n` bars."""
    return F.min("low_price").over(rolling_window(n))


def highest_high(n: int = STOCHASTIC_PERIOD) -> Column:
    """Return the maximum non-null high over the last `n` bars."""
    return F.max("high_price").over(rolling_window(n))


def moving_average(n: int = SMA_PERIOD) -> Column:
    """Return the simple moving average of the last `n` closes."""
    return F.avg("close_price").over(rolling_window(n))


def ma_slope(n: int = SMA_PERIOD) -> Column:
    """Return the change in the moving average since the previous bar.

    The two averages differ only by the closes entering and leaving the window. Using just those
    gives exactly zero for a flat average; subtracting the averages would add floating-point error.
    """
    return momentum(n) / n


def stochastic_k(close: Column, low: Column, high: Column) -> Column:
    """Return %K, the close's percentage position in the low-high range; null if low equals high."""
    return F.try_divide(close - low, high - low) * 100


def is_up_day(change: Column) -> Column:
    """Check whether the price rose. Every indicator treats a flat day as a down day."""
    return change > 0


def split_up_down(value: Column, change: Column) -> tuple[Column, Column]:
    """Return `(value, 0)` on an up day and `(0, value)` otherwise."""
    is_up = is_up_day(change)
    return F.when(is_up, value).otherwise(0), F.when(is_up, 0).otherwise(value)


def rolling_up_down_sums(
    value: Column, change: Column, n: int = RSI_PERIOD
) -> tuple[Column, Column]:
    """Sum `value` separately for up days and down days over the last `n` bars."""
    up, down = split_up_down(value, change)
    window = rolling_window(n)
    return F.sum(up).over(window), F.sum(down).over(window)


def relative_strength(up_sum: Column, down_sum: Column) -> Column:
    """Return `up_sum` as a percentage of the total, or null unless `down_sum` is positive."""
    return F.when(down_sum > 0, 100 * F.try_divide(up_sum, up_sum + down_sum))


def signed_volume(volume: Column, change: Column) -> Column:
    """Return the volume, negated unless the price rose. Null volume is treated as zero."""
    shares = F.coalesce(volume, F.lit(0))
    return F.when(is_up_day(change), shares).otherwise(-shares)


def on_balance_volume(volume: Column, change: Column) -> Column:
    """Return the running total of signed volume."""
    return F.sum(signed_volume(volume, change)).over(cumulative_window(symbol_window()))
