"""A provider's drop folder of headered CSV files: `SYMBOL.csv` and `SYMBOL_fundamentals.csv`.

Spark's CSV reader binds every file to one column order and has no line numbers. These files each
have their own order, and a bad line must be traceable, so fields are bound per file by name here.
The inputs are numbered lines, as `text_files` gives them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.parsing import parse_amount, parse_symbol, parse_year
from marketlens.functions.ratios import AMOUNT_COLUMNS
from marketlens.operators.bars import (
    BAR_KEY,
    BAR_VALUES,
    PriceLoadResult,
    is_valid_price_row,
    settle_bars,
    typed_price_columns,
)
from marketlens.operators.scans import with_pushdown_barrier

# Maps each column to its name in the provider's CSV header.
PRICE_HEADERS = {
    "symbol": "Symbol",
    "trade_date": "Date",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "adj_close": "Adj_Close",
    "volume": "Volume",
}
FILING_HEADERS = {
    "ticker": "Ticker Symbol",
    "fiscal_year": "Fiscal Year",
    "cash": "Cash and Cash Equivalents",
    "current_assets": "Total Current Assets",
    "current_liabilities": "Total Current Liabilities",
    "long_term_debt": "Long-Term Debt",
    "total_equity": "Total Equity",
    "net_cash_flow": "Net Cash Flow",
}

OK = "ok"
MALFORMED = "malformed"
REJECTED = "rejected"
INCOMPLETE = "incomplete"

# Matches a quoted or unquoted field and its trailing comma.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,"]*+),'


def is_filing_file() -> Column:
    """Return whether `file_name` is an annual filings file."""
    return F.col("file_name").endswith("_fundamentals.csv")


def filing_company() -> Column:
    """Extract `company` from the name of an annual filings file."""
    return F.regexp_replace("file_name", r"_fundamentals\.csv\z", "").alias("company")


def is_price_file() -> Column:
    """Return whether `file_name` is a daily price file."""
    return F.col("file_name").endswith(".csv") & ~is_filing_file()


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    unquoted_fields = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(_CSV_FIELD_PATTERN), 1),
        lambda field: F.replace(
            F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        ),
    )
    simple_split = F.when(~line.contains('"'), F.split(line, ","))
    return simple_split.when(
        terminated_line.rlike(rf"\A(?:{_CSV_FIELD_PATTERN})*+\z"), unquoted_fields
    )


def extract_columns_by_header(
    lines: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    """Extract the requested string columns from each data line; all are null if `malformed`."""
    split_df = lines.filter((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "file_name",
        "line_no",
        "line",
        split_csv_fields(F.col("header")).alias("names"),
        split_csv_fields(F.col("line")).alias("fields"),
    )
    is_well_formed = F.coalesce(
        F.array_size("names") == F.array_size("fields"), F.lit(False)
    )
    value_columns = [
        F.when(
            is_well_formed, F.get("fields", F.array_position("names", header) - 1)
        ).alias(column)
        for column, header in headers.items()
    ]
    return split_df.select(
        "*", (~is_well_formed).alias("malformed"), *value_columns
    ).drop("fields")


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line of the price files into a typed row with a `status`.

    If a file has no symbol column, the symbol is taken from the file name.
    """
    raw_df = extract_columns_by_header(lines.filter(is_price_file()), PRICE_HEADERS)
    lacks_symbol_column = ~F.col("malformed") & ~F.array_contains(
        "names", PRICE_HEADERS["symbol"]
    )
    file_stem = F.regexp_replace("file_name", r"\.csv\z", "")
    symbol = F.when(lacks_symbol_column, file_stem).otherwise(F.col("symbol"))
    typed_df = raw_df.withColumn("symbol", symbol).withColumns(typed_price_columns())
    status = (
        F.when(F.col("malformed"), MALFORMED)
        .when(is_valid_price_row(), OK)
        .otherwise(REJECTED)
    )
    return _with_status(typed_df, status, PRICE_HEADERS)


def parse_filing_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line of the annual filings files into a typed row with a `status`."""
    typed_df = extract_columns_by_header(
        lines.filter(is_filing_file()), FILING_HEADERS
    ).withColumns(
        {
            "ticker": parse_symbol(F.col("ticker")),
            "fiscal_year": parse_year(F.col("fiscal_year")),
            **{column: parse_amount(F.col(column)) for column in AMOUNT_COLUMNS},
        }
    )
    is_incomplete = F.col("ticker").isNull() | F.exists(
        F.array(*AMOUNT_COLUMNS), F.isnull
    )
    status = (
        F.when(F.col("malformed"), MALFORMED)
        .when(is_incomplete, INCOMPLETE)
        .otherwise(OK)
    )
    return _with_status(typed_df, status, FILING_HEADERS)


def _with_status(
    typed_df: DataFrame, status: Column, columns: Iterable[str]
) -> DataFrame:
    """Add `status`, keeping the raw text as `bad_line` only for lines that fail validation."""
    lines = typed_df.select(
        "file_name", "line_no", status.alias("status"), *columns, "line"
    )
    bad_line = F.when(F.col("status") != OK, F.col("line"))
    return (
        with_pushdown_barrier(lines, "status", *columns)
        .withColumn("bad_line", bad_line)
        .drop("line")
    )


def validate_price_lines(parsed_df: DataFrame) -> PriceLoadResult:
    """Split parsed lines into bars and rejects, ranking a day's lines by value, not file order."""
    is_ok = F.col("status") == OK
    valid_df = parsed_df.filter(is_ok).withColumn(
        "fetched_at", F.lit(None).cast("timestamp")
    )
    return PriceLoadResult(settle_bars(valid_df), parsed_df.filter(~is_ok))


def latest_price_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the last valid line per symbol and day, ordered by file name and line number."""
    latest_bar = F.max_by(F.struct(*BAR_VALUES), F.struct("file_name", "line_no"))
    daily_bars = (
        parsed_df.filter(F.col("status") == OK)
        .groupBy(*BAR_KEY)
        .agg(latest_bar.alias("bar"))
    )
    return daily_bars.select(*BAR_KEY, "bar.*")
