"""Input table schemas and a Parquet reader that enforces them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "price_rows": """
        symbol string, trade_date string, open_price string, high_price string, low_price string,
        close_price string, adj_close string, volume string, fetched_at timestamp""",
    "csv_files": "file_name string, file_text string",
    "filings": """
        filing_id bigint, ticker string, fiscal_year int, filed_on date, cash string,
        current_assets string, current_liabilities string, long_term_debt string,
        total_equity string, net_cash_flow string""",
    "saved_models": """
        model_id bigint, symbol string, saved_at timestamp, weights array<double>,
        intercept double""",
    "post_archive": """
        entry_id bigint, post_id bigint, cashtag string, created_at string, author string,
        title string, retweet_count bigint, sentiment string, latitude double, longitude double,
        hashtags array<string>""",
    "post_stream": """
        delivery_id bigint, received_at timestamp, post_id bigint, created_at string,
        post_text string, retweet_count bigint, author struct<screen_name: string>,
        geo struct<latitude: double, longitude: double>,
        entities struct<hashtags: array<struct<tag_text: string>>>""",
    "post_dumps": "line_id bigint, payload string",
    "watchlist": "cashtag string",
    "stop_words": "line_bytes binary",
    "lexicon": "word string, score int",
    "language_profiles": "lang string, words array<string>",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, path: str, missing_columns: Iterable[str]) -> None:
        super().__init__(
            f"{path} lacks the column(s) {', '.join(sorted(missing_columns))}"
        )


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory under `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, schema: str, optional_columns: Iterable[str] = ()
) -> DataFrame:
    """Read Parquet with an explicit schema.

    Spark would fill a missing column with nulls, which looks like dirty data and yields an empty
    report. Raise `MissingColumnsError` instead, unless the column is in `optional_columns`.
    """
    expected_schema = StructType.fromDDL(schema)
    missing_columns = (
        set(expected_schema.names)
        - set(optional_columns)
        - set(spark.read.parquet(path).columns)
    )
    if missing_columns:
        raise MissingColumnsError(path, missing_columns)
    return spark.read.schema(expected_schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from `data_dir`."""
    return read_parquet(spark, table_path(data_dir, table_name), SCHEMAS[table_name])
