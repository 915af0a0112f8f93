"""Builders for small test tables. All names, prices and posts in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.sources.tables import SCHEMAS, table_path
from tests.comparing import records

FIRST_DAY = date(2016, 1, 1)
NOON = datetime(2017, 5, 2, 12)

# A short price series that several tests use with hand-calculated indicator values.
CLOSES = [
    95,
    96,
    97,
    96,
    98,
    97,
    96,
    95,
    96,
    97,
    98,
    99,
    101,
    101,
    100,
    94,
    93,
    95,
    104,
    102,
]


def create_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema or input table name. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def table(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_table(data_dir: Path | str, name: str, rows: Iterable[dict | tuple]) -> str:
    path = table_path(str(data_dir), name)
    pq.write_table(create_arrow_table(name, rows), path)
    return path


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return records(pq.read_table(table_path(data_dir, name)))


def day(number: int) -> date:
    return FIRST_DAY + timedelta(number)


def make_price_row(symbol: str | None, number: int, close: float, **overrides) -> dict:
    """Build a raw price row for day offset `number`, with high/low at close +/- 1, fetched at 22:00."""
    return {
        "symbol": symbol,
        "trade_date": day(number).isoformat(),
        "open_price": str(close),
        "high_price": str(close + 1),
        "low_price": str(close - 1),
        "close_price": str(close),
        "adj_close": str(close),
        "volume": str(100 * (number + 1)),
        "fetched_at": datetime.combine(day(number), time(22)),
    } | overrides


def make_price_series(symbol: str, closes: Sequence[float]) -> list[dict]:
    return [
        make_price_row(symbol, day_offset, close)
        for day_offset, close in enumerate(closes)
    ]


def random_walk(n_steps: int, seed: int) -> list[float]:
    log_returns = np.random.default_rng(seed).normal(0, 0.02, n_steps)
    return (50 * np.exp(log_returns.cumsum())).round(2).tolist()


def format_post_time(timestamp: datetime) -> str:
    return f"{timestamp:%a %b %d %H:%M:%S} +0000 {timestamp.year}"


def entry(entry_id: int, title: str | None = "", **overrides) -> dict:
    return {
        "entry_id": entry_id,
        "post_id": entry_id,
        "cashtag": "$AAA",
        "created_at": format_post_time(NOON),
        "author": "someone",
        "title": title,
        "retweet_count": 0,
        "sentiment": "neutral",
    } | overrides


def make_delivery(
    delivery_id: int, text: str | None, minute: float = 0, delay: float = 0, **overrides
):
    """Build a delivery of a post created `minute` minutes after noon and received `delay` minutes later."""
    created_at = NOON + timedelta(minutes=minute)
    return {
        "delivery_id": delivery_id,
        "received_at": created_at + timedelta(minutes=delay),
        "post_id": delivery_id,
        "created_at": format_post_time(created_at),
        "post_text": text,
        "retweet_count": 0,
    } | overrides


def filing(filing_id: int, ticker: str | None, amounts: Sequence, **overrides) -> dict:
    amount_columns = "cash current_assets current_liabilities long_term_debt total_equity net_cash_flow"
    return {
        "filing_id": filing_id,
        "ticker": ticker,
        "fiscal_year": 2015,
        "filed_on": FIRST_DAY,
        **{
            column: str(amount)
            for column, amount in zip(amount_columns.split(), amounts)
        },
    } | overrides
