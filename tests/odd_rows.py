"""A copy of the sample tables with edge-case rows added."""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from pathlib import Path

from marketlens.sources.tables import SCHEMAS
from tests.samples import (
    make_delivery,
    entry,
    filing,
    make_price_row,
    make_price_series,
    read_table_rows,
    write_table,
)

# Non-nullable columns per table. The first entry is the ID column, or None if there is none.
_NON_NULL_COLUMNS = {
    "price_rows": [None, "fetched_at"],
    "filings": ["filing_id"],
    "saved_models": ["model_id", "symbol", "saved_at"],
    "post_archive": ["entry_id", "post_id"],
    "post_stream": ["delivery_id", "post_id", "received_at"],
}

# Synthetic post texts with control characters and other noise.
_EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "GAIN!!  #gain... (Gain) «loss» don't",
    "line\nbreak tab\there zero\u200bwidth \x07bell",
    "Größe ПРИБЫЛЬ 📈📈📈📈 ....",
    "gain " * 3000 + "crash " * 3001,
]


def _build_edge_case_rows(cashtag: str) -> dict[str, list[dict]]:
    symbol = cashtag.removeprefix("$")
    amounts = (50, 80, 100, 300, 100, 30)
    return {
        "watchlist": [
            {"cashtag": cashtag},
            {"cashtag": cashtag.lower()},
            {"cashtag": ""},
        ],
        "price_rows": [
            *make_price_series("FLAT", [50] * 30),
            *make_price_series(' a,"b ', range(90, 120)),
            *make_price_series("SHORT", [5] * 11),
            make_price_row("SPLIT", 0, 10, adj_close="5"),
            make_price_row("SPLIT", 1, 5),
            make_price_row("NOCLOSE", 0, 5, close_price="NaN"),
            make_price_row("FLAT", 3, 50, volume="1e15", high_price="-1"),
            make_price_row("FLAT", 4, 50, trade_date="2016-02-30"),
        ],
        "filings": [
            filing(1, symbol, amounts, filed_on=date(2017, 5, 3)),
            filing(1, symbol, amounts, filed_on=date(2017, 5, 3)),
            filing(
                2, symbol.lower(), ("-0", 0, 5, 0, -1, "(3)"), filed_on=date(2017, 5, 3)
            ),
            filing(3, " ", amounts),
        ],
        "saved_models": [
            (1, "FLAT", datetime(2016, 1, 20), [0.1] * 11, 1.0),
            (2, 'A,"B', datetime(2016, 1, 20), [0.1] * 11, 1.0),
            (3, 'A,"B', datetime(2016, 1, 22), [math.nan] * 11, 0.0),
        ],
        "post_archive": [
            *[
                entry(i, text, cashtag=cashtag, sentiment="positive")
                for i, text in enumerate(_EDGE_CASE_TEXTS)
            ],
            entry(
                20, "empty cashtag", cashtag="", sentiment="negative", retweet_count=-5
            ),
            entry(21, latitude=-0.5, longitude=180.0, hashtags=["Up", "UP", "", None]),
            entry(22, latitude=math.nan, longitude=1.0),
            entry(23, cashtag=cashtag, created_at="Wed May 10 23:30:00 -0100 2017"),
            *[entry(30 + i, post_id=30, cashtag=f"$MANY{i}") for i in range(300)],
        ],
        "post_stream": [
            *[
                make_delivery(i, text and f"{cashtag.lower()} {text}")
                for i, text in enumerate(_EDGE_CASE_TEXTS)
            ],
            make_delivery(
                20, f"{cashtag}X {cashtag}_ x{cashtag}", minute=-6000, delay=9000
            ),
            make_delivery(21, f"{cashtag} crash", minute=90, delay=-3, post_id=20),
        ],
    }


def _make_corrupted_copies(
    rows: list[dict], non_null_columns: list, rng: random.Random
) -> list[dict]:
    """Copy a sample of rows, nulling one value in each and replacing another with a random row's."""
    id_column = non_null_columns[0]
    nullable_columns = [column for column in rows[0] if column not in non_null_columns]
    copies = []
    for row in rng.sample(rows, len(rows) // 5):
        null_column, replaced_column = rng.sample(nullable_columns, 2)
        id_override = (
            {id_column: -row[id_column] * 1000 - len(copies)} if id_column else {}
        )
        copies.append(
            row
            | {null_column: None, replaced_column: rng.choice(rows)[replaced_column]}
            | id_override
        )
    return copies


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> str:
    rng = random.Random(0)
    edge_case_rows = _build_edge_case_rows(
        min(row["cashtag"] for row in read_table_rows(sample_dir, "watchlist"))
    )
    for name in SCHEMAS:
        rows = read_table_rows(sample_dir, name)
        corrupted_rows = (
            _make_corrupted_copies(rows, _NON_NULL_COLUMNS[name], rng)
            if name in _NON_NULL_COLUMNS
            else []
        )
        write_table(
            output_dir, name, [*rows, *corrupted_rows, *edge_case_rows.get(name, [])]
        )
    return str(output_dir)
