"""Test parsing of provider CSV files, each with its own header and dialect."""

import csv
import re
from datetime import date

import pytest

from marketlens.jobs.prices import validate_price_files
from marketlens.plans.filings.queries import read_filing_files
from marketlens.sources.provider_files import FILING_HEADERS, is_price_file
from marketlens.sources.text_files import read_lines, split_into_lines
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import read_table_rows, table, write_table

# Synthetic test files that are deliberately malformed.
FILES = {
    "A.csv": '\ufeffClose,"Date",Note,Symbol,Close\r\n5,2017-05-01,"x, ""y""",a,6\r\n\r\n7,20\r\n',
    "b c+.csv": 'Date,Close\n2017-05-01,"8"\nDate,Close\n2017-05-02,9"\n',
    "BROKEN.csv": '"Date,Close\n2017-05-01,1',
    "EMPTY.csv": "",
    "HEADER.csv": "Date,Close\n",
    "LOUD.CSV": "Date,Close\n2017-05-01,1\n",
    "A_fundamentals.csv": "Ticker Symbol\nA\n",
}
PARSED = [
    ("A.csv", 2, "ok", "A", date(2017, 5, 1), 5),
    ("A.csv", 4, "malformed", None, None, None),
    ("BROKEN.csv", 2, "malformed", None, None, None),
    ("b c+.csv", 2, "ok", "B C+", date(2017, 5, 1), 8),
    ("b c+.csv", 3, "rejected", "B C+", None, None),
    ("b c+.csv", 4, "malformed", None, None, None),
]


@pytest.fixture(params=["table", "folder"])
def lines(request, spark, tmp_path):
    if request.param == "table":
        return split_into_lines(table(spark, "csv_files", FILES.items()))
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    return read_lines(spark, str(tmp_path), is_price_file())


def test_each_price_file_is_parsed_with_its_own_header(spark, lines, output):
    parsed_df = validate_price_files(lines, output)
    columns = ["file_name", "line_no", "status", "symbol", "trade_date", "close_price"]
    assert to_sorted_rows(parsed_df, *columns) == PARSED
    assert to_sorted_rows(
        spark.read.parquet(f"{output}/rejected"), *columns[:2], "bad_line"
    ) == [
        ("A.csv", 4, "7,20"),
        ("BROKEN.csv", 2, "2017-05-01,1"),
        ("b c+.csv", 3, "Date,Close"),
        ("b c+.csv", 4, '2017-05-02,9"'),
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, set_conf, tmp_path):
    set_conf("spark.sql.files.maxPartitionBytes", 700)
    for name in ("one", "two"):
        (tmp_path / name).write_text("".join(f"{name} {n}\n" for n in range(1, 501)))
    actual = to_sorted_rows(read_lines(spark, str(tmp_path)))
    assert actual == [
        (name, n, f"{name} {n}", f"{name} 1")
        for name in ("one", "two")
        for n in range(1, 501)
    ]


def _parse_csv_fields(line):
    field_re = r'(?:"(?:[^"]|"")*"|[^,"]*)'
    return (
        next(csv.reader([line]))
        if re.fullmatch(f"{field_re}(?:,{field_re})*", line)
        else None
    )


def _parse_filing_line(header, line):
    columns = _parse_csv_fields(header)
    fields = _parse_csv_fields(line)
    if columns is None or fields is None or len(columns) != len(fields):
        return "malformed", *[None] * len(FILING_HEADERS)
    ticker, year, *raw_amounts = (
        fields[columns.index(name)].strip(" ") if name in columns else ""
        for name in FILING_HEADERS.values()
    )
    number_re = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    amounts = [
        float(text) if re.fullmatch(number_re, text) else None for text in raw_amounts
    ]
    status = "ok" if ticker and None not in amounts else "incomplete"
    fiscal_year = int(year) if re.fullmatch(r"\d{4}", year) else None
    return status, ticker.upper() or None, fiscal_year, *amounts


def test_filing_parsing_matches_reference_csv_reader(spark, small_data, tmp_path):
    files = [tuple(row.values()) for row in read_table_rows(small_data, "csv_files")]
    files.append(
        (
            "ODD_fundamentals.csv",
            'Total Equity,Fiscal Year\n"4,310",15\n1e3, 2015 \n"1,2',
        )
    )
    write_table(tmp_path, "csv_files", files)
    expected = []
    for name, text in files:
        header, *lines = re.split(r"\r?\n", text.removeprefix("\ufeff"))
        if name.endswith("_fundamentals.csv"):
            numbered_lines = enumerate(lines, start=2)
            expected += [
                (name, n, *_parse_filing_line(header, line))
                for n, line in numbered_lines
                if line
            ]
    assert_same_rows(read_filing_files(spark, str(tmp_path)), expected)
