"""Tests for financial ratios, screens and filing amendment history."""

import pytest

from marketlens.functions.ratios import RATIOS
from marketlens.jobs.filings import FilingHistory, run_screens
from marketlens.operators.filings import filing_versions, financial_ratios
from marketlens.sources.provider_files import FILING_HEADERS
from marketlens.sources.stored_table import Change
from tests.comparing import assert_same_rows, read_part_file_lines, to_sorted_rows
from tests.samples import day, filing, table

AMOUNTS = {
    "BAD": (50, 80, 100, 300, 100, 30),
    "EDGE": (99, 99, 100, 200, 100, 199),
    "GOOD": (150, 300, 100, 50, 100, 75),
    "NEGEQ": (150, 300, 100, 50, -100, 75),
    "NODEBT": (150, 300, 100, 0, 100, 75),
    "ONE": (100, 100, 100, 200, 100, 20),
}


def test_screens_classify_boundary_values(spark):
    filings = [
        filing(filing_id, *company) for filing_id, company in enumerate(AMOUNTS.items())
    ]
    ratios = financial_ratios(table(spark, "filings", filings * 2))
    assert to_sorted_rows(ratios, "ticker", *RATIOS, "screen") == [
        ("BAD", 0.5, 0.8, 3, 0.1, "distressed"),
        ("EDGE", 0.99, 0.99, 2, 0.995, "distressed"),
        ("GOOD", 1.5, 3, 0.5, 1.5, "healthy"),
        ("NEGEQ", 1.5, 3, -0.5, 1.5, "neither"),
        ("NODEBT", 1.5, 3, 0, None, "neither"),
        ("ONE", 1, 1, 2, 0.1, "neither"),
    ]


def test_screens_from_csv_write_two_headerless_outputs(spark, tmp_path, output):
    source = tmp_path / "source"
    source.mkdir()
    for ticker in ("BAD", "GOOD", "ONE"):
        lines = [
            FILING_HEADERS.values(),
            [ticker, "2015", *map(str, AMOUNTS[ticker])],
            ["cut off"],
        ]
        (source / f"{ticker}_fundamentals.csv").write_text(
            "\n".join(map(",".join, lines))
        )

    run_screens(spark, str(source), output, "csv")

    screen_outputs = [
        read_part_file_lines(f"{output}/{screen}")
        for screen in ("distressed", "healthy")
    ]
    assert [[line.partition(",")[2] for line in lines] for lines in screen_outputs] == [
        ["2015,distressed,0.5,0.8,3.0,0.1,BAD"],
        ["2015,healthy,1.5,3.0,0.5,1.5,GOOD"],
    ]
    malformed = spark.read.parquet(f"{output}/malformed")
    assert to_sorted_rows(malformed, "line_no", "bad_line") == [(3, "cut off")] * 3
    with pytest.raises(FileExistsError):
        run_screens(spark, str(source), output, "csv")


def test_history_merges_late_and_duplicate_filings(spark, output):
    original = filing(7, "a", AMOUNTS["GOOD"], filed_on=day(1))
    same_day = filing(8, "A", AMOUNTS["GOOD"], filed_on=day(1))
    amendment = filing(3, "A", AMOUNTS["BAD"], filed_on=day(9))
    other_ticker = filing(1, "B", AMOUNTS["ONE"])
    blank_ticker = filing(2, " ", AMOUNTS["ONE"])
    loads = [
        [amendment, other_ticker],
        [original, original, blank_ticker],
        [same_day, amendment],
    ]

    for load_index in (0, 1, 1, 2):
        history = FilingHistory(spark, output)
        history.merge_load(
            Change(f"load {load_index}"), table(spark, "filings", loads[load_index])
        )

    versions = history.versions.read()
    assert to_sorted_rows(
        versions, "ticker", "version_no", "filing_id", "valid_to", "screen_changed"
    ) == [
        ("A", 1, 7, day(1), False),
        ("A", 2, 8, day(9), False),
        ("A", 3, 3, None, True),
        ("B", 1, 1, None, False),
    ]
    all_filings = table(spark, "filings", [row for load in loads for row in load])
    assert_same_rows(versions, filing_versions(financial_ratios(all_filings)))
    assert to_sorted_rows(history.unplaced.read(), "filing_id") == [(2,)]
