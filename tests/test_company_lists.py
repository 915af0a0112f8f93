"""Tests for how per-company screen writes are distributed across tasks. All figures are synthetic."""

from collections import Counter
from pathlib import Path

from marketlens.jobs.filings import run_company_screens, write_company_screens
from marketlens.sources import sinks
from marketlens.sources.provider_files import FILING_HEADERS
from marketlens.sources.text_files import split_into_lines
from tests.comparing import read_part_file_lines, to_sorted_rows
from tests.samples import table

HEADER = ",".join(FILING_HEADERS.values())
HEALTHY = "a,2015,2,2,1,1,1,2"
DISTRESSED = ",,1,1,2,4,1,1"
NEITHER = ",,,,,,,"


def make_fundamentals_csv(company, *lines):
    return f"{company}_fundamentals.csv", "\n".join([HEADER, *lines])


def screen(spark, files, output):
    files = table(spark, "csv_files", files)
    return to_sorted_rows(write_company_screens(files, split_into_lines(files), output))


def count_files_by_task(output_dir):
    return Counter(file.name.split("-")[1] for file in Path(output_dir).rglob("part-*"))


def test_task_count_scales_with_companies_with_one_file_each(
    spark, output, monkeypatch
):
    monkeypatch.setattr(sinks, "n_cores", lambda spark: 1)
    files = [make_fundamentals_csv(f"C{n}", HEALTHY, HEALTHY) for n in range(300)]
    assert len(screen(spark, files, output)) == 300
    files_per_task = count_files_by_task(output)
    assert files_per_task.total() == 300 and max(files_per_task.values()) < 150


def test_large_partition_is_written_by_multiple_tasks(spark, output, monkeypatch):
    monkeypatch.setattr(sinks, "n_cores", lambda spark: 1)
    counts = screen(spark, [make_fundamentals_csv("BIG", *[HEALTHY] * 210_000)], output)
    assert counts == [("BIG", 210_000, 0, 0, 210_000, 0)]
    assert (
        read_part_file_lines(f"{output}/company=BIG/screen=healthy")
        == ["2.0,2.0,1.0,2.0,A"] * 210_000
    )
    assert len(count_files_by_task(output)) > 1


def test_handles_null_and_duplicate_files(spark, output):
    duplicate_files = [
        make_fundamentals_csv("A", HEALTHY, DISTRESSED, "", NEITHER, '"')
    ] * 2
    files = [
        *duplicate_files,
        ("B_fundamentals.csv", None),
        (None, duplicate_files[0][1]),
    ]
    assert screen(spark, files, output) == [("A", 8, 2, 2, 2, 2), ("B", 0, 0, 0, 0, 0)]
    assert (
        read_part_file_lines(f"{output}/company=A/screen=distressed")
        == ["0.5,0.5,4.0,0.25,"] * 2
    )


def test_handles_input_with_no_rows_to_write(spark, tmp_path):
    assert screen(spark, [], f"{tmp_path}/none") == []
    assert screen(
        spark, [make_fundamentals_csv("A", NEITHER)], f"{tmp_path}/neither"
    ) == [("A", 1, 0, 0, 0, 1)]

    (tmp_path / "drop").mkdir()
    assert (
        to_sorted_rows(
            run_company_screens(spark, f"{tmp_path}/drop", f"{tmp_path}/empty")
        )
        == []
    )
    (tmp_path / "drop" / "A_fundamentals.csv").write_text(HEADER)
    counts = run_company_screens(spark, f"{tmp_path}/drop", f"{tmp_path}/header")
    assert to_sorted_rows(counts) == [("A", 0, 0, 0, 0, 0)]
