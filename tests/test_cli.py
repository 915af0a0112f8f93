"""End-to-end tests for each CLI command, from arguments to written output."""

from pathlib import Path

import pytest

from marketlens.cli import main
from marketlens.plans.catalog import named_queries
from marketlens.sources.stages import finished_output_path
from marketlens.sources.tables import table_path
from tests.comparing import read_part_file_lines
from tests.samples import make_delivery, read_table_rows, write_table


@pytest.mark.parametrize(
    ("command", "source", "results"),
    [
        (
            "prices",
            "price_rows",
            ["price_index", "training_table", "models", "predictions"],
        ),
        ("update", "price_rows", ["bars", "price_index", "rejected"]),
        ("screens", "filings", ["distressed", "healthy"]),
        ("ingest --tags", "post_stream", ["archive"]),
        (
            "publish --store parquet --option compression gzip --tags",
            "post_stream",
            ["records"],
        ),
        ("monitor --table sessions --tags", "post_stream", ["sessions"]),
        ("compact", "post_archive", ["attempt-000001/post_day=2017-05-02"]),
        ("reports --tags", "post_archive", ["hourly_report", "word_report"]),
        (
            "sentiment --tags",
            "post_stream",
            ["archive", "hourly_report", "word_report"],
        ),
    ],
)
def test_job_writes_results(spark, tiny_data, output, command, source, results):
    subcommand, *options = command.split()
    if "--tags" in options:
        options += [row["cashtag"] for row in read_table_rows(tiny_data, "watchlist")]
    main([subcommand, table_path(tiny_data, source), output, *options])
    for result in results:
        assert any(
            part_file.stat().st_size
            for part_file in Path(output, result).rglob("part-*")
        )


def test_reports_include_newly_ingested_posts(spark, tmp_path, output):
    (tmp_path / "feed").mkdir()
    for batch_number in (1, 2):
        # The post is synthetic.
        batch_file = Path(
            write_table(
                tmp_path, "post_stream", [make_delivery(batch_number, "$A soars")]
            )
        )
        batch_file.rename(tmp_path / "feed" / f"{batch_number}.parquet")
        main(["ingest", f"{tmp_path}/feed", f"{tmp_path}/live", "--tags", "$A"])
        main(["reports", f"{tmp_path}/live/archive", output, "--tags", "$A"])
        report_path = finished_output_path(spark, f"{output}/hourly_report")
        assert read_part_file_lines(f"{report_path}/cashtag=$A") == [
            f"positive,{batch_number},2017-05-02 12:00:00"
        ]


def test_named_query_prints_and_writes_results(spark, tiny_data, output, capsys):
    main(["query", "financial_ratios", tiny_data, "--output", output])
    assert "cash_flow_to_debt" in capsys.readouterr().out
    assert spark.read.parquet(output).count() > 0


def test_existing_output_fails_with_one_line_error(spark, tiny_data, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["query", "financial_ratios", tiny_data, "--output", str(tmp_path)])
    assert capsys.readouterr().err.startswith(f"marketlens: {tmp_path} already exists")


def test_every_query_is_listed_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == named_queries().keys()
    assert all(
        description.endswith((".", '."')) for description in descriptions.values()
    )


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    for name, query in named_queries().items():
        assert f"| `{name}` | {query.__doc__} |" in docs_text
