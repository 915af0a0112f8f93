"""Jobs that screen filings and maintain their amendment history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.parsing import parse_symbol
from marketlens.functions.ratios import DISTRESSED, HEALTHY, NEITHER, RATIOS
from marketlens.operators import filings as filing_ops
from marketlens.operators.filings import COMPANY_YEAR, FILING_ORDER
from marketlens.session import materialize, materialize_with_metric
from marketlens.sources.provider_files import (
    MALFORMED,
    filing_company,
    is_filing_file,
    parse_filing_lines,
)
from marketlens.sources.sinks import (
    require_new_paths,
    quarantine_bad_rows,
    write_csv,
    write_csv_folders,
    write_task_count,
)
from marketlens.sources.stored_table import AppendOnlyTable, Change, PartitionedTable
from marketlens.sources.tables import SCHEMAS, read_parquet
from marketlens.sources.text_files import list_files, read_lines

_VERSION_SCHEMA = """
    filing_id bigint, ticker string, fiscal_year int, version_no int, filed_on date, valid_to date,
    is_current boolean, screen string, screen_changed boolean"""


def validate_filing_files(lines: DataFrame, output: str) -> DataFrame:
    """Parse annual filing lines and quarantine malformed ones under `output/malformed`."""
    parsed = parse_filing_lines(lines)
    return quarantine_bad_rows(
        parsed, F.col("status") == MALFORMED, f"{output}/malformed"
    ).drop("bad_line")


def write_screens(ratios: DataFrame, output: str) -> DataFrame:
    """Write the `distressed` and `healthy` lists as headerless CSV and return the written rows."""
    require_new_paths(
        ratios.sparkSession, f"{output}/{DISTRESSED}", f"{output}/{HEALTHY}"
    )
    screened = materialize(filing_ops.filter_screened(ratios))
    distressed, healthy = (
        write_csv(screened.filter(F.col("screen") == screen), f"{output}/{screen}")
        for screen in (DISTRESSED, HEALTHY)
    )
    return distressed.unionByName(healthy)


def run_screens(
    spark: SparkSession, source: str, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Run `write_screens` on a Parquet filings table or a directory of CSV files with headers.

    CSV rows have no ID, so their `filing_id` is a hash of the file name and line number.
    """
    if file_format == "parquet":
        ratios = filing_ops.financial_ratios(
            read_parquet(spark, source, SCHEMAS["filings"])
        )
    elif file_format == "csv":
        lines = validate_filing_files(
            read_lines(spark, source, is_filing_file()), output
        )
        with_ids = lines.withColumn("filing_id", F.xxhash64("file_name", "line_no"))
        ratios = filing_ops.with_ratios(with_ids)
    else:
        raise ValueError(f"Filings come as parquet or csv, not {file_format!r}")
    return write_screens(ratios, output)


def write_company_screens(files: DataFrame, lines: DataFrame, output: str) -> DataFrame:
    """Write distressed and healthy rows as CSV, partitioned as `output/company=NAME/screen=SCREEN`.

    Each annual filing file represents one company, and each line is screened independently.
    Returns total and per-outcome line counts for each `file_name` in `files`.
    """
    require_new_paths(files.sparkSession, output)
    outcome = F.when(F.col("status") == MALFORMED, MALFORMED).otherwise(F.col("screen"))
    classified = filing_ops.with_ratios(parse_filing_lines(lines)).withColumn(
        "screen", outcome
    )
    passes_screen = F.col("screen").isin(DISTRESSED, HEALTHY)
    partition_cols = ["company", "screen"]
    results, n_tasks = materialize_with_metric(
        classified.select(*RATIOS, "ticker", filing_company(), "screen", "line_no"),
        write_task_count(partition_cols, passes_screen),
    )
    stored = write_csv_folders(
        results.filter(passes_screen), output, partition_cols, "line_no", n_tasks
    )

    companies = files.filter(is_filing_file()).select(filing_company(), F.lit(None))
    outcomes = (
        stored.select(partition_cols)
        .union(results.filter(~passes_screen).select(partition_cols))
        .union(companies)
    )
    counts = [
        F.count_if(F.col("screen") == name).alias(f"n_{name}")
        for name in (MALFORMED, DISTRESSED, HEALTHY, NEITHER)
    ]
    return outcomes.groupBy("company").agg(F.count("screen").alias("n_lines"), *counts)


def run_company_screens(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Run `write_company_screens` on a directory of CSV files with headers."""
    lines = read_lines(spark, input_dir, is_filing_file())
    return write_company_screens(list_files(spark, input_dir), lines, output)


class FilingHistory:
    """Filing history tables: `versions`, and `unplaced` for rows missing a ticker, year or date."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        partition_spec = {"fiscal_year": "{}"}
        self.versions = PartitionedTable(
            spark, f"{base_dir}/versions", _VERSION_SCHEMA, partition_spec
        )
        self.unplaced = AppendOnlyTable(
            spark, f"{base_dir}/unplaced", SCHEMAS["filings"]
        )

    def merge_load(self, change_id: Change, filings: DataFrame) -> None:
        """Merge a batch of filings and recompute versions for the affected company-years.

        Batches may arrive in any order.
        """
        has_ticker = parse_symbol(F.col("ticker")).isNotNull()
        self.unplaced.append(
            change_id, filings.filter(~(has_ticker & filing_ops.has_filing_keys()))
        )
        valid_filings = filing_ops.compute_filing_ratios(filings).filter(
            filing_ops.has_filing_keys()
        )
        incoming = valid_filings.select(*COMPANY_YEAR, *FILING_ORDER, "screen")
        self.versions.merge(
            change_id, incoming, ("fiscal_year", "ticker"), _merge_filing_versions
        )


def _merge_filing_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    combined = stored.select(incoming.columns).unionByName(incoming)
    return filing_ops.filing_versions(combined.distinct())
