"""Parquet, CSV and text sinks. These writers never overwrite existing output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.session import materialize, n_cores
from marketlens.sources.folders import Folder

# Escape quotes by doubling them and preserve whitespace, so that any symbol round-trips.
_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Quoted fields may contain line breaks, so CSV files are not splittable. This caps their size.
MAX_CSV_FILE_ROWS = 1_000_000

# Target number of partition directories or rows per write task. Opening a file costs as much as
# writing a thousand rows or more, which Spark's byte-based task sizing does not account for.
FOLDERS_PER_TASK = 100
ROWS_PER_TASK = 100_000


def require_new_paths(spark: SparkSession, *paths: str) -> None:
    """Fail fast if any of the output paths already exists."""
    for path in paths:
        if Folder(spark, path).exists():
            raise FileExistsError(f"{path} already exists and will not be overwritten")


def write_parquet(rows: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """Write Parquet, optionally partitioned on `by`, and read the result back.

    Rebalancing writes one file per small partition while splitting skewed ones across tasks.
    """
    require_new_paths(rows.sparkSession, path)
    writer = rows.hint("rebalance", by).write.partitionBy(by) if by else rows.write
    writer.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def quarantine_bad_rows(rows: DataFrame, is_bad: Column, path: str) -> DataFrame:
    """Copy the bad rows to a quarantine table and return all rows, computing them only once."""
    require_new_paths(rows.sparkSession, path)
    rows = materialize(rows)
    rows.filter(is_bad).write.parquet(path)
    return rows


def write_csv(
    rows: DataFrame,
    path: str,
    sort_columns: Sequence[str] = (),
    partition_output: bool = False,
    header: bool = False,
) -> DataFrame:
    """Write CSV part files in parallel and read the result back.

    With `sort_columns`, rows are repartitioned by the first column and sorted within partitions.
    With `partition_output` too, that column is stored in directory names instead of the files.
    """
    require_new_paths(rows.sparkSession, path)
    output_df = (
        rows.repartition(sort_columns[0]).sortWithinPartitions(*sort_columns)
        if sort_columns
        else rows
    )
    writer = (
        output_df.write.partitionBy(sort_columns[0])
        if partition_output
        else output_df.write
    )
    writer.options(
        header=header, maxRecordsPerFile=MAX_CSV_FILE_ROWS, **_CSV_DIALECT
    ).csv(path)
    return read_csv(rows.sparkSession, path, rows.schema.toDDL(), header)


def write_task_count(by: Sequence[str], row_filter: Column) -> Column:
    """Return an aggregate estimating the tasks needed to write matching rows partitioned on `by`."""
    n_partitions = F.approx_count_distinct(F.when(row_filter, F.struct(*by)))
    return F.ceil(
        n_partitions / FOLDERS_PER_TASK + F.count_if(row_filter) / ROWS_PER_TASK
    )


def write_csv_folders(
    rows: DataFrame, path: str, by: Sequence[str], row_number_column: str, n_tasks: int
) -> DataFrame:
    """Write headerless CSV partitioned on the string columns `by`, and read the result back.

    Parallelism is the greater of `n_tasks` (see `write_task_count`) and the core count. Large
    partitions are chunked by `row_number_column`, which numbers their rows and is not written.
    """
    require_new_paths(rows.sparkSession, path)
    chunked_df = rows.withColumn(
        "piece", F.floor(F.col(row_number_column) / ROWS_PER_TASK)
    ).drop(row_number_column)
    output_df = chunked_df.repartition(
        max(n_tasks, n_cores(rows.sparkSession)), *by, "piece"
    ).drop("piece")
    writer = output_df.write.partitionBy(*by)
    writer.options(maxRecordsPerFile=MAX_CSV_FILE_ROWS, **_CSV_DIALECT).csv(path)
    # Partition directory names do not distinguish an empty string from null.
    return read_csv(rows.sparkSession, path, output_df.schema.toDDL()).fillna(
        "", list(by)
    )


def read_csv(
    spark: SparkSession, path: str, schema: str, header: bool = False
) -> DataFrame:
    """Read `write_csv` output, resolving columns by position and failing on malformed lines."""
    reader = spark.read.schema(schema).options(header=header, **_CSV_DIALECT)
    rows = reader.csv(path, mode="FAILFAST", multiLine=True)
    return rows.select(StructType.fromDDL(schema).names)


def repartition_for_write(
    report: DataFrame, partition_column: str, order: Sequence[str]
) -> DataFrame:
    """Repartition and sort a report with few rows per partition for a partitioned write.

    Opening files dominates the write cost, so even a small report is spread across all cores.
    """
    repartitioned_df = report.repartition(
        n_cores(report.sparkSession), partition_column
    )
    return repartitioned_df.sortWithinPartitions(partition_column, *order)


def write_delimited_text(
    report: DataFrame,
    fields: Sequence[Column],
    path: str,
    one_per: str,
    order: Sequence[str],
) -> None:
    """Write one text file per value of `one_per`, with unquoted fields and "null" for null."""
    require_new_paths(report.sparkSession, path)
    line = F.concat_ws(
        ",", *[F.coalesce(field.cast("string"), F.lit("null")) for field in fields]
    )
    lines = repartition_for_write(report, one_per, order).select(one_per, line)
    lines.write.partitionBy(one_per).text(path)
