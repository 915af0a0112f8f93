"""Shared fixtures for the Spark session and sample tables."""

from __future__ import annotations

import os
import re

import pytest

from marketlens.plans.catalog import named_queries
from marketlens.session import build_session
from marketlens.sources.stored_table import PartitionedTable
from tests.odd_rows import write_edge_case_tables
from tests.samples import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_data(spark, tiny_data, tmp_path_factory) -> str:
    """Return the path to the smallest sample tables with nulls, duplicates and edge cases added."""
    return write_edge_case_tables(tiny_data, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def output(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, str(value))

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def run_query(spark, tmp_path):
    """Write the given input tables and run a named query. Tables persist across calls in a test."""

    def run(name: str, **tables):
        for table_name, rows in tables.items():
            write_table(tmp_path, table_name, rows)
        return named_queries()[name](spark, str(tmp_path))

    return run


@pytest.fixture
def partitions_read(monkeypatch) -> set[str]:
    """Record the names of the partitions that `PartitionedTable` reads, e.g. "day_part=7"."""
    partition_names = set()
    original_read = PartitionedTable.read

    def spy_read(table, parts=None):
        df = original_read(table, parts)
        partition_names.update(
            re.search(r"(\w+_part=.*)/", file)[1] for file in df.inputFiles()
        )
        return df

    monkeypatch.setattr(PartitionedTable, "read", spy_read)
    return partition_names
