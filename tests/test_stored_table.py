"""Test that table writes are atomic and idempotent, and rewrite only the affected partitions."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketlens import session
from marketlens.sources.stored_table import AppendOnlyTable, Change, PartitionedTable
from tests.comparing import to_sorted_rows
from tests.samples import table
from tests.stopping import stopped_before_publishing

SCHEMA = "id bigint, amount bigint"


@pytest.fixture
def reopen(spark, output):
    return lambda: PartitionedTable(spark, output, SCHEMA, {"id": "{} div 100"})


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("amount").alias("amount"))


def test_fold_is_idempotent_when_retried_after_interruption(spark, reopen):
    batch_df = table(spark, SCHEMA, [(1, 5), (2, 7)])
    reopen().fold(Change("stream", 0), batch_df, add_up)
    with stopped_before_publishing("output"):
        reopen().fold(Change("stream", 1), batch_df, add_up)
    assert to_sorted_rows(reopen().read()) == [(1, 5), (2, 7)]

    for batch_id in (1, 1, 0):
        reopen().fold(Change("stream", batch_id), batch_df, add_up)
    assert to_sorted_rows(reopen().read()) == [(1, 10), (2, 14)]


def test_append_is_idempotent_when_retried_after_interruption(spark, output):
    log_table = AppendOnlyTable(spark, output, SCHEMA)
    batch_df = table(spark, SCHEMA, [(1, 5)])
    with stopped_before_publishing("output"):
        log_table.append(Change("a/load"), batch_df)
    assert to_sorted_rows(log_table.read()) == []
    for change_id in (Change("a/load"), Change("another"), Change("a/load")):
        assert to_sorted_rows(log_table.append(change_id, batch_df)) == [(1, 5)]
    assert to_sorted_rows(log_table.read()) == [(1, 5), (1, 5)]


@pytest.mark.parametrize("few", [0, 100])
def test_change_rewrites_only_affected_partitions(spark, reopen, monkeypatch, few):
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", few)
    target_table = reopen()
    target_table.replace(
        Change("start"), (), table(spark, SCHEMA, [(n, 1) for n in range(800)])
    )
    initial_dirs = target_table.folders()

    target_table.fold(Change("add"), table(spark, SCHEMA, [(3, 1), (900, 1)]), add_up)
    deletes_df = table(spark, SCHEMA, [(799, 0)])
    target_table.merge(
        Change("delete"), deletes_df, ["id"], lambda matched, incoming: matched.limit(0)
    )

    assert dict(target_table.folders().items() - initial_dirs.items()).keys() == {
        (0,),
        (7,),
        (9,),
    }
    assert to_sorted_rows(target_table.read()) == [
        (n, 1 + (n == 3)) for n in (*range(799), 900)
    ]


def test_partitioning_is_preserved_and_version_marker_omits_file_list(
    spark, reopen, output, set_conf
):
    set_conf("spark.sql.files.maxRecordsPerFile", 1)
    reopen().replace(
        Change("start"), (), table(spark, SCHEMA, [(n, 1) for n in range(20)])
    )
    (marker_path,) = Path(output, "versions").glob("*.json")
    assert len(reopen().read().inputFiles()) == 20 and marker_path.stat().st_size < 200

    reopened_table = PartitionedTable(spark, output, SCHEMA, {"id": "{}"})
    reopened_table.fold(Change("add"), table(spark, SCHEMA, [(7, 1)]), add_up)
    assert to_sorted_rows(reopened_table.read()) == [
        (n, 1 + (n == 7)) for n in range(20)
    ]
    with pytest.raises(ValueError, match="does not replace"):
        reopened_table.replace(Change("careless"), (), table(spark, SCHEMA, [(7, 1)]))


def test_concurrent_writer_fails_without_overwriting_data(spark, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.fold(Change("first"), table(spark, SCHEMA, [(1, 1)]), add_up)
    with pytest.raises(FileExistsError):
        second_writer.fold(Change("second"), table(spark, SCHEMA, [(2, 2)]), add_up)
    assert to_sorted_rows(reopen().read()) == [(1, 1)]
