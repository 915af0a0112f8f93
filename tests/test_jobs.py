"""Tests for batch job outputs and recovery after an interruption."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketlens.jobs import post_reports, post_upkeep, prices
from marketlens.jobs.filings import run_company_screens
from marketlens.jobs.price_run import run_price_prediction
from marketlens.jobs.price_updates import PriceStore
from marketlens.operators.bars import validate_price_rows, build_price_bars
from marketlens.operators.posts import TimeRange
from marketlens.operators.signals import INDEX_COLUMNS, price_index
from marketlens.plans.prices.queries import refresh_price_index
from marketlens.sources.post_archive import with_post_times
from marketlens.sources.provider_files import FILING_HEADERS, PRICE_HEADERS
from marketlens.sources.stored_table import Change
from marketlens.sources.tables import MissingColumnsError, read_table
from marketlens.sources.word_lists import build_watchlist
from tests.comparing import assert_same_rows, read_part_file_lines, to_sorted_rows
from tests.samples import (
    entry,
    make_price_row,
    make_price_series,
    random_walk,
    table,
    write_table,
)
from tests.stopping import stopped_before_publishing

PRICE_ROWS = [
    *make_price_series("A", random_walk(60, 1)),
    *make_price_series("B", random_walk(45, 2)),
]


def create_archive_df(spark, entries):
    return with_post_times(table(spark, "post_archive", entries))


def test_signal_table_is_headerless_csv_sorted_by_date(spark, output):
    load = validate_price_rows(
        table(spark, "price_rows", [*reversed(PRICE_ROWS), make_price_row(None, 0, 5)])
    )
    prices.write_price_index(load, output)

    csv_rows = [
        line.split(",") for line in read_part_file_lines(f"{output}/price_index")
    ]
    assert {len(row) for row in csv_rows} == {len(INDEX_COLUMNS)}
    assert [row[1] for row in csv_rows if row[0] == "A"] == [
        r["trade_date"] for r in PRICE_ROWS[11:60]
    ]
    assert spark.read.parquet(f"{output}/rejected").count() == 1
    with pytest.raises(FileExistsError):
        prices.write_price_index(load, output)


def test_csv_and_table_inputs_produce_same_signals(spark, tmp_path, output):
    for symbol, columns in {
        "A": sorted(PRICE_HEADERS),
        "B": list(PRICE_HEADERS)[1:],
    }.items():
        rows = [PRICE_HEADERS, *[row for row in PRICE_ROWS if row["symbol"] == symbol]]
        csv_text = "\n".join(
            ",".join(row[column] for column in columns) for row in rows
        )
        (tmp_path / f"{symbol}.csv").write_text(csv_text)
    actual = prices.write_price_index(
        prices.load_prices(spark, str(tmp_path), "csv"), output
    )
    assert_same_rows(
        actual, price_index(build_price_bars(table(spark, "price_rows", PRICE_ROWS)))
    )


def test_same_day_deduplication_ignores_csv_row_order(spark, tmp_path):
    (tmp_path / "A.csv").write_text("Date,Close\n2016-01-01,10\n2016-01-01,20")
    (tmp_path / "B.csv").write_text("Date,Close\n2016-01-01,20\n2016-01-01,10")
    bars = prices.load_prices(spark, str(tmp_path), "csv").bars
    assert to_sorted_rows(bars, "symbol", "close_price") == [("A", 20), ("B", 20)]


def test_screen_output_is_partitioned_by_company(spark, run_query, tmp_path, output):
    healthy = "other,2015,2,2,1,1,1,2"
    distressed = ",,1,1,2,4,1,1"
    header = ",".join(FILING_HEADERS.values())
    files = {
        "007_fundamentals.csv": "\n".join(
            [header, healthy, healthy, distressed, ",,,,,,,", "x"]
        ),
        "_fundamentals.csv": f"{header}\n{healthy}",
        "EMPTY_fundamentals.csv": "",
        "a b%_fundamentals.csv": f"{header}\n{distressed}",
        "A.csv": "Date,Close",
    }
    expected = [("", 1, 0, 0, 1, 0), ("007", 5, 1, 1, 2, 1), ("EMPTY", 0, 0, 0, 0, 0)]
    expected.append(("a b%", 1, 0, 1, 0, 0))
    assert (
        to_sorted_rows(run_query("company_screen_run", csv_files=files.items()))
        == expected
    )

    (tmp_path / "drop").mkdir()
    for name, text in files.items():
        (tmp_path / "drop" / name).write_text(text)
    # Spark skips files on disk whose names start with an underscore.
    assert (
        to_sorted_rows(run_company_screens(spark, f"{tmp_path}/drop", output))
        == expected[1:]
    )
    assert (
        read_part_file_lines(f"{output}/company=007/screen=healthy")
        == ["2.0,2.0,1.0,2.0,OTHER"] * 2
    )
    with pytest.raises(FileExistsError):
        run_company_screens(spark, f"{tmp_path}/drop", output)


def test_load_prices_raises_on_missing_required_column(spark, output):
    table(spark, "price_rows", PRICE_ROWS).drop("close_price").write.parquet(output)
    with pytest.raises(MissingColumnsError, match="close_price"):
        prices.load_prices(spark, output)


def test_price_run_resumes_without_rerunning_completed_stages(spark, tmp_path, output):
    def count_attempts_by_stage():
        return {
            stage.name: len(list(stage.glob("attempt-*")))
            for stage in Path(output).iterdir()
        }

    source = write_table(
        tmp_path, "price_rows", [*PRICE_ROWS, *make_price_series("SHORT", [5] * 3)]
    )
    with stopped_before_publishing("models"):
        run_price_prediction(spark, source, output)
    resumed = run_price_prediction(spark, source, output)

    summary_columns = [
        "symbol",
        "n_bars",
        "n_index_rows",
        "n_training_rows",
        "n_predictions",
        "has_model",
    ]
    assert to_sorted_rows(resumed, *summary_columns) == [
        ("A", 60, 49, 43, 43, True),
        ("B", 45, 34, 28, 28, True),
        ("SHORT", 3, 0, 0, 0, False),
    ]
    single_attempt_stages = dict.fromkeys(
        ["prices", "price_index", "training_table", "predictions"], 1
    )
    assert count_attempts_by_stage() == single_attempt_stages | {"models": 2}

    write_table(tmp_path, "price_rows", PRICE_ROWS[:20])
    rerun = run_price_prediction(spark, source, output)
    assert to_sorted_rows(rerun, *summary_columns) == [("A", 20, 9, 3, 3, True)]


def test_price_run_can_write_one_file_per_symbol(spark, tmp_path, output):
    source = write_table(
        tmp_path, "price_rows", [*PRICE_ROWS, *make_price_series("007", range(5, 25))]
    )
    summary = run_price_prediction(spark, source, output, per_symbol=True)
    counts = to_sorted_rows(summary, "symbol", "n_index_rows", "n_training_rows")
    assert counts == [("007", 9, 3), ("A", 49, 43), ("B", 34, 28)]
    for stage, n_fields in {
        "price_index": 15,
        "training_table": 13,
        "predictions": 3,
    }.items():
        (part_file,) = Path(output, stage).glob("attempt-*/symbol=A/part-*")
        lines = part_file.read_text().splitlines()
        assert lines == sorted(lines) and len(lines[0].split(",")) == n_fields


def test_merge_load_is_order_independent(spark, tmp_path):
    corrected = make_price_row("A", 1, 5, fetched_at=datetime(2017, 1, 1))
    loads = {
        "first": PRICE_ROWS[:3],
        "second": [corrected, PRICE_ROWS[3]],
        "third": [PRICE_ROWS[1]],
    }
    results = []
    for order in (["first", "second", "third"], ["third", "second", "first", "second"]):
        store = PriceStore(spark, f"{tmp_path}/{order[0]}")
        for name in order:
            store.merge_load(Change(name), table(spark, "price_rows", loads[name]))
        results.append(to_sorted_rows(store.bars.read()))
    assert results[0] == results[1]
    assert [row[-1] for row in results[0]] == [1, 3, 1, 1]


def test_incremental_refresh_matches_full_recompute(spark, output):
    rows_a = PRICE_ROWS[:60]
    rows_b = PRICE_ROWS[60:]
    correction_time = datetime(2017, 1, 1)
    loads = [
        [*rows_a[:33], *rows_a[34:50], *rows_b[:14]],
        [*rows_a[50:], *rows_b[14:], make_price_row("A", 2, 0)],
        [
            rows_a[33],
            make_price_row("B", 3, 70, fetched_at=correction_time),
            *make_price_series("NEW", range(5, 20)),
        ],
    ]
    loaded_rows = []
    for load_index, rows in enumerate(loads):
        store = PriceStore(spark, output)
        loaded_rows = loaded_rows + rows
        report = store.refresh_index(
            Change("daily", load_index), table(spark, "price_rows", rows)
        )
        expected = price_index(
            build_price_bars(table(spark, "price_rows", loaded_rows))
        )
        assert_same_rows(store.index.read().select(*INDEX_COLUMNS), expected)

    files_before_replay = store.index.read().inputFiles()
    replay_report = store.refresh_index(
        Change("daily", 2), table(spark, "price_rows", loads[2])
    )
    assert to_sorted_rows(replay_report) == to_sorted_rows(report) != []
    assert store.index.read().inputFiles() == files_before_replay
    assert to_sorted_rows(store.rejected.read(), "close_price") == [("0",)]


def test_refresh_reads_and_rewrites_only_affected_partitions(
    spark, output, partitions_read
):
    def refresh(load_name, rows):
        previous_partitions = store.index.folders()
        partitions_read.clear()
        store.refresh_index(Change(load_name), table(spark, "price_rows", rows))
        return set(dict(store.index.folders().items() - previous_partitions.items()))

    store = PriceStore(spark, output)
    symbols = "ABCDEFGH"
    initial_rows = [
        make_price_row(symbol, n, 10 + n % 7)
        for symbol in symbols
        for n in range(340, 420)
    ]
    all_partitions = refresh("backlog", initial_rows)
    assert len(all_partitions) > 2

    rewritten = refresh(
        "new day", [make_price_row(symbol, 420, 10) for symbol in symbols]
    )
    assert rewritten == {
        partition for partition in all_partitions if partition[1] == 2017
    }
    assert all(name.endswith("=2017") for name in partitions_read)

    rewritten = refresh(
        "correction", [make_price_row("A", 360, 99, fetched_at=datetime(2017, 5, 1))]
    )
    assert len(rewritten) == len(partitions_read) == 2
    assert len({bucket for bucket, _ in rewritten}) == 1


def test_refresh_reports_exactly_the_inserted_and_updated_rows(spark, odd_data):
    price_rows = read_table(spark, odd_data, "price_rows")
    report_columns = ["symbol", "trade_date", "obv", "votes", "signal", "label"]
    old_index, new_index = (
        {
            row[:2]: row[2:]
            for row in to_sorted_rows(
                price_index(build_price_bars(snapshot)), *report_columns
            )
        }
        for snapshot in (
            price_rows.filter(F.col("fetched_at") < "2017-05-01"),
            price_rows,
        )
    )
    expected = [
        (*key, "updated" if key in old_index else "inserted")
        + sum(zip(old_index.get(key, [None] * 4), values), start=())
        for key, values in new_index.items()
        if old_index.get(key) != values
    ]
    assert_same_rows(refresh_price_index(spark, odd_data), expected)


def test_hourly_report_writes_one_text_file_per_cashtag(spark, output):
    entries = [entry(1), entry(2), entry(3, sentiment=None), entry(4, cashtag="$aaa")]
    entries.append(entry(5, created_at="Tue May 02 09:00:00 -0400 2017"))
    time_range = TimeRange(datetime(2017, 5, 2, 12), datetime(2017, 5, 2, 13))
    args = (
        create_archive_df(spark, entries),
        build_watchlist(spark, ["$AAA", "$AAA"]),
        output,
        time_range,
    )

    post_reports.store_hourly_report(*args)

    (partition_dir,) = Path(output).glob("cashtag=*")
    assert read_part_file_lines(partition_dir) == [
        "null,1,2017-05-02 12:00:00",
        "neutral,2,2017-05-02 12:00:00",
    ]
    with pytest.raises(FileExistsError):
        post_reports.store_hourly_report(*args)


def test_hourly_report_masks_only_line_breaks_in_labels(spark, output):
    entries = [entry(1, sentiment="a\tb\u200b\x85,c"), entry(2, sentiment="d\r\ne")]
    watchlist = build_watchlist(spark, ["$AAA"])
    post_reports.store_hourly_report(
        create_archive_df(spark, entries), watchlist, output
    )
    report = post_reports.read_hourly_report(spark, output)
    assert to_sorted_rows(report, "sentiment") == [("a\tb\u200b\x85,c",), ("d??e",)]


def test_word_cloud_keeps_top_600_words_with_weights_from_30_to_80(spark, output):
    title = "Common! common #common about about " + " ".join(
        f"word{n:03}" for n in range(700)
    )
    posts = create_archive_df(
        spark, [entry(1, title, sentiment="positive"), entry(2, "plain")]
    )
    stop_words = table(spark, "word string", [("about",)])
    post_reports.store_word_report(
        posts, build_watchlist(spark, ["$AAA"]), stop_words, output
    )
    word_cloud = to_sorted_rows(
        post_reports.read_word_report(spark, output), "word_rank", "word", "weight"
    )
    assert word_cloud == [
        (1, "common", 80),
        *[(n + 2, f"word{n:03}", 30) for n in range(599)],
    ]


def test_readers_see_last_published_version_of_compacted_archive(spark, output):
    entries = [
        entry(1, "first"),
        entry(2, "again", post_id=1),
        entry(3, created_at=None),
    ]
    post_upkeep.write_compacted_archive(create_archive_df(spark, entries), output)
    with stopped_before_publishing("output"):
        post_upkeep.write_compacted_archive(
            create_archive_df(spark, entries[:1]), output
        )
    compacted_archive = post_upkeep.read_compacted_archive(spark, output)
    actual = to_sorted_rows(compacted_archive, "entry_id", "n_entries", "post_day")
    assert actual == [(2, 2, date(2017, 5, 2)), (3, 1, None)]


def test_backfill_applies_upserts_and_deletes_idempotently(spark, output):
    # These feed records and the truncated line appended below are synthetic.
    feed_records = [
        {"delete": {"id": 5}},
        {"id": 1, "retweet_count": 9, "text": "edited"},
        {"id": 2, "retweet_count": 1},
        {"delete": {"id": 3}},
        {"id": 4, "retweet_count": 2, "text": "new"},
        {"id": 4, "text": "uncounted"},
        {"id": 5},
    ]
    dump = table(
        spark, "post_dumps", enumerate([*map(json.dumps, feed_records), "{cut off"])
    )
    archive = create_archive_df(
        spark, [entry(n, "stored", retweet_count=3) for n in (1, 2, 3)]
    )
    post_upkeep.PostTable(spark, output).start_from(archive)
    with stopped_before_publishing("posts"):
        post_upkeep.PostTable(spark, output).backfill(Change("dump"), dump)
    post_table = post_upkeep.PostTable(spark, output)
    assert to_sorted_rows(post_table.posts.read(), "outcome") == [("kept",)] * 3

    post_table.start_from(archive)
    post_table.backfill(Change("dump"), dump)
    assert to_sorted_rows(post_table.malformed.read()) == [(7, "{cut off")]
    post_table.backfill(Change("the same dump under another name"), dump)
    assert to_sorted_rows(
        post_table.posts.read(), "post_id", "outcome", "post_text", "retweet_count"
    ) == [
        (1, "updated", "stored", 9),
        (2, "kept", "stored", 3),
        (4, "inserted", "new", 2),
    ]
