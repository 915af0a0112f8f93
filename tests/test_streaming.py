"""Streaming jobs produce correct tables regardless of batch boundaries and restarts."""

import json
import os
import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketlens.jobs.post_upkeep import write_compacted_archive
from marketlens.jobs.sentiment_run import run_sentiment
from marketlens.operators import lists
from marketlens.operators.deliveries import labelled_mentions
from marketlens.operators.posts import REPORT_DAYS, filter_by_time_range
from marketlens.plans import inputs
from marketlens.plans.catalog import equivalent_sql
from marketlens.plans.streams.queries import preview_post_stream
from marketlens.sources.feeds import read_feed
from marketlens.sources.post_archive import read_post_archive
from marketlens.sources.stages import finished_output_path
from marketlens.sources.tables import SCHEMAS, read_table, table_path
from marketlens.sources.word_lists import default_lexicon, build_watchlist
from marketlens.streaming import ingest, post_counts, post_tables, prices
from marketlens.streaming.late_posts import HourlyCountFinalizer
from marketlens.streaming.replay import replay_in_order
from marketlens.streaming.running import RunningJob, start_foreach_batch
from tests.comparing import (
    assert_same_table,
    read_part_file_lines,
    to_sorted_rows,
    run_sql,
)
from tests.samples import NOON, make_delivery, read_table_rows, table, write_table
from tests.stopping import stopped_before_publishing


class FileStreamSource:
    """A streaming source backed by a directory that tests add Parquet files to."""

    def __init__(self, spark, base_dir: Path, name: str) -> None:
        self._name, self._folder = name, base_dir / name
        self._folder.mkdir()
        self.stream = read_feed(spark, str(self._folder), SCHEMAS[name])

    def add(self, rows) -> Path:
        file_path = Path(write_table(self._folder.parent, self._name, rows))
        return file_path.rename(
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        )


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "post_stream")


@pytest.fixture
def price_feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "price_rows")


@pytest.fixture
def sample_posts(spark, feed, odd_data):
    lookup_dfs = (
        read_table(spark, odd_data, name) for name in ("watchlist", "lexicon")
    )
    return labelled_mentions(feed.stream, *lookup_dfs)


@pytest.fixture
def posts(spark, feed):
    watchlist = build_watchlist(spark, ["$A"])
    return labelled_mentions(feed.stream, watchlist, default_lexicon(spark))


def split_randomly_in_half(rows):
    shuffled = random.Random(0).sample(rows, len(rows))
    return shuffled[::2], shuffled[1::2]


def run_with_restart(start_job, feed, batches, table_name):
    """Process the first batch, interrupt the job during the second, then restart it."""
    feed.add(batches[0])
    start_job().finish()
    feed.add(batches[1])
    with stopped_before_publishing(table_name):
        start_job().finish()
    return start_job().finish()


def assert_matches_sql(result_df, name, data_dir):
    assert_same_table(result_df, run_sql(equivalent_sql()[name], data_dir))


@pytest.mark.parametrize(
    ("name", "job", "table_name"),
    [
        ("stream_hourly_sentiment", post_counts.keep_hourly_sentiment, "counts"),
        ("stream_negative_alerts", post_counts.keep_negative_alerts, "alerts"),
        ("stream_tag_sessions", post_counts.keep_tag_sessions, "sessions"),
    ],
)
def test_aggregations_handle_out_of_order_input_and_restarts(
    feed, sample_posts, odd_data, output, name, job, table_name
):
    batches = split_randomly_in_half(read_table_rows(odd_data, "post_stream"))
    result_df = run_with_restart(
        lambda: job(sample_posts, output), feed, batches, table_name
    )
    assert_matches_sql(result_df, name, odd_data)


def test_post_upsert_handles_out_of_order_input_and_restarts(feed, odd_data, output):
    def start_job():
        return post_tables.upsert_post_states(feed.stream, output)

    batches = split_randomly_in_half(read_table_rows(odd_data, "post_stream"))
    result_df = run_with_restart(start_job, feed, batches, "posts")
    assert_matches_sql(result_df, "stream_upsert_posts", odd_data)


def test_new_posts_are_emitted_exactly_once_across_restarts(
    spark, feed, odd_data, output
):
    def start_job():
        return post_tables.pass_on_new_posts(
            feed.stream, inputs.posts(spark, odd_data), output
        )

    rows = read_table_rows(odd_data, "post_stream")
    rows.sort(key=lambda row: (row["received_at"], row["delivery_id"]))
    result_df = run_with_restart(start_job, feed, [rows[:100], rows[100:]], "new_posts")
    assert_matches_sql(result_df, "stream_new_posts", odd_data)


@pytest.mark.parametrize("arrival", ["new days", "late days"])
def test_current_signals_update_on_new_and_late_prices(
    price_feed, odd_data, output, arrival
):
    def start_job():
        return prices.keep_current_signals(price_feed.stream, output)

    rows = sorted(
        read_table_rows(odd_data, "price_rows"), key=lambda row: row["trade_date"] or ""
    )
    batches = (
        [rows[:-60], rows[-60:]]
        if arrival == "new days"
        else split_randomly_in_half(rows)
    )
    result_df = run_with_restart(start_job, price_feed, batches, "signals")
    assert_matches_sql(result_df, "stream_price_signals", odd_data)


def test_posts_join_bars_in_any_arrival_order(
    spark, feed, price_feed, sample_posts, odd_data, output
):
    streams = sample_posts, price_feed.stream
    watchlist = read_table(spark, odd_data, "watchlist")
    halves = (
        split_randomly_in_half(read_table_rows(odd_data, name))
        for name in ("post_stream", "price_rows")
    )
    for deliveries, price_rows in zip(*halves):
        feed.add(deliveries)
        price_feed.add(price_rows)
        with stopped_before_publishing("posts"):
            prices.start_posts_with_bars_job(*streams, watchlist, output).finish()
        result_df = prices.start_posts_with_bars_job(
            *streams, watchlist, output
        ).finish()
    assert_matches_sql(result_df, "stream_posts_with_bars", odd_data)


def test_sentiment_run_resumes_without_duplicating_posts(spark, feed, odd_data, output):
    def run_job():
        lookup_dfs = (
            read_table(spark, odd_data, name) for name in ("watchlist", "lexicon")
        )
        return run_sentiment(
            feed.stream, *lookup_dfs, inputs.stop_words(spark, odd_data), output
        )

    for batch in split_randomly_in_half(read_table_rows(odd_data, "post_stream")):
        feed.add(batch)
        with stopped_before_publishing("word_report"):
            run_job()

    assert_matches_sql(run_job(), "sentiment_run", odd_data)
    assert_matches_sql(
        ingest.read_ingested(spark, output), "ingest_post_stream", odd_data
    )
    assert len(list(Path(output).glob("hourly_report/attempt-*"))) == 2
    assert Path(output, "archive", "post_day=2017-05-02").is_dir()


# The tests below use synthetic posts.


def test_live_job_archives_posts_incrementally(feed, posts, output):
    job = ingest.archive_posts(posts, output, live=True)
    try:
        for batch_num in (1, 2):
            feed.add(
                [make_delivery(batch_num, "$a soars"), make_delivery(-batch_num, "$AB")]
            )
            job.query.processAllAvailable()
            assert (
                to_sorted_rows(job.result(), "sentiment") == [("positive",)] * batch_num
            )
    finally:
        job.query.stop()


def test_ingests_new_file_with_old_modification_time(feed, posts, output):
    feed.add([make_delivery(1, "$A")])
    ingest.archive_posts(posts, output).finish()
    os.utime(feed.add([make_delivery(2, "$A")]), (NOON.timestamp(), NOON.timestamp()))
    assert ingest.archive_posts(posts, output).finish().count() == 2


def test_ingested_archive_is_queryable_after_compaction(spark, feed, posts, output):
    feed.add(
        [make_delivery(1, "$A"), make_delivery(2, "$A", post_id=1, retweet_count=4)]
    )
    ingest.archive_posts(posts, output).finish()
    write_compacted_archive(
        read_post_archive(spark, f"{output}/archive"), f"{output}/compacted"
    )
    compacted_df = read_post_archive(
        spark, finished_output_path(spark, f"{output}/compacted")
    )
    filtered_df = filter_by_time_range(compacted_df, REPORT_DAYS)
    assert to_sorted_rows(filtered_df, "post_id", "timeslice", "retweet_count") == [
        (1, NOON, 4)
    ]


def test_alert_is_retracted_when_late_posts_invalidate_it(feed, posts, output):
    feed.add(
        [
            make_delivery(1, "$A crash"),
            make_delivery(2, "$A fraud"),
            make_delivery(3, "$A"),
        ]
    )
    assert post_counts.keep_negative_alerts(posts, output).finish().count() == 6
    feed.add(
        [make_delivery(4, "$A", delay=5000), make_delivery(5, "$A crash", post_id=1)]
    )
    assert post_counts.keep_negative_alerts(posts, output).finish().isEmpty()


def test_late_post_merges_two_sessions(feed, posts, output):
    feed.add(
        [
            make_delivery(1, "$A"),
            make_delivery(2, "$A", minute=60),
            make_delivery(3, "$A", minute=90.5),
        ]
    )
    assert post_counts.keep_tag_sessions(posts, output).finish().count() == 3
    feed.add([make_delivery(4, "$A", minute=30, delay=5000)])
    sessions_df = post_counts.keep_tag_sessions(posts, output).finish()
    assert [
        count for _, count in to_sorted_rows(sessions_df, "first_at", "n_deliveries")
    ] == [3, 1]


def test_deduplicates_post_redelivered_with_different_timestamp_or_label(
    feed, posts, output
):
    def process_batch(*deliveries):
        feed.add(deliveries)
        job = post_counts.keep_negative_alerts(posts, output, min_posts=1)
        alerts = to_sorted_rows(job.finish(), "span_start", "n_posts", "n_negative")
        return alerts, sorted(
            state.numRowsTotal for state in job.query.lastProgress.stateOperators
        )

    assert process_batch(make_delivery(1, "$A"), make_delivery(2, "$A", post_id=1)) == (
        [],
        [1, 1],
    )
    expected = [(NOON + timedelta(hours=n), 1, 1) for n in range(-3, 3)]
    assert process_batch(make_delivery(3, "$A crash", minute=120, post_id=1)) == (
        expected,
        [1, 2],
    )


@pytest.mark.parametrize("name", ["sessions", "closing", "new posts", "post states"])
def test_small_batch_prunes_unrelated_partitions(
    spark, feed, posts, output, partitions_read, name
):
    archive_df = spark.range(1_000).toDF("post_id")
    watchlist = build_watchlist(spark, ["$A"])
    start_job = {
        "sessions": lambda: post_counts.keep_tag_sessions(posts, output),
        "closing": lambda: HourlyCountFinalizer(spark, output).start(
            feed.stream, watchlist
        ),
        "new posts": lambda: post_tables.pass_on_new_posts(
            feed.stream, archive_df, output
        ),
        "post states": lambda: post_tables.upsert_post_states(
            feed.stream, output, id_range=500
        ),
    }[name]
    feed.add([make_delivery(30 * n, "$A", minute=n * 150) for n in range(32)])
    start_job().finish()
    feed.add([make_delivery(999, "$A", minute=32 * 150)])
    partitions_read.clear()
    start_job().query.awaitTermination()
    assert len(partitions_read) == 1


def test_streaming_jobs_support_large_lexicon_and_watchlist(
    spark, feed, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(lists, "MAX_FILTER_VALUES", 0)
    unused_word = F.translate(F.format_string("qq%d", "id"), "0123456789", "abcdefghij")
    padding_df = spark.range(60_000).select(unused_word, F.lit(1))
    lexicon = read_table(spark, odd_data, "lexicon").union(padding_df)
    watchlist = read_table(spark, odd_data, "watchlist")
    feed.add(read_table_rows(odd_data, "post_stream"))
    labelled_stream = labelled_mentions(feed.stream, watchlist, lexicon)
    jobs = {
        "ingest_post_stream": ingest.archive_posts,
        "stream_hourly_sentiment": post_counts.keep_hourly_sentiment,
        "stream_negative_alerts": post_counts.keep_negative_alerts,
        "stream_tag_sessions": post_counts.keep_tag_sessions,
    }
    for name, job in jobs.items():
        assert_matches_sql(
            job(labelled_stream, f"{tmp_path}/{name}").finish(), name, odd_data
        )
    price_stream = read_feed(
        spark, table_path(odd_data, "price_rows"), SCHEMAS["price_rows"]
    )
    join_job = prices.start_posts_with_bars_job(
        labelled_stream, price_stream, watchlist, f"{tmp_path}/priced"
    )
    assert_matches_sql(join_job.finish(), "stream_posts_with_bars", odd_data)
    publish_job = ingest.publish_posts(
        feed.stream, watchlist, lexicon, f"{tmp_path}/published"
    )
    assert_matches_sql(publish_job.finish(), "publish_post_stream", odd_data)
    stop_words = inputs.stop_words(spark, odd_data)
    summary_df = run_sentiment(
        feed.stream, watchlist, lexicon, stop_words, f"{tmp_path}/run"
    )
    assert_matches_sql(summary_df, "sentiment_run", odd_data)
    preview_df = ingest.preview_posts(labelled_stream, f"{tmp_path}/preview").finish()
    archive_df = ingest.read_ingested(spark, f"{tmp_path}/ingest_post_stream")
    columns = ("delivery_id", "cashtag", "sentiment")
    assert (
        len(
            set(to_sorted_rows(preview_df, *columns))
            & set(to_sorted_rows(archive_df, *columns))
        )
        == 10
    )


def test_archive_coalesces_small_partitions_and_splits_large_ones(
    spark, feed, output, set_conf
):
    posts = labelled_mentions(
        feed.stream, build_watchlist(spark, ["$A"]), default_lexicon(spark)
    )

    def ingest_and_count_files(day: int) -> int:
        for file_index in range(6):
            start_id = 10_000 * day + 500 * file_index
            feed.add(
                [
                    make_delivery(start_id + n, "$A", minute=1_440 * day)
                    for n in range(500)
                ]
            )
        assert ingest.archive_posts(posts, output).finish().count() == 3_000 * (day + 1)
        partition_dir = Path(
            output, "archive", f"post_day={NOON.date() + timedelta(day)}"
        )
        return len(list(partition_dir.glob("*.parquet")))

    assert ingest_and_count_files(0) == 1
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    assert ingest_and_count_files(1) > 1


@pytest.mark.parametrize("store_format", ["json", "orc"])
def test_watchlist_deliveries_are_published_exactly_once(
    spark, feed, tmp_path, output, store_format
):
    text = "$a $B\x00\n\U0001f4c8 soars"
    watchlist = build_watchlist(spark, ["$A", "$B"])
    args = feed.stream, watchlist, default_lexicon(spark), output, store_format
    for batch_num in (1, 2):
        feed.add(
            [
                make_delivery(batch_num, text, geo={"latitude": float("inf")}),
                make_delivery(-batch_num, "$C"),
            ]
        )
        published_df = ingest.publish_posts(
            *args, location=f"{tmp_path}/store"
        ).finish()
    expected_row = (
        None,
        "2017-05-02T12:00:00.000+0000",
        None,
        None,
        text,
        0,
        "positive",
        [],
    )
    assert to_sorted_rows(published_df) == [expected_row, expected_row]
    if store_format == "json":
        assert [
            len(json.loads(line)) for line in read_part_file_lines(f"{tmp_path}/store")
        ] == [8, 8]


def test_hour_is_published_once_and_late_arrivals_go_to_late_table(spark, feed, output):
    def process_batch(*deliveries):
        feed.add(deliveries)
        HourlyCountFinalizer(spark, output).start(
            feed.stream, build_watchlist(spark, ["$A"])
        ).finish()
        return to_sorted_rows(HourlyCountFinalizer(spark, output).published.read())

    noon_row = ("$A", NOON, 2)
    assert process_batch(make_delivery(1, "$A"), make_delivery(2, "$A", delay=70)) == []
    assert process_batch(make_delivery(5, "$UNWATCHED", minute=71)) == [noon_row]
    assert process_batch(
        make_delivery(3, "$A", minute=71), make_delivery(4, "$A", delay=72)
    ) == [noon_row]

    finalizer = HourlyCountFinalizer(spark, output)
    finalizer.close_remaining_hours()
    assert to_sorted_rows(finalizer.published.read()) == [
        noon_row,
        ("$A", NOON + timedelta(hours=1), 1),
    ]
    assert to_sorted_rows(finalizer.late.read(), "delivery_id") == [(4,)]


@pytest.mark.parametrize("n_rows", [500, 0])
def test_replay_order_is_independent_of_file_modification_times(
    spark, tmp_path, output, n_rows
):
    shuffled_ids = random.Random(0).sample(range(n_rows), n_rows)
    source_df = table(spark, "id int", [(n,) for n in shuffled_ids])
    batches = []

    def start_job(stream):
        for file in tmp_path.rglob("part-*"):
            os.utime(file, (NOON.timestamp(), NOON.timestamp()))
        query = start_foreach_batch(
            stream, lambda _, df: batches.append(to_sorted_rows(df)), output, False
        )
        return RunningJob(query, lambda: source_df)

    for _ in range(2):
        replay_in_order(
            source_df, ["id"], f"{tmp_path}/replay", start_job, min_batches=3
        )
    assert len(batches) == (3 if n_rows else 0)
    assert sum(batches, start=[]) == to_sorted_rows(source_df)


def test_preview_shows_ten_posts_per_batch(spark, odd_data, capsys):
    preview_df = preview_post_stream(spark, odd_data)
    assert to_sorted_rows(preview_df.groupBy("batch_id").count()) == [(0, 10), (1, 10)]
    assert capsys.readouterr().out.count("batch_id") == 2
    archived_rows = to_sorted_rows(
        run_sql(equivalent_sql()["ingest_post_stream"], odd_data)
    )
    assert all(
        row in archived_rows for row in to_sorted_rows(preview_df.drop("batch_id"))
    )
