"""Finalize hourly post counts after a grace period and route late arrivals to a separate table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.times import HOUR, MINUTE, seconds_between, time_bucket
from marketlens.operators.deliveries import flatten, explode_watched_mentions
from marketlens.operators.scans import with_pushdown_barrier
from marketlens.session import cached, run_concurrently
from marketlens.sources.stored_table import (
    BY_UTC_DAY,
    AppendOnlyTable,
    Change,
    PartitionKey,
    PartitionedTable,
)
from marketlens.streaming.running import RunningJob, start_foreach_batch

_HOUR_KEY = ["timeslice", "cashtag"]
_PUBLISHED_SCHEMA = "cashtag string, timeslice timestamp, n_on_time bigint"
_COUNT_SCHEMA = f"{_PUBLISHED_SCHEMA}, n_late bigint, max_delay_seconds bigint"
_LATE_SCHEMA = """
    delivery_id bigint, cashtag string, post_id bigint, timeslice timestamp, created_at timestamp,
    received_at timestamp, post_text string"""


class HourlyCountFinalizer:
    """Maintain a feed's `published`, `late` and `counts` tables. Input must be in arrival order.

    Each hour's on-time count is written to `published` once, when the feed's latest arrival time
    passes that hour's cutoff. `late` stores deliveries received after the cutoff, and `counts`
    tracks both on-time and late totals.

    A watermark would drop late rows instead of routing them, and would make lateness depend on
    batch boundaries. Here it depends only on each delivery's event time and arrival time.
    """

    def __init__(
        self, spark: SparkSession, output: str, grace_seconds: int = 10 * MINUTE
    ) -> None:
        self._output = output
        self._open_seconds = HOUR + grace_seconds
        partitioning = {"timeslice": BY_UTC_DAY}
        self.counts = PartitionedTable(
            spark, f"{output}/counts", _COUNT_SCHEMA, partitioning
        )
        self.published = PartitionedTable(
            spark, f"{output}/published", _PUBLISHED_SCHEMA, partitioning
        )
        self.late = AppendOnlyTable(spark, f"{output}/late", _LATE_SCHEMA)

    def start(
        self, deliveries: DataFrame, watchlist: DataFrame, live: bool = False
    ) -> RunningJob:
        """Start processing a stream of raw deliveries. The job's result is `counts`.

        Only watchlist mentions with a valid event time are counted, but every delivery advances
        the arrival time used to close windows.
        """

        def process_batch(change_id: Change, batch_df: DataFrame) -> None:
            watched_df = with_pushdown_barrier(
                explode_watched_mentions(flatten(batch_df), watchlist), "created_at"
            )
            hourly_df = watched_df.withColumn("timeslice", time_bucket("created_at"))
            with cached(
                hourly_df.dropna(subset="created_at").select(self.late.columns)
            ) as mentions:
                self._count(change_id, mentions)
                partitions = (
                    self.counts.parts_like(mentions) | self._days_with_open_hours()
                )
            max_received_at = batch_df.select(F.max("received_at")).scalar()
            self._publish(change_id, partitions, self._is_closed_at(max_received_at))

        return RunningJob(
            start_foreach_batch(deliveries, process_batch, self._output, live),
            self.counts.read,
        )

    def close_remaining_hours(self) -> None:
        """Publish all open hourly windows. Call this only after the feed has permanently ended."""
        self._publish(Change("end of feed"), self._days_with_open_hours(), F.lit(True))

    def _is_closed_at(self, timestamp: Column | str) -> Column:
        return seconds_between("timeslice", timestamp) > self._open_seconds

    def _days_with_open_hours(self) -> set[PartitionKey]:
        """Return the day partitions that may contain open windows.

        Windows close in order, so none can be open before the latest published day.
        """
        last_published_day = max(self.published.folders(), default=())
        return {day for day in self.counts.folders() if day >= last_published_day}

    def _count(self, change_id: Change, mentions: DataFrame) -> None:
        is_late = self._is_closed_at("received_at")
        batch_counts = mentions.groupBy(*_HOUR_KEY).agg(
            F.count_if(~is_late).alias("n_on_time"),
            F.count_if(is_late).alias("n_late"),
            F.floor(F.max(seconds_between("created_at", "received_at"))).alias(
                "max_delay_seconds"
            ),
        )
        run_concurrently(
            mentions.sparkSession,
            lambda: self.late.append(change_id, mentions.filter(is_late)),
            lambda: self.counts.fold(change_id, batch_counts, _merge_hourly_counts),
        )

    def _publish(
        self, change_id: Change, partitions: set[PartitionKey], is_closed: Column
    ) -> None:
        published_df = self.published.read(partitions)
        closed_df = self.counts.read(partitions).filter(is_closed)
        newly_closed_df = closed_df.join(published_df, _HOUR_KEY, "left_anti").select(
            published_df.columns
        )
        self.published.replace(
            change_id, partitions, published_df.union(newly_closed_df)
        )


def _merge_hourly_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*_HOUR_KEY).agg(
        F.sum("n_on_time").alias("n_on_time"),
        F.sum("n_late").alias("n_late"),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )
