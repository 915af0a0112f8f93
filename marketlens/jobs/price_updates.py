"""Incremental updates of stored bars and signals from new, late-arriving and corrected prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.votes import score_signal
from marketlens.operators.bars import (
    BAR_KEY,
    BAR_SCHEMA,
    accepted_rows,
    rejected_rows,
    settle_bars,
)
from marketlens.operators.signals import ANCHOR_COLUMNS, INDEX_SCHEMA, resume_signals
from marketlens.session import (
    broadcast_if_small,
    run_concurrently,
    materialize,
    materialize_with_metric,
)
from marketlens.sources.stored_table import (
    BY_YEAR,
    AppendOnlyTable,
    Change,
    PartitionedTable,
    by_hash,
)
from marketlens.sources.tables import SCHEMAS

# Extra state stored with each signal so that later signals can be computed incrementally from it.
RESUME_SCHEMA = "bar_no int, resume_from date"

# A symbol with no stored signal within this many days before a load is recomputed from scratch.
_LOOKBACK_DAYS = 30

_CHANGE_COLUMNS = ("obv", "votes", "signal", "label")
_CHANGE_SCHEMA = """
    symbol string, trade_date date, change string, old_obv bigint, new_obv bigint, old_votes int,
    new_votes int, old_signal int, new_signal int, old_label int, new_label int"""


class PriceStore:
    """Manages the `bars`, `rejected`, `price_index` and `changes` tables under one base path.

    Bars and signals are partitioned by symbol hash and by year, so a daily load rewrites only the
    current year, and a historical correction only its symbol's bucket.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        bar_schema = f"{BAR_SCHEMA}, first_fetched_at timestamp, n_loads int"
        reject_schema = f"{SCHEMAS['price_rows']}, reason string"
        index_schema = f"{INDEX_SCHEMA}, {RESUME_SCHEMA}"
        partitioning = {"symbol": by_hash(spark), "trade_date": BY_YEAR}
        self.bars = PartitionedTable(
            spark, f"{base_path}/bars", bar_schema, partitioning
        )
        self.rejected = AppendOnlyTable(spark, f"{base_path}/rejected", reject_schema)
        self.index = PartitionedTable(
            spark, f"{base_path}/price_index", index_schema, partitioning
        )
        self.changes = AppendOnlyTable(spark, f"{base_path}/changes", _CHANGE_SCHEMA)

    def merge_load(self, load_id: Change, price_rows: DataFrame) -> None:
        """Upsert a load of raw price rows into the bars, and quarantine its invalid rows.

        A stored bar is replaced only by a row with higher precedence, so the order of loads does
        not matter. A load that has already been applied is skipped.
        """
        incoming_bars = settle_bars(
            accepted_rows(price_rows),
            F.min("fetched_at").alias("first_fetched_at"),
            F.lit(1).alias("n_loads"),
        )
        run_concurrently(
            price_rows.sparkSession,
            lambda: self.bars.fold(load_id, incoming_bars, _merge_bar_versions),
            lambda: self.rejected.append(load_id, rejected_rows(price_rows)),
        )

    def signals_affected_by(
        self, price_rows: DataFrame, signals: PartitionedTable
    ) -> DataFrame:
        """Recompute the signals that a merged load may have changed.

        Running totals propagate a correction to all of a symbol's later rows but no earlier ones,
        so each symbol in the load resumes from its last row in `signals` before its earliest date
        in the load. Partitions with older signals and bars are pruned.
        """
        rows_by_symbol = accepted_rows(price_rows).groupBy("symbol")
        start_dates, n_symbols = materialize_with_metric(
            rows_by_symbol.agg(F.min("trade_date").alias("since")), F.count("*")
        )
        lookback_dates = start_dates.withColumn(
            "trade_date", F.date_sub("since", _LOOKBACK_DAYS)
        )
        lookback_signals = signals.read(signals.parts_like(lookback_dates, onward=True))
        matched_signals = lookback_signals.join(
            broadcast_if_small(start_dates, n_symbols), "symbol"
        )
        candidates = matched_signals.unionByName(start_dates, allowMissingColumns=True)
        unaffected_date = F.when(
            F.col("trade_date") < F.col("since"), F.col("trade_date")
        )
        anchor_aggs = [
            F.max_by(column, unaffected_date).alias(column) for column in ANCHOR_COLUMNS
        ]
        anchors = materialize(candidates.groupBy("symbol").agg(*anchor_aggs))

        first_bar_date = F.coalesce("resume_from", F.lit("0001-01-01").cast("date"))
        bar_partitions = self.bars.parts_like(
            anchors.withColumn("trade_date", first_bar_date), onward=True
        )
        return resume_signals(
            self.bars.read(bar_partitions), broadcast_if_small(anchors, n_symbols)
        )

    def refresh_index(self, load_id: Change, price_rows: DataFrame) -> DataFrame:
        """Merge a load, update the signal table, and return the changed rows.

        They are appended to `changes` before the update, so a failure or rerun cannot lose them.
        """
        self.merge_load(load_id, price_rows)
        scores = score_signal(F.col("signal"), F.col("label"))
        signals = self.signals_affected_by(price_rows, self.index).withColumns(scores)
        updates = materialize(signals.select(self.index.columns))
        partitions = self.index.parts_like(updates)
        existing = self.index.read(partitions)
        changed_rows = self.changes.append(load_id, diff_price_index(existing, updates))
        unaffected = existing.join(updates, list(BAR_KEY), "left_anti")
        self.index.replace(load_id, partitions, unaffected.unionByName(updates))
        return changed_rows


def _merge_bar_versions(bars: DataFrame) -> DataFrame:
    return settle_bars(
        bars,
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.sum("n_loads").cast("int").alias("n_loads"),
    )


def diff_price_index(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the signal rows inserted or updated in `new`, with their old and new scores."""

    def pack_scores(index: DataFrame, alias: str) -> DataFrame:
        return index.select(*BAR_KEY, F.struct(*_CHANGE_COLUMNS).alias(alias))

    joined = pack_scores(new, "new").join(
        pack_scores(old, "old"), list(BAR_KEY), "left"
    )
    return joined.filter(~F.col("new").eqNullSafe(F.col("old"))).select(
        *BAR_KEY,
        F.when(F.col("old").isNull(), "inserted").otherwise("updated").alias("change"),
        *[
            F.col(f"{side}.{column}").alias(f"{side}_{column}")
            for column in _CHANGE_COLUMNS
            for side in ("old", "new")
        ],
    )
