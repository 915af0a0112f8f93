"""Helpers for starting streaming jobs and awaiting their termination.

Each job stores its checkpoint and tables in one output directory, and resumes from the checkpoint
when restarted with the same directory. A `live` job triggers a micro-batch every second until it is
stopped; otherwise the job processes the available input and terminates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketlens.session import cached
from marketlens.sources.stored_table import Change

BATCH_INTERVAL = "1 second"


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a callable that reads its stored result."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the stored result."""
        self.query.awaitTermination()
        return self.result()


def start(writer: DataStreamWriter, output: str, live: bool) -> StreamingQuery:
    """Start a streaming query with its checkpoint under `output`."""
    trigger = {"processingTime": BATCH_INTERVAL} if live else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    df: DataFrame,
    batch_handler: Callable[[Change, DataFrame], None],
    output: str,
    live: bool,
) -> StreamingQuery:
    """Call `batch_handler` with each batch's new or updated rows, cached to avoid recomputation.

    Spark may replay the last batch after a restart. A replayed batch has the same `Change`, so
    stored tables skip it and writes stay idempotent.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # count() also evaluates every partition, which stateful operators need to commit state.
            if batch.count():
                batch_handler(Change("stream", batch_id), batch)

    return start(
        df.writeStream.outputMode("update").foreachBatch(process_batch), output, live
    )
