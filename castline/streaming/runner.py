"""Run a streaming query in micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from castline.sources.feeds import FeedOptions
from castline.streaming.tables import TableSink


def run_stream(
    stream_df: DataFrame,
    sink: TableSink,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    pace: FeedOptions,
) -> None:
    """Call `process_batch` with each micro-batch and its batch id, resuming from the checkpoint for `name`.

    If the query stops before a batch is committed, Spark replays it with the same rows and batch id.
    """
    trigger = (
        {"processingTime": pace.poll_every}
        if pace.poll_every
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.start(checkpointLocation=f"{sink.root}/_checkpoints/{name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()
