"""Run streams as numbered micro-batches so that tables can detect replays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickmere.tables import Batch

# Spark stores the query ID in the checkpoint and sets this property on the thread that runs a batch.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class Pace:
    """A stream's trigger interval and maximum messages per commit. Every batch is checkpointed.

    With ``drain``, the stream processes all available data without pausing and then stops (``availableNow``).
    """

    interval: timedelta = timedelta(seconds=5)
    max_rows: int | None = 5_000
    drain: bool = False

    def __post_init__(self) -> None:
        if self.max_rows is not None and self.max_rows < 1:
            raise ValueError("a commit must be allowed at least one row")


DEFAULT_TRIGGER = Pace()
DRAIN_TRIGGER = Pace(max_rows=None, drain=True)
IMMEDIATE_TRIGGER = Pace(interval=timedelta(0), max_rows=None)


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, Batch], None],
    checkpoint: str,
    trigger: Pace = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` for each micro-batch.

    After a crash, Spark replays the last batch with the same :class:`Batch`. A new checkpoint gets
    a new writer name (the query ID), so its batch IDs restart from 0 without colliding with old ones.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        if query_id is None:
            raise RuntimeError("Spark did not tell which stream this batch belongs to")
        handler(batch_df, Batch(query_id, batch_id))

    interval_ms = trigger.interval // timedelta(milliseconds=1)
    trigger_options = (
        {"availableNow": True}
        if trigger.drain
        else {"processingTime": f"{interval_ms} milliseconds"}
    )
    writer = stream_df.writeStream.option("checkpointLocation", str(checkpoint))
    return writer.foreachBatch(process_batch).trigger(**trigger_options).start()


@contextmanager
def running(*queries: StreamingQuery) -> Iterator[None]:
    """Stop all the queries on exit, even if the block raises."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def wait_for(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    with running(*queries):
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
