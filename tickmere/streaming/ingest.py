"""The main ingestion job: decode a topic of JSON messages into tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickmere import storage, trades
from tickmere.functions.clock import timestamp_ntz_literal, to_instant, utc_now
from tickmere.functions.names import column
from tickmere.operators.messages import decode
from tickmere.operators.offsets import filter_from_offsets, get_offset_ranges
from tickmere.sources.logs import POSITION_COLUMNS, Log
from tickmere.streaming.batches import DEFAULT_TRIGGER, Pace, start_foreach_batch
from tickmere.streaming.sinks import FanOutSink, TableSink
from tickmere.tables import Batch, Catalog, Table

EVENT_TIME = "_event_time"
INGEST_TRIGGER = Pace(interval=timedelta(seconds=30), max_rows=10_000_000)


@dataclass(frozen=True)
class Feed:
    """A log topic with its event-time field and watermark delay."""

    log: Log
    topic: str = trades.TOPIC
    event_time: str = "trade_time"
    delay: timedelta = timedelta(seconds=5)

    def decoded(
        self,
        spark: SparkSession,
        fields: Mapping[str, str],
        trigger: Pace,
        keep: Sequence[str] = POSITION_COLUMNS,
    ) -> DataFrame:
        """Return the decoded stream with the log columns in ``keep`` (partition and offset by default)."""
        return decode(
            self.log.stream(spark, self.topic, trigger.max_rows), fields, keep
        )

    def watermarked(
        self, spark: SparkSession, fields: Mapping[str, str], trigger: Pace
    ) -> DataFrame:
        """Return the decoded stream, with a watermark if ``fields`` includes the event-time field.

        The watermark alone drops no rows; it only reports progress unless a window uses it.
        """
        decoded_df = self.decoded(spark, fields, trigger)
        if self.event_time not in fields:
            return decoded_df
        events_df = decoded_df.withColumn(
            EVENT_TIME, to_instant(column(self.event_time))
        )
        return events_df.withWatermark(
            EVENT_TIME, f"{self.delay // timedelta(milliseconds=1)} milliseconds"
        )


def get_message_fields(table: Table) -> dict[str, str]:
    """Return the fields to decode: the table's columns as originally declared, excluding partition and offset."""
    definition = table.definition
    original_fields = (
        definition.original_fields[field.stored_name] for field in definition.fields
    )
    return {
        field.name: field.type
        for field in original_fields
        if field.name not in POSITION_COLUMNS
    }


def start_ingest(
    source: Feed,
    table: Table | Sequence[Table],
    checkpoint: str,
    trigger: Pace = DEFAULT_TRIGGER,
    after_batch: Callable[[Batch], object] | None = None,
) -> StreamingQuery:
    """Stream a topic into a table with exactly-once semantics across restarts.

    The table schema determines which fields are decoded and whether ``log_partition`` and ``log_offset`` are stored.
    ``after_batch`` runs after each commit and before its checkpoint, and again if a batch is replayed.
    Multiple tables with the same message fields can share the stream, so each message is decoded only once.
    """
    first_table, *other_tables = tables = [table] if isinstance(table, Table) else table
    fields = get_message_fields(first_table)
    if any(get_message_fields(other) != fields for other in other_tables):
        raise ValueError("tables that share a stream need the same message fields")
    sinks = [
        TableSink(target, max_rows=trigger.max_rows, after_commit=after_batch)
        for target in tables
    ]
    sink = FanOutSink(sinks, [*POSITION_COLUMNS, *fields]) if other_tables else sinks[0]
    return start_foreach_batch(
        source.watermarked(first_table.spark, fields, trigger),
        sink,
        checkpoint,
        trigger,
    )


@dataclass(frozen=True)
class TradeIngest:
    """The append and keyed trade tables, and the streaming queries that write to them."""

    append: Table
    keyed: Table
    queries: tuple[StreamingQuery, ...]


def start_trade_ingest(
    catalog: Catalog,
    source: Feed,
    append_path: str,
    keyed_path: str,
    checkpoint: str,
    database: str = trades.DATABASE,
    trigger: Pace = INGEST_TRIGGER,
    single_stream: bool = False,
) -> TradeIngest:
    """Stream trades into ``<database>.all_trades`` and ``<database>.current_trades``.

    A missing table is created, and one whose files outlived its name is registered again. The tables
    have a stream and a checkpoint each, so one can fall behind without holding up the other. With
    ``one_stream`` they advance together, and the log is read and decoded once. A checkpoint keeps its first choice.
    """
    spark = catalog.spark
    conflicting_streams = ("append", "keyed") if single_stream else ("both",)
    if any(
        storage.exists(spark, f"{checkpoint}/{name}") for name in conflicting_streams
    ):
        raise ValueError(
            f"{checkpoint} began with one_stream={not single_stream}; a switch would store the log twice"
        )
    append_table = catalog.register(
        f"{database}.all_trades", trades.append_table(spark, append_path).path
    )
    keyed_table = catalog.register(
        f"{database}.current_trades", trades.keyed_table(spark, keyed_path).path
    )
    if single_stream:
        return TradeIngest(
            append_table,
            keyed_table,
            (
                start_ingest(
                    source, [append_table, keyed_table], f"{checkpoint}/both", trigger
                ),
            ),
        )
    append_query = start_ingest(source, append_table, f"{checkpoint}/append", trigger)
    try:
        upsert_query = start_ingest(source, keyed_table, f"{checkpoint}/keyed", trigger)
    except Exception:
        append_query.stop()
        raise
    return TradeIngest(append_table, keyed_table, (append_query, upsert_query))


def _pin_start_offsets(start_offsets_df: DataFrame, checkpoint: str) -> DataFrame:
    """Save the starting offsets in the checkpoint on first use, and return the saved offsets."""
    spark = start_offsets_df.sparkSession
    folder = f"{checkpoint}/start-positions"
    if not storage.exists(spark, folder):
        staging_folder = storage.create_unique_folder(spark, str(checkpoint), "_draft-")
        start_offsets_df.select("topic", "log_partition", "next_offset").write.mode(
            "append"
        ).parquet(staging_folder)
        storage.rename_if_absent(spark, staging_folder, folder)
    return spark.read.parquet(storage.escape_glob(folder))


def start_ingest_from(
    source: Feed,
    start_offsets_df: DataFrame,
    table: Table,
    offsets_table: Table,
    group_name: str,
    checkpoint: str,
    trigger: Pace = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Resume from a consumer that has no checkpoint, only a ``next_offset`` per topic and partition.

    ``start_offsets_df`` applies only to the first run; later runs resume from the new checkpoint. After each
    batch, the end offsets are appended to ``offsets_table``, which uses the log's ``OFFSETS_SCHEMA``.
    """
    fields = get_message_fields(table)
    offsets_sink = TableSink(offsets_table)
    data_sink = TableSink(table, max_rows=trigger.max_rows)

    def process_batch(messages_df: DataFrame, batch: Batch) -> None:
        data_sink(decode(messages_df, fields, keep=POSITION_COLUMNS), batch)
        commit_cols = {
            "commit_id": F.lit(offsets_table.ledger.last_version_no + 1),
            "group_name": F.lit(group_name),
            "next_offset": F.col("latest_offset"),
            "committed_at": timestamp_ntz_literal(utc_now()),
        }
        offsets_sink(get_offset_ranges(messages_df).withColumns(commit_cols), batch)

    unread_df = filter_from_offsets(
        source.log.stream(table.spark, source.topic, trigger.max_rows),
        _pin_start_offsets(start_offsets_df, checkpoint),
    )
    return start_foreach_batch(unread_df, process_batch, checkpoint, trigger)
