"""Streaming ingestion of the trade topic, covering restarts, crash recovery, maintenance and schema evolution."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmere.functions.clock import timestamp_ntz_literal
from tickmere.operators.charts import Metric, chart
from tickmere.operators.offsets import get_committed_offsets, mark_late
from tickmere.plans.common import (
    LOG_POSITION_TYPES,
    ROW_COUNT,
    TOTAL_VALUE,
    TOTAL_VOLUME,
    TRADE_COUNT,
    union_with_label,
    open_message_log,
    new_append_table,
    create_checkpoint_dir,
    new_keyed_table,
    publish_loads_to_log,
    create_message_replay,
    scratch_database,
    trade_loads,
    trade_messages,
)
from tickmere.plans.sql_parts import (
    DECODED_MESSAGES,
    LATEST_MESSAGES,
    TRADE_SELECT_LIST,
    TOTAL_VOLUME_EXPR,
    latest_writes_sql,
)
from tickmere.sources.datasets import read_dataset
from tickmere.sources.logs import OFFSETS_SCHEMA, POSITION_COLUMNS, Log
from tickmere.storage import create_scratch_folder
from tickmere.streaming.batches import (
    DRAIN_TRIGGER,
    IMMEDIATE_TRIGGER,
    Pace,
    running,
    wait_for,
)
from tickmere.streaming.ingest import (
    INGEST_TRIGGER,
    Feed,
    start_ingest,
    start_ingest_from,
    start_trade_ingest,
)
from tickmere.streaming.replay import Replay
from tickmere.tables import Batch, Table, maintenance
from tickmere.trades import ARRIVAL_ORDER, TOPIC, TRADE_COLUMNS

SECOND_SEGMENT_START = datetime(2025, 3, 7)
STOPPED_GROUP = "keyed-writer"
LIMITED_COMMITS = 4
_SIMULATED_CRASH_MESSAGE = "restart drill: stopping between a commit and its checkpoint"


def _ingest_and_read_tables(
    spark: SparkSession, source_log: Log, one_stream: bool = False
) -> DataFrame:
    """Run the main ingest job until it catches up with the log, and return the rows of both tables."""
    base_dir = create_scratch_folder(spark, "ingest")
    trigger = replace(INGEST_TRIGGER, drain=True)
    with scratch_database(spark) as (catalog, database):
        paths = f"{base_dir}/append", f"{base_dir}/keyed", f"{base_dir}/checkpoints"
        ingest = start_trade_ingest(
            catalog, Feed(source_log), *paths, database, trigger, one_stream
        )
        wait_for(*ingest.queries)
        return union_with_label(
            "table_kind", {"append": ingest.append.read(), "keyed": ingest.keyed.read()}
        )


def _create_two_segment_replay(spark: SparkSession, data_dir: str) -> Replay:
    """Create a replay with the messages logged before 7 March delivered and the rest pending."""
    replay = Replay(
        trade_messages(spark, data_dir),
        F.col("logged_at") >= timestamp_ntz_literal(SECOND_SEGMENT_START),
    )
    replay.deliver(replay.pending.count(0))
    return replay


def _crash_after_one_commit(replay: Replay, table: Table, checkpoint: str) -> None:
    """Ingest the next segment and simulate a crash after the table commit but before the checkpoint commit."""

    def simulate_crash(_: Batch) -> None:
        raise InterruptedError(_SIMULATED_CRASH_MESSAGE)

    try:
        replay.play(
            start_ingest(
                Feed(replay.log),
                table,
                checkpoint,
                IMMEDIATE_TRIGGER,
                after_batch=simulate_crash,
            ),
            count=1,
        )
    except StreamingQueryException as exc:
        if _SIMULATED_CRASH_MESSAGE not in str(exc):
            raise


def ingest_to_both_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: stream the trade topic into the append and keyed tables and return the rows of both."""
    return _ingest_and_read_tables(spark, open_message_log(data_dir))


INGEST_TO_BOTH_TABLES_SQL = f"""
    SELECT 'append' AS table_kind, {TRADE_SELECT_LIST} FROM {DECODED_MESSAGES} UNION ALL SELECT 'keyed', {TRADE_SELECT_LIST} FROM {LATEST_MESSAGES}
"""


def publish_ingest_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: publish the loads, stream them into both tables and aggregate each by symbol."""
    trades_df = _ingest_and_read_tables(
        spark, publish_loads_to_log(spark, data_dir), one_stream=True
    )
    metrics = [
        TRADE_COUNT,
        TOTAL_VALUE,
        TOTAL_VOLUME,
        Metric("last_time", "max", "trade_time"),
    ]
    return chart(trades_df, ["table_kind", "symbol"], metrics)


PUBLISH_INGEST_SUMMARIZE_SQL = f"""
    SELECT table_kind, symbol, count(*) AS trades, sum(price) FILTER (isfinite(price)) AS total_value, {TOTAL_VOLUME_EXPR},
           date_trunc('millisecond', max(trade_time)) AS last_time
    FROM (SELECT 'append' AS table_kind, {TRADE_SELECT_LIST} FROM (SELECT DISTINCT * FROM trade_loads)
          UNION ALL SELECT 'keyed', {TRADE_SELECT_LIST} FROM {latest_writes_sql()})
    GROUP BY ALL
"""


def stream_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a growing log into the append table and return its rows, flagging those visible before the log grew."""
    replay = _create_two_segment_replay(spark, data_dir)
    table = new_append_table(spark)
    query = start_ingest(
        Feed(replay.log), table, create_checkpoint_dir(spark), IMMEDIATE_TRIGGER
    )
    with running(query):
        query.processAllAvailable()
        first_read_version = table.current_version or 0
        replay.play(query)
    in_first_read = (F.col("version_no") <= first_read_version).alias("in_first_read")
    return table.read(provenance=["version_no"]).select(*TRADE_COLUMNS, in_first_read)


STREAM_APPEND_SINK_SQL = f"SELECT {TRADE_SELECT_LIST}, logged_at < TIMESTAMP '2025-03-07' AS in_first_read FROM {DECODED_MESSAGES}"


def stream_upsert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert micro-batches into the keyed table, restarting after the first, and return the latest record per id."""
    replay = create_message_replay(spark, data_dir)
    table = new_keyed_table(spark)
    checkpoint = create_checkpoint_dir(spark)
    replay.play(
        start_ingest(Feed(replay.log), table, checkpoint, IMMEDIATE_TRIGGER), count=1
    )
    replay.play(start_ingest(Feed(replay.log), table, checkpoint, IMMEDIATE_TRIGGER))
    return table.read()


STREAM_UPSERT_SINK_SQL = f"SELECT {TRADE_SELECT_LIST} FROM {LATEST_MESSAGES}"


def exactly_once_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between a commit and its checkpoint, resume, then restart with no new data.

    Return row counts and offset statistics per partition, which show that no message was lost or duplicated.
    """
    replay = create_message_replay(spark, data_dir)
    checkpoint = create_checkpoint_dir(spark)
    table = new_append_table(spark, extra_columns=LOG_POSITION_TYPES)
    _crash_after_one_commit(replay, table, checkpoint)
    replay.play(start_ingest(Feed(replay.log), table, checkpoint, IMMEDIATE_TRIGGER))
    wait_for(start_ingest(Feed(replay.log), table, checkpoint, DRAIN_TRIGGER))
    return (
        table.read()
        .groupBy("log_partition")
        .agg(
            ROW_COUNT.aggregate(),
            F.count_distinct("log_offset").alias("distinct_offsets"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            TOTAL_VOLUME.aggregate(),
        )
    )


EXACTLY_ONCE_RESUME_SQL = f"""
    SELECT log_partition, count(*) AS row_count, count(*) AS distinct_offsets, min(log_offset) AS first_offset,
           max(log_offset) AS last_offset, {TOTAL_VOLUME_EXPR}
    FROM {DECODED_MESSAGES} GROUP BY log_partition
"""


def late_rows_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with a five-second watermark delay and return every stored trade with a late-arrival flag."""
    replay = create_message_replay(spark, data_dir)
    table = new_append_table(spark, extra_columns=LOG_POSITION_TYPES)
    source = Feed(replay.log)
    replay.play(
        start_ingest(source, table, create_checkpoint_dir(spark), IMMEDIATE_TRIGGER)
    )
    return mark_late(
        table.read().select(*POSITION_COLUMNS, "trade_id", "trade_time"),
        source.event_time,
        source.delay,
    )


LATE_ROWS_KEPT_SQL = f"""
    SELECT log_partition, log_offset, trade_id, trade_time,
           coalesce(trade_time + INTERVAL 5 SECOND < max(trade_time) OVER earlier, false) AS is_late
    FROM {DECODED_MESSAGES}
    WINDOW earlier AS (
        PARTITION BY log_partition ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
"""


def microbatch_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the same log with and without a micro-batch row limit. Only the number of commits differs."""
    source = Feed(open_message_log(data_dir))
    row_limits = {
        "unlimited": None,
        "limited": math.ceil(trade_messages(spark, data_dir).count() / LIMITED_COMMITS)
        or 1,
    }
    tables = {run_name: new_append_table(spark) for run_name in row_limits}
    wait_for(
        *(
            start_ingest(
                source,
                tables[run_name],
                create_checkpoint_dir(spark),
                Pace(max_rows=limit, drain=True),
            )
            for run_name, limit in row_limits.items()
        )
    )

    def summarize_table(table: Table) -> DataFrame:
        commit_count = F.lit(
            sum(not version.tidying for version in table.ledger.versions)
        ).cast("long")
        return chart(table.read(), ["symbol"], [ROW_COUNT, TOTAL_VOLUME]).withColumn(
            "commits", commit_count
        )

    return union_with_label(
        "run_name",
        {run_name: summarize_table(table) for run_name, table in tables.items()},
    )


MICROBATCH_COMMITS_SQL = f"""
    SELECT unnest(['unlimited', 'limited']) AS run_name, *
    FROM (SELECT symbol, count(*) AS row_count, {TOTAL_VOLUME_EXPR} FROM {DECODED_MESSAGES} GROUP BY symbol)
"""


def resume_from_group_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from a consumer group's committed offsets after checkpoint loss, and return the ingested trades."""
    commits_df = read_dataset(spark, data_dir, "consumer_offsets")
    starting_offsets = get_committed_offsets(
        commits_df.filter(
            (F.col("group_name") == STOPPED_GROUP) & (F.col("topic") == TOPIC)
        )
    )
    table = new_append_table(spark, extra_columns=LOG_POSITION_TYPES)
    offsets_table = Table.create(
        spark, create_scratch_folder(spark, "offsets"), OFFSETS_SCHEMA
    )
    source = Feed(open_message_log(data_dir))
    wait_for(
        start_ingest_from(
            source,
            starting_offsets,
            table,
            offsets_table,
            STOPPED_GROUP,
            create_checkpoint_dir(spark),
            DRAIN_TRIGGER,
        )
    )
    return table.read().select(*POSITION_COLUMNS, *TRADE_COLUMNS)


RESUME_FROM_GROUP_OFFSETS_SQL = f"""
    WITH starts AS (
        SELECT log_partition, arg_max(next_offset, commit_id) AS first_unread FROM consumer_offsets
        WHERE group_name = 'keyed-writer' AND topic = 'trades' GROUP BY log_partition
    )
    SELECT log_partition, log_offset, {TRADE_SELECT_LIST} FROM {DECODED_MESSAGES} LEFT JOIN starts USING (log_partition)
    WHERE first_unread IS NULL OR log_offset >= first_unread
"""


def stream_with_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the keyed table and expire versions while its stream is down, then resume and return totals per symbol.

    The stream crashes before checkpointing its last commit, so it replays a batch whose version has expired.
    """
    replay = create_message_replay(spark, data_dir)
    checkpoint = create_checkpoint_dir(spark)
    table = new_keyed_table(spark)
    replay.play(
        start_ingest(Feed(replay.log), table, checkpoint, IMMEDIATE_TRIGGER), count=1
    )
    _crash_after_one_commit(replay, table, checkpoint)
    maintenance.compact(table, full=True)
    maintenance.expire_versions(table)
    replay.play(start_ingest(Feed(replay.log), table, checkpoint, IMMEDIATE_TRIGGER))
    return chart(table.read(), ["symbol"], [TRADE_COUNT, TOTAL_VALUE, TOTAL_VOLUME])


STREAM_WITH_MAINTENANCE_SQL = f"""
    SELECT symbol, count(*) AS trades, sum(price) AS total_value, {TOTAL_VOLUME_EXPR} FROM {LATEST_MESSAGES} GROUP BY symbol
"""


def stream_schema_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the schema mid-stream: stop, add the ``exchange`` column and resume from the same checkpoint."""
    replay = _create_two_segment_replay(spark, data_dir)
    table = new_append_table(spark)
    checkpoint = create_checkpoint_dir(spark)
    wait_for(start_ingest(Feed(replay.log), table, checkpoint, DRAIN_TRIGGER))
    table.add_column("exchange", "string")
    replay.deliver()
    wait_for(start_ingest(Feed(replay.log), table, checkpoint, DRAIN_TRIGGER))
    return table.read()


STREAM_SCHEMA_CHANGE_SQL = f"""
    SELECT {TRADE_SELECT_LIST}, CASE WHEN logged_at >= TIMESTAMP '2025-03-07' THEN exchange END AS exchange FROM {DECODED_MESSAGES}
"""


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the keyed table from the loads, then stream into it and return each trade with its origin.

    The backfill has a batch id, like the stream's micro-batches, so it is idempotent across reruns.
    """
    table = new_keyed_table(spark, extra_columns={"log_offset": "bigint"})
    backfill_df = trade_loads(spark, data_dir).withColumn("log_offset", F.lit(None))
    table.insert(backfill_df, ARRIVAL_ORDER, batch=Batch("backfill", 0))
    wait_for(
        start_ingest(
            Feed(open_message_log(data_dir)),
            table,
            create_checkpoint_dir(spark),
            DRAIN_TRIGGER,
        )
    )
    origin = F.when(F.col("log_offset").isNull(), "backfill").otherwise("stream")
    return table.read().select(*TRADE_COLUMNS, origin.alias("origin"))


BACKFILL_THEN_STREAM_SQL = f"""
    WITH streamed AS {LATEST_MESSAGES}
    SELECT {TRADE_SELECT_LIST}, 'stream' AS origin FROM streamed
    UNION ALL SELECT {TRADE_SELECT_LIST}, 'backfill' FROM {latest_writes_sql()} ANTI JOIN streamed USING (trade_id)
"""
