"""Incrementally maintained summaries, changelogs and per-minute trade metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmere.functions.clock import epoch_seconds
from tickmere.plans.common import (
    AVG_PRICE,
    REPLAY_SEGMENTS,
    BATCH_CUTOFF_DATES,
    TOTAL_VOLUME,
    TRADE_COUNT,
    create_checkpoint_dir,
    new_keyed_table,
    create_message_replay,
    stage_batches,
    trade_loads,
    trade_messages,
)
from tickmere.plans.sql_parts import (
    DECODED_MESSAGES,
    LATEST_MESSAGES,
    TRADE_SELECT_LIST,
    TOTAL_VOLUME_EXPR,
    latest_writes_sql,
    net_changes_sql,
)
from tickmere.storage import create_scratch_folder
from tickmere.streaming.batches import IMMEDIATE_TRIGGER
from tickmere.streaming.ingest import Feed, start_ingest
from tickmere.streaming.loads import start_daily_changelog
from tickmere.streaming.replay import Replay
from tickmere.streaming.windows import WindowMetrics
from tickmere.tables.derived import Changelog, Summary
from tickmere.tables.maintenance import compact
from tickmere.trades import ARRIVAL_ORDER, TRADE_COLUMNS, TRADE_TYPES


def incremental_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the keyed table's per-symbol summary and return its state after each version."""
    table = new_keyed_table(spark)
    sum_columns = {"total_value": "price", "total_volume": "volume"}
    summary = Summary(
        table,
        create_scratch_folder(spark, "summary"),
        ["symbol"],
        "trades",
        sum_columns,
    )
    for batch in stage_batches(table, trade_loads(spark, data_dir), BATCH_CUTOFF_DATES):
        table.commit(batch)
        summary.refresh()
    return summary.read_history()


INCREMENTAL_SYMBOL_SUMMARY_SQL = " UNION ALL ".join(f"""
    SELECT {version} AS version_no, symbol, count(*) AS trades, sum(price) AS total_value, {TOTAL_VOLUME_EXPR}
    FROM {latest_writes_sql(f"batch_no <= {version}")} GROUP BY symbol
    """ for version in (1, 2, 3))


def stream_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a streaming count and price sum of current trades per symbol, retracting old values on update."""
    replay = create_message_replay(spark, data_dir)
    table = new_keyed_table(spark)
    summary = Summary(
        table,
        create_scratch_folder(spark, "summary"),
        ["symbol"],
        "trades",
        {"total_value": "price"},
    )
    replay.play(
        start_ingest(
            Feed(replay.log),
            table,
            create_checkpoint_dir(spark),
            IMMEDIATE_TRIGGER,
            lambda _: summary.refresh(),
        )
    )
    return summary.read()


STREAM_SYMBOL_SUMMARY_SQL = f"""
    SELECT symbol, count(*) AS trades, sum(price) AS total_value FROM {LATEST_MESSAGES} GROUP BY symbol
"""


def stream_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the daily loads into the keyed table and return the changelog records emitted for each load."""
    replay = Replay(
        trade_loads(spark, data_dir).select(*ARRIVAL_ORDER, *TRADE_COLUMNS),
        F.unix_date("load_date"),
    )
    changelog = Changelog(
        new_keyed_table(spark), create_scratch_folder(spark, "changelog")
    )
    checkpoint = create_checkpoint_dir(spark)
    replay.play(
        start_daily_changelog(
            replay.stream(),
            "load_date",
            ARRIVAL_ORDER,
            changelog,
            checkpoint,
            IMMEDIATE_TRIGGER,
        )
    )
    return changelog.table.read().select(
        F.col("delivery_day").alias("load_date"), "row_kind", *TRADE_COLUMNS
    )


STREAM_CHANGELOG_SQL = f"""
    WITH daily AS (
        SELECT load_date, struct_pack({TRADE_SELECT_LIST}) AS new FROM trade_loads WHERE trade_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY trade_id, load_date ORDER BY write_id DESC) = 1
    ), changed AS (
        SELECT *, lag(new) OVER (PARTITION BY new.trade_id ORDER BY load_date) AS old
        FROM daily QUALIFY old IS DISTINCT FROM new
    )
    SELECT load_date, CASE WHEN old IS NULL THEN '+I' ELSE '+U' END AS row_kind, unnest(new) FROM changed
    UNION ALL SELECT load_date, '-U', unnest(old) FROM changed WHERE old IS NOT NULL
"""


def compaction_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the keyed table's changelog only on full compaction, after the first and third upserts.

    Return the changes with the ``step_no`` of their compaction in the table's history.
    """
    table = new_keyed_table(spark)
    changelog = Changelog(
        table, create_scratch_folder(spark, "changelog"), at_compactions=True
    )
    first_batch, *remaining_batches = stage_batches(
        table, trade_loads(spark, data_dir), BATCH_CUTOFF_DATES
    )
    for batches in ([first_batch], remaining_batches):
        for batch in batches:
            table.commit(batch)
        compact(table, full=True)
        changelog.refresh()
    return changelog.table.read().drop("batch_no", "delivery_day")


COMPACTION_CHANGELOG_SQL = f"""
    SELECT 2 AS step_no, '+I' AS row_kind, {TRADE_SELECT_LIST} FROM {latest_writes_sql("batch_no = 1")}
    UNION ALL SELECT 5, * FROM ({net_changes_sql(latest_writes_sql("batch_no = 1"), latest_writes_sql())})
"""


def _build_minute_metrics(replay: Replay) -> WindowMetrics:
    return WindowMetrics(
        Feed(replay.log),
        TRADE_TYPES,
        "minute",
        ["symbol"],
        [TRADE_COUNT, TOTAL_VOLUME, AVG_PRICE],
    )


def stream_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trade count, volume and average price per minute and symbol, updating windows when late trades arrive."""
    replay = create_message_replay(spark, data_dir)
    path = create_scratch_folder(spark, "minutes")
    metrics = _build_minute_metrics(replay)
    table, query = metrics.start_corrected(
        spark, path, create_checkpoint_dir(spark), IMMEDIATE_TRIGGER
    )
    replay.play(query)
    return metrics.read(table)


_MINUTE_METRICS = f"""
    SELECT date_trunc('minute', trade_time) AS minute_start, symbol, count(*) AS trades, {TOTAL_VOLUME_EXPR},
           avg(price) AS avg_price
"""
STREAM_MINUTE_METRICS_SQL = f"{_MINUTE_METRICS} FROM {DECODED_MESSAGES} WHERE trade_time IS NOT NULL GROUP BY ALL"


def stream_closed_windows(
    spark: SparkSession, data_dir: str, num_segments: int = REPLAY_SEGMENTS
) -> DataFrame:
    """Emit each symbol's per-minute metrics once, when event time is five seconds past the window's end.

    Late trades for a window closed by an earlier message are dropped, and the last windows stay open. The
    messages are replayed in ``num_segments`` segments; the result does not depend on that number.
    """
    replay = Replay.in_order_of(
        trade_messages(spark, data_dir), epoch_seconds(F.col("logged_at")), num_segments
    )
    metrics = _build_minute_metrics(replay)
    path = create_scratch_folder(spark, "minutes")
    table, query = metrics.start_final(
        spark, path, create_checkpoint_dir(spark), IMMEDIATE_TRIGGER
    )
    replay.play(query)
    return metrics.read(table)


STREAM_CLOSED_WINDOWS_SQL = f"""
    WITH counted AS (
        SELECT *, date_trunc('minute', trade_time) + INTERVAL 65 SECOND AS closes FROM {DECODED_MESSAGES}
        WINDOW earlier AS (ORDER BY logged_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
        QUALIFY closes <= max(trade_time) OVER () AND coalesce(closes > max(trade_time) OVER earlier, true)
    )
    {_MINUTE_METRICS} FROM counted GROUP BY ALL
"""
