"""Recovery jobs: backfill late or retried loads, delete bad rows, and restore messages lost in a rollback."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmere.plans.common import (
    DRILL_PREFIX,
    LOG_POSITION_TYPES,
    MARCH_6,
    BATCH_CUTOFF_DATES,
    run_on_both_tables,
    create_checkpoint_dir,
    scratch_database,
    stage_batches,
    trade_loads,
    trade_messages,
)
from tickmere.plans.sql_parts import (
    DECODED_MESSAGES,
    LATEST_MESSAGES,
    LOADS,
    TRADE_SELECT_LIST,
    latest_writes_sql,
)
from tickmere.sources.logs import POSITION_COLUMNS
from tickmere.streaming.batches import DRAIN_TRIGGER, wait_for
from tickmere.streaming.ingest import Feed, start_ingest
from tickmere.streaming.repair import repair
from tickmere.streaming.replay import Replay
from tickmere.tables import Table
from tickmere.tables.loading import deliver, find_deliveries
from tickmere.tables.rewriting import delete
from tickmere.trades import ARRIVAL_ORDER, TRADE_COLUMNS

LATE_DAY = date(2025, 3, 4)


def catch_up_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both tables with a late-arriving day, a day split in two, a rolled-back load and a full retry.

    The result matches an in-order load. Returns each row with the version that last committed its delivery.
    """
    loads_df = trade_loads(spark, data_dir)
    parity_col = F.when(F.col("write_id") % 2 == 0, "even").otherwise("odd")
    part_col = F.when(F.col("load_date") == MARCH_6.isoformat(), parity_col).otherwise(
        ""
    )
    deliveries = find_deliveries(loads_df, "load_date", part_col)
    deliveries.sort(
        key=lambda delivery: (delivery.part == "odd", delivery.day == LATE_DAY)
    )

    def load_and_retry(table: Table) -> DataFrame:
        versions = list(
            deliver(
                table, loads_df, deliveries, "load_date", ARRIVAL_ORDER, part_col
            ).values()
        )
        if len(versions) > 1:
            table.rollback(versions[-1].parent)
        deliver(table, loads_df, deliveries, "load_date", ARRIVAL_ORDER, part_col)
        return table.read(provenance=["version_no"]).select(
            "version_no", *TRADE_COLUMNS
        )

    return run_on_both_tables(spark, load_and_retry)


CATCH_UP_LOADS_SQL = f"""
    WITH offered AS (
        SELECT *, dense_rank() OVER (
            ORDER BY load_date = DATE '2025-03-06' AND write_id % 2 <> 0, load_date = DATE '2025-03-04', load_date
        ) AS turn
        FROM trade_loads
    ), versioned AS (
        SELECT *, (turn + (turn > 1 AND turn = max(turn) OVER ())::INT)::INT AS version_no FROM offered
    )
    SELECT 'append' AS table_kind, version_no, {TRADE_SELECT_LIST} FROM versioned
    UNION ALL
    SELECT 'keyed', version_no, {TRADE_SELECT_LIST} FROM versioned WHERE trade_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY load_date DESC, write_id DESC) = 1
"""


def delete_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete drill and non-positive-volume trades via the catalog, load the last batch, and return both tables."""
    loads_df = trade_loads(spark, data_dir)

    def delete_and_resume(table: Table) -> DataFrame:
        *earlier_batches, last_batch = stage_batches(
            table, loads_df, BATCH_CUTOFF_DATES
        )
        for batch in earlier_batches:
            table.commit(batch)
        with scratch_database(spark) as (catalog, database):
            catalog.register(f"{database}.trades", table.path)
            delete(
                catalog.open(f"{database}.trades"),
                f"startswith(trade_id, '{DRILL_PREFIX}') OR volume < 1",
            )
        table.commit(last_batch)
        return table.read()

    return run_on_both_tables(spark, delete_and_resume)


_RETAINED_CONDITION = (
    "batch_no = 3 OR (starts_with(trade_id, 'drill-') OR volume < 1) IS NOT TRUE"
)
DELETE_TRADES_SQL = f"""
    SELECT 'append' AS table_kind, {TRADE_SELECT_LIST} FROM {LOADS} WHERE {_RETAINED_CONDITION}
    UNION ALL SELECT 'keyed', {TRADE_SELECT_LIST} FROM {latest_writes_sql()} WHERE {_RETAINED_CONDITION}
"""


def repair_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back both tables mid-stream, losing the 6 and 7 March messages, then repair them from the log.

    Returns the rows with their log positions and a ``restored`` flag for those written by the repair.
    """
    messages_df = trade_messages(spark, data_dir)
    phase = sum(
        (F.col("logged_at").cast("date") >= cutoff.isoformat()).cast("int")
        for cutoff in BATCH_CUTOFF_DATES
    )

    def rollback_and_repair(table: Table) -> DataFrame:
        replay = Replay(messages_df, phase)
        checkpoint_dir = create_checkpoint_dir(spark)

        def ingest_phase(phase_no: int) -> None:
            replay.deliver(replay.pending.count(phase_no))
            wait_for(
                start_ingest(Feed(replay.log), table, checkpoint_dir, DRAIN_TRIGGER)
            )

        ingest_phase(0)
        rollback_version = table.current_version or table.insert(table.read()).number
        ingest_phase(1)
        table.rollback(rollback_version)
        ingest_phase(2)
        repair_version = repair(Feed(replay.log), table)
        is_restored = (
            F.col("version_no")
            .eqNullSafe(repair_version and repair_version.number)
            .alias("restored")
        )
        return table.read(provenance=["version_no"]).select(
            *POSITION_COLUMNS, *TRADE_COLUMNS, is_restored
        )

    return run_on_both_tables(spark, rollback_and_repair, LOG_POSITION_TYPES)


REPAIR_FROM_LOG_SQL = f"""
    SELECT table_kind, log_partition, log_offset, {TRADE_SELECT_LIST},
           logged_at >= TIMESTAMP '2025-03-06' AND logged_at < TIMESTAMP '2025-03-08' AS restored
    FROM (SELECT 'append' AS table_kind, * FROM {DECODED_MESSAGES} UNION ALL SELECT 'keyed', * FROM {LATEST_MESSAGES})
"""
