"""Table metadata reports: versions, history, files, partitions and buckets."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickmere.plans.common import (
    BATCH_CUTOFF_DATES,
    populate_tables,
    filled,
    populate_daily,
    run_on_both_tables,
    union_with_label,
    new_append_table,
    new_keyed_table,
    stage_batches,
    trade_loads,
)
from tickmere.plans.sql_parts import LOADS, latest_writes_sql
from tickmere.tables import Table, inspection
from tickmere.tables.maintenance import compact

_HOUR = timedelta(hours=1)


def version_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a table daily, compact it and return its versions, newest first, with their row count changes."""
    table = populate_daily(new_append_table(spark), trade_loads(spark, data_dir))
    if table.current_version is not None:
        compact(table, full=True, at=table.ledger.versions[-1].committed_at + _HOUR)
    return inspection.versions(table).drop("skipped_rows", "added_bytes", "total_files")


VERSION_REPORT_SQL = f"""
    WITH days AS (SELECT day_no, (load_date + 1)::TIMESTAMP AS day_end, count(*) AS n FROM {LOADS} GROUP BY ALL)
    SELECT day_no AS version_no, nullif(day_no - 1, 0) AS parent_no, 'append' AS operation,
           day_end AS committed_at, n AS added_rows, 0::BIGINT AS removed_rows,
           (sum(n) OVER (ORDER BY day_no))::BIGINT AS total_rows
    FROM days
    UNION ALL
    SELECT max(day_no) + 1, max(day_no), 'replace', max(day_end) + INTERVAL 1 HOUR,
           sum(n)::BIGINT, sum(n)::BIGINT, sum(n)::BIGINT
    FROM days HAVING count(*) > 0
"""


def lineage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both tables' history after two writes, a rollback to the first and a third write, each an hour apart."""
    loads_df = trade_loads(spark, data_dir)
    start_time = datetime(2025, 3, 10)

    def build_history(table: Table) -> DataFrame:
        first_batch, second_batch, third_batch = stage_batches(
            table, loads_df, BATCH_CUTOFF_DATES
        )
        base_version = table.commit(first_batch, at=start_time + _HOUR)
        table.commit(second_batch, at=start_time + 2 * _HOUR)
        table.rollback(base_version.number, at=start_time + 3 * _HOUR)
        table.commit(third_batch, at=start_time + 4 * _HOUR)
        return inspection.history(table)

    return run_on_both_tables(spark, build_history)


LINEAGE_REPORT_SQL = f"""
    WITH steps(step_no, version_no, parent_no, is_current_ancestor) AS (
        VALUES (1, 1, NULL, true), (2, 2, 1, false), (3, 1, NULL, true), (4, 3, 1, true)
    ), counted AS (
        SELECT steps.*, [count(write_id), count(DISTINCT trade_id)] AS counts
        FROM steps LEFT JOIN {LOADS} ON batch_no IN (1, version_no) GROUP BY ALL
    )
    SELECT unnest(['append', 'keyed']) AS table_kind, step_no,
           TIMESTAMP '2025-03-10' + to_hours(step_no) AS made_current_at,
           version_no, parent_no, is_current_ancestor, unnest(counts) AS row_count
    FROM counted
"""


def file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and size in bytes of every current data file in the append and keyed tables."""
    tables = {"append": new_append_table(spark), "keyed": new_keyed_table(spark)}
    populate_tables(tables, trade_loads(spark, data_dir))
    files_df = union_with_label(
        "table_kind", {kind: inspection.files(table) for kind, table in tables.items()}
    )
    return files_df.select(
        "table_kind", "file_path", "record_count", "file_size_in_bytes"
    )


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, file and byte counts per symbol after a rollback, excluding the rolled-back version's files."""
    table = filled(
        new_append_table(spark), trade_loads(spark, data_dir), BATCH_CUTOFF_DATES
    )
    table.rollback(2)
    return inspection.partitions(table).drop("current_rows")


PARTITION_STATS_SQL = f"""
    SELECT symbol, count(*) AS record_count, max(batch_no) AS last_version_no
    FROM {LOADS} WHERE batch_no <= 2 GROUP BY symbol
"""


def bucket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and file counts for each of the keyed table's 8 buckets per symbol, to show skew.

    The loads are written in a single upsert that stores one row per id, so the table is already fully compacted.
    """
    return inspection.buckets(
        filled(new_keyed_table(spark), trade_loads(spark, data_dir))
    )


BUCKET_STATS_SQL = f"""
    SELECT symbol, unnest(range(8))::INT AS bucket_no, partition_rows
    FROM (SELECT symbol, count(*) AS partition_rows FROM {latest_writes_sql()} GROUP BY symbol)
"""


def commit_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, file and byte counts and the symbol range written by each daily commit."""
    return inspection.commits(
        populate_daily(new_append_table(spark), trade_loads(spark, data_dir))
    )


COMMIT_FILE_STATS_SQL = f"""
    SELECT day_no AS version_no, count(*) AS added_rows, count(DISTINCT row(symbol)) AS partition_count,
           min(symbol) AS lower_symbol, max(symbol) AS upper_symbol, bool_or(symbol IS NULL) AS contains_null
    FROM {LOADS} GROUP BY day_no
"""
