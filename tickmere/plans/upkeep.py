"""Table maintenance jobs: compaction, version expiry, retention and repartitioning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmere.operators.charts import chart
from tickmere.plans.common import (
    ROW_COUNT,
    BATCH_CUTOFF_DATES,
    TOTAL_VALUE,
    TOTAL_VOLUME,
    filled,
    populate_daily,
    union_with_label,
    new_append_table,
    new_keyed_table,
    scratch_database,
    stage_batches,
    trade_loads,
)
from tickmere.plans.sql_parts import (
    LOADS,
    TRADE_SELECT_LIST,
    TOTAL_VOLUME_EXPR,
    latest_writes_sql,
)
from tickmere.session import create_local_df
from tickmere.storage import create_scratch_folder
from tickmere.tables import Table, maintenance, migration
from tickmere.trades import LOOKUP_BUCKETS, TRADE_COLUMNS


def _summarize_table(table: Table) -> DataFrame:
    """Return totals and file counts per symbol, along with the current version number and operation."""
    ledger = table.ledger
    operation = ledger.current and ledger.version(ledger.current).operation
    metrics = [ROW_COUNT, TOTAL_VALUE, TOTAL_VOLUME]
    return (
        chart(table.read(provenance=["file_path"]), ["symbol", "file_path"], metrics)
        .groupBy("symbol")
        .agg(
            F.lit(ledger.current).cast("int").alias("version_no"),
            F.lit(operation).cast("string").alias("operation"),
            *(F.sum(metric.name).alias(metric.name) for metric in metrics),
            F.count("*").alias("file_count"),
        )
    )


def compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a week of daily files via the catalog; return per-symbol totals and file counts before and after."""
    source_table = populate_daily(new_append_table(spark), trade_loads(spark, data_dir))
    with scratch_database(spark) as (catalog, database):
        table = catalog.register(f"{database}.trades", source_table.path)
        before_df = _summarize_table(table)
        maintenance.compact(table, always_commit=True)
        return union_with_label(
            "stage", {"before": before_df, "after": _summarize_table(table)}
        )


COMPACT_FILES_SQL = f"""
    SELECT unnest(['before', 'after']) AS stage, symbol,
           (SELECT max(day_no) FROM {LOADS}) + unnest([0, 1]) AS version_no,
           unnest(['append', 'replace']) AS operation, row_count, total_value, total_volume
    FROM (SELECT symbol, count(*) AS row_count, sum(price) AS total_value, {TOTAL_VOLUME_EXPR} FROM trade_loads GROUP BY 1)
"""


def compact_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully compact three upserts and return the stored rows without merge-on-read: exactly one per trade id."""
    table = filled(
        new_keyed_table(spark), trade_loads(spark, data_dir), BATCH_CUTOFF_DATES
    )
    maintenance.compact(table, full=True)
    return table.read_stored().select(*TRADE_COLUMNS)


COMPACT_KEYED_SQL = f"SELECT {TRADE_SELECT_LIST} FROM {latest_writes_sql()}"


def expire_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire versions committed before 8 March and return each version's readable and freed row counts.

    Only version 1's files are deleted. Version 2 rewrote them into files that later versions still reference.
    """
    table = new_append_table(spark)
    first_batch, second_batch, third_batch = stage_batches(
        table, trade_loads(spark, data_dir), BATCH_CUTOFF_DATES
    )
    versions = [
        table.commit(first_batch, at=datetime(2025, 3, 6)),
        maintenance.compact(table, full=True, at=datetime(2025, 3, 7)),
        table.commit(second_batch, at=datetime(2025, 3, 8)),
        table.commit(third_batch, at=datetime(2025, 3, 10)),
    ]
    expiry = maintenance.expire_versions(table, older_than=datetime(2025, 3, 8))

    freed_rows_by_version = {load.version_no: load.rows for load in expiry.deleted}
    status = create_local_df(
        spark,
        (
            (
                v.number,
                v.operation,
                v in expiry.versions,
                freed_rows_by_version.get(v.number, 0),
            )
            for v in versions
        ),
        "version_no int, operation string, expired boolean, freed_rows bigint",
    )
    totals = table.version_totals("row_count")
    n_rows = F.when(~F.col("expired"), F.coalesce("row_count", F.lit(0))).alias(
        "row_count"
    )
    return status.join(totals, "version_no", "left").select(
        "version_no", "operation", "expired", n_rows, "freed_rows"
    )


EXPIRE_VERSIONS_SQL = f"""
    SELECT unnest([1, 2, 3, 4]) AS version_no, unnest(['append', 'replace', 'append', 'append']) AS operation,
           unnest([true, true, false, false]) AS expired,
           unnest([NULL, NULL, count(*) FILTER (batch_no <= 2), count(*)]) AS row_count,
           unnest([count(*) FILTER (batch_no = 1), 0, 0, 0]) AS freed_rows
    FROM {LOADS}
"""


def retention_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the keyed table's retention policy (one hour, 5 to 20 versions) right after its last daily load.

    Returns each version's retention status, with the row count and total volume of the retained versions.
    """
    table = populate_daily(new_keyed_table(spark), trade_loads(spark, data_dir))
    versions = table.ledger.versions
    expiry = maintenance.apply_retention(
        table, now=max((v.committed_at for v in versions), default=None)
    )

    status = create_local_df(
        spark,
        ((v.number, v.committed_at, v not in expiry.versions) for v in versions),
        "version_no int, committed_at timestamp_ntz, kept boolean",
    )
    totals = table.version_totals("row_count", {"total_volume": "volume"})
    n_rows = F.when(F.col("kept"), F.coalesce("row_count", F.lit(0)))
    return status.join(totals, "version_no", "left").withColumn("row_count", n_rows)


RETENTION_POLICY_SQL = f"""
    WITH versions AS (
        SELECT day_no AS version_no, (load_date + 1)::TIMESTAMP AS committed_at,
               day_no > max(day_no) OVER () - 5 AS kept
        FROM (SELECT DISTINCT day_no, load_date FROM {LOADS})
    ), shown AS (
        SELECT version_no, trade_id, volume FROM versions JOIN {LOADS} ON day_no <= version_no
        WHERE kept AND trade_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY version_no, trade_id ORDER BY load_date DESC, write_id DESC) = 1
    )
    SELECT version_no, committed_at, kept, CASE WHEN kept THEN count(trade_id) END AS row_count, {TOTAL_VOLUME_EXPR}
    FROM versions LEFT JOIN shown USING (version_no) GROUP BY version_no, committed_at, kept
"""


def repartition_and_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the append table into 16 trade id buckets under the same name; return rows with their buckets."""
    source_table = filled(new_append_table(spark), trade_loads(spark, data_dir))
    with scratch_database(spark) as (catalog, database):
        table_name = f"{database}.trades"
        catalog.register(table_name, source_table.path)
        migration.repartition_and_swap(
            catalog, table_name, create_scratch_folder(spark, "by-id"), [LOOKUP_BUCKETS]
        )
        return catalog.open(table_name).read(provenance=["bucket_no"])


REPARTITION_AND_SWAP_SQL = f"SELECT {TRADE_SELECT_LIST} FROM trade_loads"
