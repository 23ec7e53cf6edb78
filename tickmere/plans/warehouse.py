"""Audit jobs for all tables in a catalog export taken at the start of 10 March."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmere.audit import definitions, files, snapshots
from tickmere.plans.common import BUSIEST_SYMBOL, PRICE_FLOOR
from tickmere.sources.datasets import read_dataset
from tickmere.tables import Retention
from tickmere.tables.maintenance import ORPHAN_AGE

EXPORTED_AT = datetime(2025, 3, 10)
ROLLBACK_TIME = datetime(2025, 3, 7)
EXPIRY_TIME = datetime(2025, 3, 8)

_HEADS = "heads AS (SELECT table_id, arg_max(snapshot_id, history_id) AS head_id FROM table_history GROUP BY 1)"
_CHAINS = f"""
    WITH RECURSIVE {_HEADS}, chains AS (
        SELECT heads.table_id, snapshot_id, parent_id, committed_at, 0::BIGINT AS steps
        FROM heads JOIN table_snapshots ON snapshot_id = head_id
        UNION ALL
        SELECT c.table_id, s.snapshot_id, s.parent_id, s.committed_at, steps + 1
        FROM chains c JOIN table_snapshots s ON s.snapshot_id = c.parent_id
    )
"""
_LIVE = f"""
    {_CHAINS}, listed AS (SELECT DISTINCT table_id, e.* FROM chains JOIN manifest_entries e USING (snapshot_id)),
    live AS (
        FROM (FROM listed WHERE entry_status = 'added')
        ANTI JOIN (FROM listed WHERE entry_status = 'deleted') USING (table_id, file_path)
    )
"""
_ALL_ANCESTORS = """
    WITH RECURSIVE ancestors AS (
        SELECT snapshot_id AS start_id, snapshot_id, parent_id FROM table_snapshots
        UNION ALL
        SELECT start_id, s.snapshot_id, s.parent_id
        FROM ancestors a JOIN table_snapshots s ON s.snapshot_id = a.parent_id
    )
"""
_DOCUMENTS = "(SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS doc FROM metadata_files)"


def _read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_dataset(spark, data_dir, name) for name in names]


def _read_live_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.get_live_entries(
        *_read_datasets(
            spark, data_dir, "table_history", "table_snapshots", "manifest_entries"
        )
    )


def catalog_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot's recency rank within its table and its totals for added and deleted files."""
    return snapshots.build_snapshot_report(
        *_read_datasets(spark, data_dir, "table_snapshots", "manifest_entries")
    )


CATALOG_SNAPSHOT_REPORT_SQL = """
    SELECT snapshot_id, table_id, parent_id, operation, committed_at, manifest_list,
           row_number() OVER (PARTITION BY table_id ORDER BY committed_at DESC, snapshot_id DESC) AS recency,
           count(*) FILTER (entry_status = 'added') AS added_files,
           coalesce(sum(record_count) FILTER (entry_status = 'added'), 0)::BIGINT AS added_records,
           coalesce(sum(file_size_in_bytes) FILTER (entry_status = 'added'), 0)::BIGINT AS added_bytes,
           count(*) FILTER (entry_status = 'deleted') AS deleted_files,
           coalesce(sum(record_count) FILTER (entry_status = 'deleted'), 0)::BIGINT AS deleted_records
    FROM table_snapshots LEFT JOIN (SELECT DISTINCT * FROM manifest_entries) USING (snapshot_id)
    GROUP BY 1, 2, 3, 4, 5, 6
"""


def catalog_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each history entry's snapshot is an ancestor of the current snapshot, and at what depth."""
    return snapshots.build_lineage(
        *_read_datasets(spark, data_dir, "table_history", "table_snapshots")
    )


CATALOG_LINEAGE_SQL = f"""
    {_CHAINS}
    SELECT h.*, s.parent_id, steps IS NOT NULL AS is_current_ancestor, steps AS steps_from_head
    FROM table_history h LEFT JOIN chains USING (table_id, snapshot_id)
    LEFT JOIN table_snapshots s ON s.snapshot_id = h.snapshot_id
"""


def catalog_rows_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total file and row counts as of each snapshot, using only metadata."""
    return snapshots.compute_snapshot_totals(
        *_read_datasets(spark, data_dir, "table_snapshots", "manifest_entries")
    )


CATALOG_ROWS_PER_SNAPSHOT_SQL = f"""
    {_ALL_ANCESTORS}, signed AS (
        SELECT DISTINCT *, CASE entry_status WHEN 'added' THEN 1 WHEN 'deleted' THEN -1 END AS sign
        FROM manifest_entries
    ), net AS (SELECT snapshot_id, sum(sign) AS files, sum(sign * record_count) AS records FROM signed GROUP BY 1)
    SELECT start_id AS snapshot_id, table_id, count(*) AS chain_length,
           coalesce(sum(files), 0)::BIGINT AS total_files, coalesce(sum(records), 0)::BIGINT AS total_records
    FROM ancestors LEFT JOIN net USING (snapshot_id) JOIN table_snapshots s ON s.snapshot_id = start_id
    GROUP BY start_id, table_id
"""


def catalog_rollback_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each table's target snapshot for a rollback to the start of 7 March."""
    metadata_dfs = _read_datasets(
        spark, data_dir, "lake_tables", "table_history", "table_snapshots"
    )
    return snapshots.find_rollback_targets(*metadata_dfs, ROLLBACK_TIME)


CATALOG_ROLLBACK_TARGETS_SQL = f"""
    {_CHAINS}, targets AS (
        FROM chains WHERE committed_at <= TIMESTAMP '2025-03-07'
        QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY committed_at DESC, steps) = 1
    )
    SELECT table_id, table_name, head_id, snapshot_id AS target_id, committed_at AS target_committed_at,
           steps AS undone_snapshots
    FROM lake_tables LEFT JOIN heads USING (table_id) LEFT JOIN targets USING (table_id)
"""


def catalog_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which snapshots of the keyed tables the default retention policy keeps, and why."""
    tables_df, *metadata_dfs = _read_datasets(
        spark, data_dir, "lake_tables", "table_history", "table_snapshots"
    )
    keyed_tables_df = tables_df.filter(F.col("table_kind") == "keyed")
    return snapshots.evaluate_retention(
        keyed_tables_df, *metadata_dfs, Retention(), EXPORTED_AT
    )


CATALOG_RETENTION_SQL = f"""
    WITH {_HEADS}
    SELECT snapshot_id, table_id,
           row_number() OVER (PARTITION BY table_id ORDER BY committed_at DESC, snapshot_id DESC) AS recency,
           CASE WHEN recency <= 5 THEN 'minimum' WHEN snapshot_id = head_id THEN 'current'
                WHEN recency > 20 THEN 'over_maximum'
                WHEN committed_at >= TIMESTAMP '2025-03-09 23:00:00' THEN 'young' ELSE 'too_old' END AS reason,
           reason IN ('minimum', 'current', 'young') AS kept
    FROM table_snapshots JOIN lake_tables USING (table_id) LEFT JOIN heads USING (table_id)
    WHERE table_kind = 'keyed'
"""


def catalog_live_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data files in each table's current snapshot and check that they still exist in storage."""
    live_files_df = _read_live_entries(spark, data_dir).select(
        "table_id",
        "snapshot_id",
        "file_path",
        "symbol",
        "bucket_no",
        "record_count",
        "file_size_in_bytes",
    )
    return files.with_storage_check(
        live_files_df, read_dataset(spark, data_dir, "storage_objects")
    )


CATALOG_LIVE_FILES_SQL = f"""
    {_LIVE}
    SELECT table_id, snapshot_id, file_path, symbol, bucket_no, record_count, file_size_in_bytes,
           file_path IN (SELECT object_path FROM storage_objects) AS in_storage
    FROM live
"""


def catalog_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live file, record and byte totals per table, partition and bucket to find compaction candidates."""
    return files.compute_partition_sizes(_read_live_entries(spark, data_dir))


CATALOG_PARTITION_STATS_SQL = f"""
    {_LIVE}
    SELECT table_id, symbol, bucket_no, count(*) AS file_count, sum(record_count)::BIGINT AS record_count,
           sum(file_size_in_bytes)::BIGINT AS total_bytes, min(file_size_in_bytes) AS smallest_bytes,
           max(file_size_in_bytes) AS largest_bytes
    FROM live GROUP BY ALL
"""


def catalog_scan_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate file pruning per table when filtering on the most traded symbol, prices above 1000, or both."""
    return files.estimate_scan_costs(
        _read_live_entries(spark, data_dir), BUSIEST_SYMBOL, PRICE_FLOOR
    )


CATALOG_SCAN_PRUNING_SQL = f"""
    {_LIVE}, tried AS (
        SELECT table_id, file_size_in_bytes AS size, unnest(['symbol', 'price', 'symbol_and_price']) AS filter_kind,
               unnest([symbol <> 'VEXQUOR', upper_price <= 1000, symbol <> 'VEXQUOR' OR upper_price <= 1000])
                   IS NOT TRUE AS is_read
        FROM live
    )
    SELECT table_id, filter_kind, count(*) FILTER (is_read) AS files_read, count(*) AS files_total,
           coalesce(sum(size) FILTER (is_read), 0)::BIGINT AS bytes_read, sum(size)::BIGINT AS bytes_total
    FROM tried GROUP BY ALL
"""


def catalog_expired_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the data files that can be deleted once snapshots committed before 8 March expire."""
    metadata_dfs = _read_datasets(
        spark, data_dir, "table_history", "table_snapshots", "manifest_entries"
    )
    return files.find_expired_files(*metadata_dfs, EXPIRY_TIME)


CATALOG_EXPIRED_FILES_SQL = f"""
    {_ALL_ANCESTORS}, {_HEADS}, remaining AS (
        SELECT snapshot_id AS start_id FROM table_snapshots
        WHERE committed_at >= TIMESTAMP '2025-03-08' OR snapshot_id IN (SELECT head_id FROM heads)
    ), needed AS (
        SELECT file_path FROM remaining JOIN ancestors USING (start_id) JOIN manifest_entries USING (snapshot_id)
        GROUP BY start_id, file_path
        HAVING bool_or(entry_status = 'added') AND NOT bool_or(entry_status = 'deleted')
    )
    SELECT file_path, max(record_count) AS record_count, max(file_size_in_bytes) AS file_size_in_bytes
    FROM manifest_entries JOIN table_snapshots USING (snapshot_id) ANTI JOIN needed USING (file_path)
    WHERE entry_status = 'added' GROUP BY file_path
"""


def catalog_orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unreferenced files older than three days across all tables, as a dry run of orphan file removal."""
    names = (
        "storage_objects",
        "lake_tables",
        "table_snapshots",
        "manifest_entries",
        "metadata_files",
    )
    return files.find_orphan_files(
        *_read_datasets(spark, data_dir, *names), older_than=EXPORTED_AT - ORPHAN_AGE
    )


CATALOG_ORPHAN_FILES_SQL = """
    SELECT object_path, table_id, size_bytes, modified_at
    FROM storage_objects JOIN lake_tables ON starts_with(object_path, table_path || '/')
    WHERE modified_at < TIMESTAMP '2025-03-07' AND object_path NOT IN (
        SELECT file_path FROM manifest_entries UNION SELECT manifest_list FROM table_snapshots
        UNION SELECT file_path FROM metadata_files
    )
    QUALIFY row_number() OVER (PARTITION BY object_path ORDER BY length(table_path) DESC, table_id) = 1
"""


def catalog_recovery_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest valid metadata file from which each table path could be registered."""
    return definitions.find_recovery_points(
        *_read_datasets(spark, data_dir, "metadata_files", "lake_tables")
    )


CATALOG_RECOVERY_POINTS_SQL = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY table_path ORDER BY version_no DESC, file_path DESC) AS place
        FROM {_DOCUMENTS}
    ), chosen AS (FROM ranked WHERE doc IS NOT NULL QUALIFY place = min(place) OVER (PARTITION BY table_path))
    SELECT table_path, table_path IN (SELECT table_path FROM lake_tables) AS registered, file_path, version_no,
           CASE WHEN json_type(doc, '$.current_snapshot_id') LIKE '%BIGINT'
                THEN try_cast(doc ->> 'current_snapshot_id' AS BIGINT) END AS current_snapshot_id,
           coalesce(place - 1, saves) AS skipped_files
    FROM (SELECT table_path, count(*) AS saves FROM ranked GROUP BY 1) LEFT JOIN chosen USING (table_path)
"""


def catalog_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema evolution: the columns added, renamed and dropped across each table's metadata files."""
    return definitions.detect_schema_changes(
        read_dataset(spark, data_dir, "metadata_files")
    )


CATALOG_SCHEMA_CHANGES_SQL = f"""
    WITH saves AS (
        SELECT *, row_number() OVER (PARTITION BY table_path ORDER BY version_no, file_path) AS save_no,
               json_extract(doc, '$.columns[*]') AS items
        FROM {_DOCUMENTS} WHERE json_type(doc, '$.columns') = 'ARRAY'
    ), cols AS (
        SELECT table_path, save_no, try_cast(item ->> 'id' AS BIGINT) AS column_id,
               arg_min(item ->> 'name', place) AS name
        FROM (SELECT table_path, save_no, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM saves)
        WHERE json_type(item, '$.id') LIKE '%BIGINT' AND json_type(item, '$.name') = 'VARCHAR' GROUP BY ALL
    ), pairs AS (
        SELECT table_path, save_no, column_id, old.name AS old_name, cols.name AS new_name
        FROM (SELECT * REPLACE (save_no + 1 AS save_no) FROM cols) old
        FULL JOIN cols USING (table_path, save_no, column_id)
    )
    SELECT table_path, file_path, version_no, column_id,
           CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'dropped' ELSE 'renamed' END
               AS change_kind,
           old_name, new_name,
           EXISTS (FROM cols c WHERE c.table_path = p.table_path AND c.name = p.new_name
                   AND c.column_id <> p.column_id AND c.save_no < p.save_no) AS reuses_name
    FROM pairs p JOIN saves USING (table_path, save_no)
    WHERE save_no > 1 AND old_name IS DISTINCT FROM new_name
"""
