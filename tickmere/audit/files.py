"""Data file audits: live files, files freed by snapshot expiration, and orphan files.

A file is live in a snapshot if the snapshot or an ancestor added it and none of them deleted it.
These audits only list files. They delete nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmere.audit.snapshots import (
    ADDED,
    DELETED,
    as_forest,
    get_head_ancestors,
    heads,
)
from tickmere.functions.clock import timestamp_ntz_literal
from tickmere.operators.ancestry import index_marked_descendants
from tickmere.operators.ordering import aggregate_preceding
from tickmere.storage import materialize


def get_live_entries(
    history: DataFrame, snapshots: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the distinct manifest entries that are live in each table's head snapshot, with their ``table_id``."""
    ancestors = get_head_ancestors(history, snapshots).select("table_id", "snapshot_id")
    ancestor_entries = materialize(entries.distinct().join(ancestors, "snapshot_id"))
    status = F.col("entry_status")
    join_keys = ["table_id", "file_path"]
    deleted_files = ancestor_entries.filter(status == DELETED).select(*join_keys)
    return (
        ancestor_entries.filter(status == ADDED)
        .drop("entry_status")
        .join(deleted_files, join_keys, "left_anti")
    )


def with_storage_check(live_entries: DataFrame, objects: DataFrame) -> DataFrame:
    """Add an ``in_storage`` flag. A live file missing from storage will fail the next read of its table."""
    stored_files = objects.select(
        F.col("object_path").alias("file_path"), F.lit(True).alias("in_storage")
    )
    return (
        live_entries.join(stored_files, "file_path", "left")
        .fillna({"in_storage": False})
        .select(*live_entries.columns, "in_storage")
    )


def compute_partition_sizes(live_entries: DataFrame) -> DataFrame:
    """Aggregate file counts, record counts and file sizes by table, partition and bucket."""
    return live_entries.groupBy("table_id", "symbol", "bucket_no").agg(
        F.count("*").alias("file_count"),
        F.sum("record_count").alias("record_count"),
        F.sum("file_size_in_bytes").alias("total_bytes"),
        F.min("file_size_in_bytes").alias("smallest_bytes"),
        F.max("file_size_in_bytes").alias("largest_bytes"),
    )


def estimate_scan_costs(
    live_entries: DataFrame, symbol: str, price_above: float
) -> DataFrame:
    """Estimate the files and bytes scanned per table when filtering by symbol, by price, and by both.

    A file is pruned if it is in another symbol's partition or its upper price bound is too low. A file
    with no symbol partition or no price bounds cannot be pruned by the corresponding filter.
    """
    may_match_symbol = F.coalesce(F.col("symbol") == symbol, F.lit(True))
    may_match_price = F.coalesce(F.col("upper_price") > price_above, F.lit(True))
    filters = {
        "symbol": may_match_symbol,
        "price": may_match_price,
        "symbol_and_price": may_match_symbol & may_match_price,
    }
    file_size = F.col("file_size_in_bytes")
    costs = (
        F.struct(
            F.lit(filter_kind).alias("filter_kind"),
            F.count_if(predicate).alias("files_read"),
            F.count("*").alias("files_total"),
            F.sum(F.when(predicate, file_size).otherwise(0)).alias("bytes_read"),
            F.sum(file_size).alias("bytes_total"),
        )
        for filter_kind, predicate in filters.items()
    )
    return (
        live_entries.groupBy("table_id")
        .agg(F.array(*costs).alias("costs"))
        .select("table_id", F.inline("costs"))
    )


def find_expired_files(
    history: DataFrame, snapshots: DataFrame, entries: DataFrame, older_than: datetime
) -> DataFrame:
    """Return the files that are not live in any snapshot once non-head snapshots before ``older_than`` expire.

    Retained snapshots are numbered so that each subtree forms a contiguous range. A manifest entry adds
    or deletes its file over one such range, and the file is still needed if some position is covered by
    an add range and no delete range. This sweep takes two rows per entry, regardless of history length.
    """
    head_flags = (
        heads(history)
        .select(F.col("head_id").alias("snapshot_id"), F.lit(True).alias("is_head"))
        .distinct()
    )
    is_retained = F.col("is_head").isNotNull() | (
        F.col("committed_at") >= timestamp_ntz_literal(older_than)
    )
    ranges = index_marked_descendants(
        as_forest(
            snapshots.join(head_flags, "snapshot_id", "left"),
            is_retained.alias("marked"),
        )
    )

    is_added = F.col("entry_status") == ADDED
    size_cols = ("record_count", "file_size_in_bytes")
    boundaries = materialize(
        entries.filter(F.col("entry_status").isin(ADDED, DELETED))
        .join(ranges.withColumnRenamed("node", "snapshot_id"), "snapshot_id")
        .selectExpr("*", "stack(2, first_mark, 1, end_mark, -1) AS (mark, change)")
        .groupBy("file_path", "tree", "mark")
        .agg(
            F.sum(F.when(is_added, F.col("change")).otherwise(0)).alias("added"),
            F.sum(F.when(~is_added, F.col("change")).otherwise(0)).alias("deleted"),
            *(
                F.max(F.when(is_added, F.col(col_name))).alias(col_name)
                for col_name in size_cols
            ),
        )
    )
    running_totals = aggregate_preceding(
        boundaries,
        ["file_path", "tree"],
        "mark",
        F.sum,
        {"added_before": "added", "deleted_before": "deleted"},
    ).fillna(0, ["added_before", "deleted_before"])
    is_needed = F.bool_or(
        F.expr("added_before + added > 0 AND deleted_before + deleted = 0")
    )
    return (
        running_totals.groupBy("file_path")
        .agg(
            is_needed.alias("needed"),
            *(F.max(col_name).alias(col_name) for col_name in size_cols),
        )
        .filter("NOT needed AND record_count IS NOT NULL")
        .drop("needed")
    )


def with_owning_table(objects: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the objects under a table directory, with the ``table_id`` of the deepest matching directory.

    Joins on each path's parent directories to avoid comparing every path with every table.
    """
    table_dirs = tables.groupBy(F.col("table_path").alias("folder")).agg(
        F.min("table_id").alias("table_id")
    )
    parent_dirs = F.expr(
        "transform(slice(parts, 1, size(parts) - 1), (_, i) -> array_join(slice(parts, 1, i + 1), '/'))"
    )
    return (
        objects.withColumn("parts", F.split("object_path", "/"))
        .select(*objects.columns, F.posexplode(parent_dirs).alias("depth", "folder"))
        .join(materialize(table_dirs), "folder")
        .groupBy(*objects.columns)
        .agg(F.max_by("table_id", "depth").alias("table_id"))
    )


def find_orphan_files(
    objects: DataFrame,
    tables: DataFrame,
    snapshots: DataFrame,
    entries: DataFrame,
    definitions: DataFrame,
    older_than: datetime,
) -> DataFrame:
    """Return old objects in table directories that no manifest entry, snapshot or definition references."""
    referenced_paths = (
        entries.select(F.col("file_path").alias("object_path"))
        .union(snapshots.select("manifest_list"))
        .union(definitions.select("file_path"))
        .distinct()
    )
    old_objects = objects.filter(
        F.col("modified_at") < timestamp_ntz_literal(older_than)
    )
    unreferenced = old_objects.join(referenced_paths, "object_path", "left_anti")
    return with_owning_table(unreferenced, tables).select(
        "object_path", "table_id", "size_bytes", "modified_at"
    )
