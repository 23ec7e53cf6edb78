"""Snapshot audits: changes, lineage, totals, rollback targets and retention."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmere.functions.clock import timestamp_ntz_literal
from tickmere.operators.ancestry import sum_over_ancestors, expand_ancestor_chains
from tickmere.operators.ordering import with_row_number
from tickmere.storage import materialize
from tickmere.tables import Retention

ADDED, DELETED = "added", "deleted"


def as_forest(snapshots: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Convert snapshots to node-parent edges. Commit order is only a locality hint."""
    locality_hint = F.struct("table_id", "committed_at").alias("near")
    return snapshots.select(
        F.col("snapshot_id").alias("node"),
        F.col("parent_id").alias("parent"),
        locality_hint,
        *extra_cols,
    )


def heads(history: DataFrame) -> DataFrame:
    """Return each table's current snapshot as ``head_id``, taken from its latest history entry."""
    return history.groupBy("table_id").agg(
        F.max_by("snapshot_id", "history_id").alias("head_id")
    )


def get_head_ancestors(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each table's head snapshot and all its known ancestors, with ``steps_from_head``."""
    ancestors = expand_ancestor_chains(
        as_forest(snapshots), heads(history).withColumnRenamed("head_id", "start")
    )
    return ancestors.selectExpr(
        "table_id", "node AS snapshot_id", "steps AS steps_from_head"
    )


def _changes(entries: DataFrame) -> DataFrame:
    """Aggregate each snapshot's additions and deletions. Duplicate manifest entries count once."""

    def sum_for_status(status: str, value: Column) -> Column:
        return F.sum(F.when(F.col("entry_status") == status, value).otherwise(0))

    return (
        entries.select(
            "snapshot_id",
            "file_path",
            "entry_status",
            "record_count",
            "file_size_in_bytes",
        )
        .distinct()
        .groupBy("snapshot_id")
        .agg(
            sum_for_status(ADDED, F.lit(1)).alias("added_files"),
            sum_for_status(ADDED, F.col("record_count")).alias("added_records"),
            sum_for_status(ADDED, F.col("file_size_in_bytes")).alias("added_bytes"),
            sum_for_status(DELETED, F.lit(1)).alias("deleted_files"),
            sum_for_status(DELETED, F.col("record_count")).alias("deleted_records"),
        )
    )


def _with_change_counts(snapshots: DataFrame, entries: DataFrame) -> DataFrame:
    changes = _changes(entries)
    return snapshots.join(changes, "snapshot_id", "left").fillna(0, changes.columns[1:])


def _with_recency_rank(snapshots: DataFrame) -> DataFrame:
    return with_row_number(
        snapshots,
        ["table_id"],
        [F.desc("committed_at"), F.desc("snapshot_id")],
        "recency",
    )


def build_snapshot_report(snapshots: DataFrame, entries: DataFrame) -> DataFrame:
    """Return every snapshot with its change counts and ``recency`` rank within its table (1 is the newest)."""
    return _with_change_counts(_with_recency_rank(snapshots), entries)


def build_lineage(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return every history entry, flagging whether its snapshot is still an ancestor of the table's head."""
    return (
        history.join(
            snapshots.select("snapshot_id", "parent_id"), "snapshot_id", "left"
        )
        .join(
            get_head_ancestors(history, snapshots), ["table_id", "snapshot_id"], "left"
        )
        .select(
            *history.columns,
            "parent_id",
            F.col("steps_from_head").isNotNull().alias("is_current_ancestor"),
            "steps_from_head",
        )
    )


def compute_snapshot_totals(snapshots: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute the file and record counts a time travel query would see at each snapshot, on any branch."""
    deltas = {
        "chain_length": F.lit(1),
        "total_files": F.col("added_files") - F.col("deleted_files"),
        "total_records": F.col("added_records") - F.col("deleted_records"),
    }
    forest = as_forest(
        _with_change_counts(snapshots, entries).withColumns(deltas), "table_id", *deltas
    )
    return sum_over_ancestors(forest, list(deltas)).select(
        F.col("node").alias("snapshot_id"), "table_id", *deltas
    )


def find_rollback_targets(
    tables: DataFrame, history: DataFrame, snapshots: DataFrame, as_of: datetime
) -> DataFrame:
    """For each table, find the ancestor of its head that a rollback to ``as_of`` would make current, if any."""
    candidates = snapshots.filter(
        F.col("committed_at") <= timestamp_ntz_literal(as_of)
    ).select("snapshot_id", "committed_at")
    sort_key = F.struct(
        "committed_at", (-F.col("steps_from_head")).alias("nearness"), "snapshot_id"
    )
    targets = (
        get_head_ancestors(history, snapshots)
        .join(candidates, "snapshot_id")
        .groupBy("table_id")
        .agg(F.max(sort_key).alias("target"))
    )
    return (
        tables.join(heads(history), "table_id", "left")
        .join(targets, "table_id", "left")
        .selectExpr(
            "table_id",
            "table_name",
            "head_id",
            "target.snapshot_id AS target_id",
            "target.committed_at AS target_committed_at",
            "-target.nearness AS undone_snapshots",
        )
    )


def evaluate_retention(
    tables: DataFrame,
    history: DataFrame,
    snapshots: DataFrame,
    policy: Retention,
    now: datetime,
) -> DataFrame:
    """Report whether the retention policy keeps each snapshot of the given tables, with the ``reason``."""
    table_snapshots = snapshots.join(tables, "table_id", "left_semi").select(
        "snapshot_id", "table_id", "committed_at"
    )
    reason = (
        F.when(F.col("recency") <= policy.min_versions, "minimum")
        .when(F.col("snapshot_id") == F.col("head_id"), "current")
        .when(F.col("recency") > policy.max_versions, "over_maximum")
        .when(
            F.col("committed_at")
            >= timestamp_ntz_literal(now - timedelta(seconds=policy.max_age_seconds)),
            "young",
        )
        .otherwise("too_old")
    )
    return (
        _with_recency_rank(table_snapshots)
        .join(materialize(heads(history)), "table_id", "left")
        .select("snapshot_id", "table_id", "recency", reason.alias("reason"))
        .withColumn("kept", F.col("reason").isin("minimum", "current", "young"))
    )
