"""Table maintenance: compaction, version expiry and orphan file removal.

Files are deleted only if the current process wrote them, as in a long-running ingestion job. Files from
earlier runs are never touched. They are reported with their sizes and ``removed`` set to false, so that the
storage system's own tooling can delete them.
"""

from __future__ import annotations

import heapq
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmere import storage
from tickmere.functions.clock import timestamp_ntz_literal, utc_now
from tickmere.sources.files import list_files
from tickmere.tables import folders
from tickmere.tables.catalog import Catalog
from tickmere.tables.errors import ConflictError
from tickmere.tables.inspection import (
    list_folder_files,
    join_loads,
    list_load_files,
    with_folder_and_partition,
)
from tickmere.tables.ledger import Ledger, Load, Version
from tickmere.tables.rewriting import TARGET_FILE_BYTES, rewrite, rewrite_partitions
from tickmere.tables.table import Table

MAX_LOADS = 16
ORPHAN_AGE = timedelta(days=3)

# Temporary folders left by interrupted Spark writes. File listings skip them unless they are named explicitly.
_UNFINISHED_WRITES = ("*/_temporary/*", "*/_temporary/*/_temporary/*")
_LISTED = ("file_path", "size_bytes", "modified_at")

log = logging.getLogger(__name__)


def _find_fragmented_partitions(
    table: Table, ledger: Ledger, target_bytes: int
) -> list[tuple[str, str]]:
    """Return the (load, partition) folders that need compaction, using only a file listing.

    A folder qualifies if most of its bytes are in small files and its partition has several such files,
    or if it uses an outdated partition layout.
    """
    loads = ledger.loads_of(ledger.current)
    size = F.col("size_bytes")
    has_old_layout = F.col("load").isin(
        [
            load.name
            for load in loads
            if load.layout_no != len(ledger.definition.layouts)
        ]
    )
    mostly_small = 2 * F.sum(
        F.when(size < target_bytes // 4, size).otherwise(0)
    ) > F.sum(size)
    return (
        list_load_files(table, loads)
        .groupBy("load", "partition")
        .agg(mostly_small.alias("small"), F.count("*").alias("files"))
        .filter(F.col("small") | has_old_layout)
        .withColumn(
            "mergeable", F.sum("files").over(Window.partitionBy("partition")) > 1
        )
        .filter(F.col("mergeable") | has_old_layout)
        .select("load", "partition")
        .collect()
    )


def compact(
    table: Table,
    full: bool = False,
    target_bytes: int = TARGET_FILE_BYTES,
    at: datetime | None = None,
    always_commit: bool = False,
) -> Version | None:
    """Compact small files within each partition to roughly the target size, without changing any rows.

    Unfragmented partitions keep their files. If nothing needs compaction, a version is committed only when
    ``always_commit`` is set. ``full`` always rewrites all data, leaving a keyed table with one stored row per key.
    """
    head = table.head
    if full:
        return rewrite(table, head.loads_of(head.current), target_bytes, at)
    partitions = _find_fragmented_partitions(table, head, target_bytes)
    return (
        rewrite_partitions(table, head, partitions, target_bytes, at)
        if partitions or always_commit
        else None
    )


def merge_small_loads(table: Table, max_loads: int) -> Version | None:
    """Merge small loads to limit a frequently written table to ``max_loads`` loads, without listing files.

    A load is merged only with smaller loads whose combined size matches its own, so each row is rewritten about
    log(table size) times in total. The new version is flagged as ``tidying``.
    """
    head = table.head
    loads = sorted(head.loads_of(head.current), key=lambda load: load.rows)
    if len(loads) <= max_loads:
        return None
    min_loads_to_merge = len(loads) - max_loads + 1
    while len(loads) > min_loads_to_merge and loads[-1].rows > sum(
        load.rows for load in loads[:-1]
    ):
        loads.pop()
    return rewrite(table, loads, tidying=True)


@dataclass(frozen=True)
class ExpiryResult:
    """The expired versions, the loads deleted with them, and the unreferenced loads left in place.

    If a listing was requested, ``files`` contains every file that is no longer referenced, with the columns
    ``file_path``, ``size_bytes``, ``modified_at`` and ``removed``.
    """

    versions: tuple[Version, ...]
    deleted: tuple[Load, ...]
    left: tuple[Load, ...]
    files: DataFrame | None = field(default=None, compare=False)


def _remove_load(table: Table, folder: str) -> bool:
    path = f"{folders.data_folder(table.path)}/{folder}"
    if not storage.remove_tracked_path(table.spark, path):
        return False
    write_folder = path.rpartition("/")[0]
    if not storage.list_tracked_paths(write_folder):
        storage.remove_tracked_path(table.spark, write_folder)
    return True


def _remove_partitions(
    table: Table, before: Sequence[Load], after: Sequence[Load]
) -> list[str]:
    """Delete unreferenced partitions of active loads and return the deleted paths, relative to the data folder."""
    data_path = folders.data_folder(table.path)
    already_excluded = {load.folder: load.without for load in before}
    return [
        load.folder + partition
        for load in after
        for partition in set(load.without).difference(already_excluded[load.folder])
        if storage.remove_tracked_subfolder(
            table.spark, f"{data_path}/{load.folder}", partition.split("/")[1:]
        )
    ]


def _expire_selected_versions(
    table: Table, selector: Callable[[Ledger], Iterable[Version]], listed: bool
) -> ExpiryResult:
    before, after = table.amend(
        lambda ledger: ledger.without_versions([v.number for v in selector(ledger)]),
        every_version=True,
    )
    loads_before = before.needed_loads
    loads_after = after.needed_loads
    files_df = None
    if listed:
        affected_loads = list(set(loads_before) - set(loads_after))
        affected_files_df = join_loads(
            list_folder_files(table, affected_loads), affected_loads, "left_semi"
        )
        files_df = storage.materialize(
            join_loads(affected_files_df, loads_after, "left_anti")
        )

    active_folders = {load.folder for load in loads_after}
    unreferenced = [load for load in loads_before if load.folder not in active_folders]
    is_removed = {
        load: _remove_load(table, load.folder) or not load.rows for load in unreferenced
    }
    deleted, skipped = (
        tuple(load for load in unreferenced if is_removed[load] == status)
        for status in (True, False)
    )
    removed_partitions = _remove_partitions(table, loads_before, loads_after)
    if skipped:
        log.warning(
            "%d unneeded loads of %s stem from earlier runs and were not deleted",
            len(skipped),
            table.path,
        )
    if listed:
        in_removed_load = F.col("folder").isin([load.folder for load in deleted])
        in_removed_partition = F.concat("folder", "partition").isin(removed_partitions)
        files_df = files_df.select(
            *_LISTED, (in_removed_load | in_removed_partition).alias("removed")
        )
    retained = {version.number for version in after.versions}
    return ExpiryResult(
        tuple(v for v in before.versions if v.number not in retained),
        deleted,
        skipped,
        files_df,
    )


def expire_versions(
    table: Table, older_than: datetime = datetime.max, listed: bool = False
) -> ExpiryResult:
    """Expire versions committed strictly before ``older_than`` (all by default), always keeping the current one."""
    return _expire_selected_versions(
        table,
        lambda ledger: (v for v in ledger.versions if v.committed_at < older_than),
        listed,
    )


def apply_retention(
    table: Table, now: datetime | None = None, listed: bool = False
) -> ExpiryResult:
    """Expire versions that fall outside the table's retention policy. Without a policy, nothing expires.

    A ``tidying`` version does not count toward the version limits and is retained as long as its parent.
    """

    def find_expired_versions(ledger: Ledger) -> Iterable[Version]:
        policy = ledger.definition.retention
        if policy is None:
            return []
        cutoff = (now or utc_now()) - timedelta(seconds=policy.max_age_seconds)
        user_versions = (version for version in ledger.versions if not version.tidying)
        most_recent = heapq.nlargest(
            policy.max_versions, ((v.committed_at, v.number) for v in user_versions)
        )
        retained = {
            number
            for rank, (at, number) in enumerate(most_recent)
            if rank < policy.min_versions or at >= cutoff
        }
        return [
            v
            for v in ledger.versions
            if (v.parent if v.tidying else v.number) not in retained
        ]

    return _expire_selected_versions(table, find_expired_versions, listed)


def expire(table: Table, older_than: datetime | None = None) -> ExpiryResult:
    """Expire versions by ``older_than`` if given, otherwise by the retention policy, and list the expired files."""
    if older_than is None:
        return apply_retention(table, listed=True)
    return expire_versions(table, older_than, listed=True)


def tidy(table: Table, max_loads: int = MAX_LOADS) -> None:
    """Merge small loads and apply retention. Writers run this after each commit, and it is usually a no-op."""
    try:
        merge_small_loads(table, max_loads)
    except ConflictError:
        log.info("someone else compacted or rolled back %s meanwhile", table.path)
    if table.definition.retention:
        apply_retention(table)


def _find_unreferenced_files(table: Table) -> DataFrame:
    spark = table.spark
    data_glob = storage.escape_glob(folders.data_folder(table.path))
    patterns = [
        data_glob,
        *(f"{data_glob}/{pattern}" for pattern in _UNFINISHED_WRITES),
    ]
    files_df = list_files(
        spark, [pattern for pattern in patterns if storage.matches_any(spark, pattern)]
    )
    return join_loads(
        with_folder_and_partition(files_df), table.ledger.needed_loads, "left_anti"
    )


def remove_orphans(
    table: Table,
    min_age: timedelta = ORPHAN_AGE,
    dry_run: bool = True,
    now: datetime | None = None,
) -> DataFrame:
    """List the files in the data folder that no version references and that are older than ``min_age``.

    The age threshold protects in-progress writes. Unless ``dry_run`` is set, loads written by this process
    are deleted once all their files exceed it. Returns the columns ``file_path``, ``size_bytes``,
    ``modified_at`` and ``removed``.
    """
    is_old = F.col("modified_at") < timestamp_ntz_literal((now or utc_now()) - min_age)
    unreferenced_df = storage.materialize(_find_unreferenced_files(table))
    removed_folders = []
    if not dry_run:
        data_path = folders.data_folder(table.path)
        tracked_folders = [
            path.removeprefix(f"{data_path}/")
            for path in storage.list_tracked_paths(data_path)
        ]
        ages_df = (
            unreferenced_df.filter(F.col("folder").isin(tracked_folders))
            .groupBy("folder")
            .agg(F.every(is_old).alias("old"))
        )
        orphaned = {row.folder for row in ages_df.filter("old").collect()} - {
            load.folder for load in table.ledger.loads
        }
        removed_folders = [
            folder
            for folder in tracked_folders
            if folder in orphaned and _remove_load(table, folder)
        ]
    return unreferenced_df.filter(is_old).select(
        *_LISTED, F.col("folder").isin(removed_folders).alias("removed")
    )


def vacuum_table(
    table: Table,
    expire_before: datetime | None = None,
    orphan_age: timedelta = ORPHAN_AGE,
) -> ExpiryResult:
    """Run :func:`expire`, then :func:`remove_orphans`. The result's ``files`` combines both listings."""
    result = expire(table, expire_before)
    return replace(
        result,
        files=result.files.union(
            remove_orphans(table, orphan_age, dry_run=False)
        ).distinct(),
    )


def vacuum_database(
    catalog: Catalog,
    database: str,
    expire_before: datetime | None = None,
    orphan_age: timedelta = ORPHAN_AGE,
) -> dict[str, ExpiryResult]:
    """Run :func:`vacuum_table` on every versioned table in a catalog database and return the results by table name."""
    return {
        name: vacuum_table(table, expire_before, orphan_age)
        for name, table in catalog.open_all(database).items()
    }


def maintain(
    table: Table,
    full: bool = False,
    expire_before: datetime | None = None,
    orphan_age: timedelta = ORPHAN_AGE,
) -> DataFrame:
    """Compact and vacuum a table, and return every unreferenced file with its size and ``removed`` flag.

    If ``expire_before`` is omitted, the table's retention policy applies. No step changes the current
    rows, so the table stays readable and an interrupted run can safely be restarted.
    """
    compact(table, full)
    return vacuum_table(table, expire_before, orphan_age).files
