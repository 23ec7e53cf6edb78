"""Tests for compaction, expiry, retention and orphan removal, including the files they must preserve."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tests.compare import assert_rows_equal
from tests.support import (
    BY_PART,
    NOON,
    backdate,
    data_files,
    make_df,
    insert,
    make_table,
)
from tickmere import storage
from tickmere.session import create_isolated_session
from tickmere.tables import ConflictError, NoSuchVersion, Table, inspection, maintenance
from tickmere.tables.migration import discard

FOUR_DAYS = timedelta(days=4)


def _write_uncommitted(table, *rows) -> set:
    """Stage rows without committing them and return the new data files."""
    files_before = set(data_files(table))
    table.stage(make_df(table.spark, *rows))
    return set(data_files(table)) - files_before


def test_compaction_merges_small_loads_and_skips_large_loads(spark, tmp_path):
    table = make_table(spark, tmp_path)
    large_commit = table.insert(
        spark.range(3000).selectExpr(
            "md5(string(id)) AS id", "'p' AS part", "0 AS amount"
        )
    )
    assert maintenance.compact(table, target_bytes=100_000) is None
    for amount in (1, 2, 3):
        insert(table, ("a", "p", amount))
    rows = table.read().collect()

    compaction = maintenance.compact(table, target_bytes=100_000)
    assert (compaction.operation, compaction.added_rows, compaction.removed_rows) == (
        "replace",
        3,
        3,
    )
    assert_rows_equal(
        inspection.files(table).select("version_no", "record_count"),
        [(large_commit.number, 3000), (5, 3)],
    )
    assert_rows_equal(table.read(), rows)
    assert_rows_equal(table.read(version=4), rows)
    assert_rows_equal(table.changes(3, 5), [("+I", "a", "p", 3)])
    assert maintenance.compact(table, target_bytes=100_000) is None


@pytest.mark.parametrize("keyed", [False, True])
def test_compaction_merges_small_files_within_a_load_and_skips_healthy_partitions(
    spark, tmp_path, keyed
):
    small_files_session = create_isolated_session(
        spark, {"spark.sql.files.maxRecordsPerFile": "1"}
    )
    rows = [(str(i), "a/b", i) for i in range(30)] + [("healthy", "q", 0)]
    insert(make_table(small_files_session, tmp_path, keyed, layout=[BY_PART]), *rows)
    table = Table.open(spark, str(tmp_path))
    (healthy_file,) = (path for path in data_files(table) if "=q" in str(path))

    compaction = maintenance.compact(table)
    assert (compaction.added_rows, compaction.removed_rows, compaction.full) == (
        30,
        30,
        False,
    )
    assert_rows_equal(
        inspection.files(table).select("version_no", "record_count"), [(1, 1), (2, 30)]
    )
    assert_rows_equal(table.read(version=1), rows)
    assert maintenance.compact(table) is None

    assert_rows_equal(
        maintenance.expire(table, datetime.max).files.select("removed"), [(True,)] * 30
    )
    assert len(data_files(table)) == 2 and healthy_file in data_files(table)
    assert_rows_equal(table.read(), rows)
    assert_rows_equal(
        inspection.commits(table).select("version_no", "added_files"), [(1, 1), (2, 1)]
    )


def test_rewrite_preserves_concurrent_writes_and_conflicts_with_rollback(
    spark, tmp_path
):
    table = make_table(spark, tmp_path, keyed=True)
    insert(table, ("a", "p", 1), ("b", "p", 1))
    insert(table, ("a", "p", 2))
    loads_to_rewrite = table.ledger.loads_of(2)
    insert(table, ("a", "q", 3))
    maintenance.rewrite(table, loads_to_rewrite)
    assert_rows_equal(table.read(), [("a", "q", 3), ("b", "p", 1)])
    table.rollback(1)
    with pytest.raises(ConflictError):
        maintenance.rewrite(table, loads_to_rewrite)


def test_expiry_deletes_only_unreferenced_files(spark, tmp_path):
    table = make_table(spark, tmp_path)
    insert(table, ("a", "p", 1), at=NOON)
    replaced_files = set(data_files(table))
    maintenance.compact(table, full=True, at=NOON + timedelta(days=1))
    insert(table, ("b", "p", 2), at=NOON + timedelta(days=2))
    all_files = set(data_files(table))

    expiry = maintenance.expire_versions(table, NOON + timedelta(days=2))
    assert [version.number for version in expiry.versions] == [1, 2]
    assert set(data_files(table)) == all_files - replaced_files
    with pytest.raises(NoSuchVersion, match="has expired"):
        table.read(version=2)
    assert maintenance.expire_versions(table) == maintenance.ExpiryResult((), (), ())
    assert_rows_equal(table.read(), [("a", "p", 1), ("b", "p", 2)])
    assert_rows_equal(
        inspection.versions(table).select("version_no", "total_rows", "added_files"),
        [(3, 2, 1)],
    )


def test_orphan_removal_deletes_only_old_unreferenced_files(spark, tmp_path):
    table = make_table(spark, tmp_path / "table")
    insert(table, ("a", "p", 1))
    insert(table, ("undone", "p", 2))
    table.rollback(1)
    old_orphans = _write_uncommitted(table, ("old", "p", 3), ("old", "a b/%", 3))
    backdate(data_files(table), FOUR_DAYS)
    _write_uncommitted(table, ("fresh", "p", 4))
    all_files = set(data_files(table))

    assert_rows_equal(
        maintenance.remove_orphans(table).select("removed"), [(False,)] * 2
    )
    assert set(data_files(table)) == all_files
    assert_rows_equal(
        maintenance.remove_orphans(table, dry_run=False).select("removed"),
        [(True,)] * 2,
    )
    assert set(data_files(table)) == all_files - old_orphans
    assert table.read(version=2).count() == 2


def test_files_from_previous_runs_are_listed_but_never_deleted(
    spark, tmp_path, monkeypatch
):
    table = make_table(spark, tmp_path)
    insert(table, ("a", "p", 1))
    _write_uncommitted(table, ("old", "p", 2))
    # Simulate a partial file left by a killed writer process.
    partial_file = (
        tmp_path / "data/write-id=0/_temporary/0/_temporary/attempt_0/part.parquet"
    )
    partial_file.parent.mkdir(parents=True)
    partial_file.write_bytes(b"PAR1")
    previous_run_files = set(data_files(table))
    backdate(previous_run_files, FOUR_DAYS)

    monkeypatch.setattr(storage, "_made_in_this_run", set())
    report_df = maintenance.maintain(table, full=True, expire_before=datetime.max)
    assert_rows_equal(report_df.select("removed"), [(False,)] * 3)
    assert not discard(table)
    assert not storage.remove_tracked_path(spark, table.path)
    assert previous_run_files <= set(data_files(table))
    assert_rows_equal(table.read(), [("a", "p", 1)])


@pytest.mark.parametrize("failing_step", ["expire", "remove_orphans"])
def test_maintenance_can_be_rerun_after_interruption(
    spark, tmp_path, monkeypatch, failing_step
):
    table = make_table(spark, tmp_path, keyed=True)
    insert(table, ("a", "p", 1))
    insert(table, ("a", "q", 2))
    backdate(_write_uncommitted(table, ("b", "p", 3)), FOUR_DAYS)

    def raise_interrupted(*_args, **_kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(maintenance, failing_step, raise_interrupted)
        maintenance.maintain(table, full=True, expire_before=datetime.max)
    assert_rows_equal(table.read(), [("a", "q", 2)])
    maintenance.maintain(table, full=True, expire_before=datetime.max)
    assert_rows_equal(
        inspection.read_raw_files(table).select(table.columns), [("a", "q", 2)]
    )
