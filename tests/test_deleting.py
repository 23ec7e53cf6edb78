"""Tests for deleting rows by predicate."""

from __future__ import annotations

import pytest

from tests.compare import assert_rows_equal
from tests.support import BY_PART, insert, make_table, count_scanned_rows
from tickmere.session import create_isolated_session
from tickmere.tables import Table, inspection, maintenance
from tickmere.tables.naming import view_sql
from tickmere.tables.rewriting import delete


def test_delete_rewrites_only_affected_partitions(spark, tmp_path):
    table = make_table(spark, tmp_path)
    retained_rows = [
        ("a", "a/b %", None),
        ("b", "a/b %", 2),
        ("b", "a/b %", 2),
        ("c", "untouched", 3),
    ]
    deleted_rows = [("d", "a/b %", 0), ("e", None, -1)]
    insert(table, *retained_rows, *deleted_rows)
    table.rename_column("amount", "total")

    version = delete(table, "total < 1")
    assert (version.operation, version.removed_rows, version.added_rows) == (
        "delete",
        5,
        3,
    )
    assert_rows_equal(
        table.read(provenance=["version_no"]), [(*row, 1) for row in retained_rows]
    )
    assert_rows_equal(spark.sql(view_sql(table.path, table.head)), retained_rows)
    assert_rows_equal(
        inspection.files(table).select("version_no", "record_count"), [(1, 1), (2, 3)]
    )
    assert_rows_equal(table.read(version=1), retained_rows + deleted_rows)
    assert_rows_equal(table.changes(1, 2), [("-D", *row) for row in deleted_rows])
    assert delete(table, "total < 1").removed_rows == 0


def test_key_stays_deleted_until_reinserted(spark, tmp_path):
    table = make_table(spark, tmp_path, keyed=True)
    insert(
        table,
        ("moved", "p", 5),
        ("mended", "p", 0),
        ("back", "p", 0),
        ("other", "r", 1),
    )
    insert(table, ("moved", "q", 0), ("mended", "q", 7))
    delete(table, "amount = 0")
    retained_rows = [("mended", "q", 7), ("other", "r", 1)]
    assert_rows_equal(table.read(), retained_rows)
    assert_rows_equal(table.read(where={"part": "p"}), [])
    assert_rows_equal(spark.sql(view_sql(table.path, table.head)), retained_rows)
    assert_rows_equal(
        table.changes(2, 3), [("-D", "moved", "q", 0), ("-D", "back", "p", 0)]
    )

    insert(table, ("back", "p", 0))
    maintenance.compact(table, full=True)
    assert_rows_equal(table.read(), [*retained_rows, ("back", "p", 0)])
    assert table.read(version=2).count() == 4


@pytest.mark.parametrize("keyed", [False, True])
@pytest.mark.parametrize("touched", [1, 9])
def test_delete_counts_only_smaller_of_affected_and_unaffected_partitions(
    spark, tmp_path, monkeypatch, keyed, touched
):
    table = make_table(spark, tmp_path, keyed, layout=[BY_PART])
    input_df = spark.range(1000).selectExpr(
        "string(id) AS id", "'p' || (id % 10) AS part", "id AS amount"
    )
    table.insert(input_df)
    original_collect = type(input_df).collect
    collected_dfs = []
    with monkeypatch.context() as patch:
        patch.setattr(
            type(input_df),
            "collect",
            lambda df: collected_dfs.append(df) or original_collect(df),
        )
        version = delete(table, f"amount < {touched}")

    assert [
        count_scanned_rows(df) for df in collected_dfs if "count" in df.columns
    ] == [100]
    assert (version.removed_rows, version.added_rows) == (100 * touched, 99 * touched)
    assert_rows_equal(table.read().select("amount"), zip(range(touched, 1000)))


@pytest.mark.parametrize("keyed", [False, True])
def test_delete_keeps_per_load_row_counts_accurate(spark, tmp_path, keyed):
    table = make_table(spark, tmp_path, keyed, layout=[BY_PART])
    assert delete(table, "true").removed_rows == 0
    edge_cases = [
        ("a", None, 2),
        ("b", "", None),
        ("c", "long" * 50, 3),
        (None, "a/b %", 3),
        ("d", "p0", 3),
        ("d", "p0", 3),
    ]
    insert(table, *edge_cases, *((str(i), f"p{i}", 0) for i in range(9)))
    insert(table)
    table.set_layout([])
    insert(table, ("e", "p0", 0), ("f", "p1", 3))
    small_split_table = Table(
        create_isolated_session(spark, {"spark.sql.files.maxPartitionBytes": "1m"}),
        table.path,
    )

    for predicate in ("amount = 0", "amount = 1", "amount = 2", "true"):
        retained_rows = table.read().filter(f"({predicate}) IS NOT TRUE").collect()
        delete(small_split_table, predicate)
        assert_rows_equal(table.read(), retained_rows)
        metadata_counts = [
            (load.name, load.rows)
            for load in table.head.loads_of(table.current_version)
            if load.rows
        ]
        assert_rows_equal(table.read_stored().groupBy("_load").count(), metadata_counts)
