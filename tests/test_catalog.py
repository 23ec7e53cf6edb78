"""Tests for registering tables in the catalog and querying them by name with Spark SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_rows_equal
from tests.support import (
    BY_ID,
    BY_PART,
    data_files,
    files_read,
    insert,
    make_table,
    count_shuffled_rows,
)
from tickmere.plans.common import scratch_database
from tickmere.tables import ConflictError, NoSuchTable, Table, migration
from tickmere.tables.views import views_of


@pytest.fixture
def named(spark):
    """Yield a catalog and an unused table name in a database that does not exist yet."""
    with scratch_database(spark) as (catalog, database):
        yield catalog, f"{database}.events"


def test_sql_reflects_commits_and_rollbacks_made_by_name_or_path(
    spark, tmp_path, named
):
    catalog, name = named
    table = catalog.register(
        name, make_table(spark, tmp_path / "it's */ hourly", keyed=True).path
    )
    assert_rows_equal(spark.table(name), [])
    insert(table, ("a", "p", 1), ("b", "q", 1))
    assert files_read(spark.sql(f"SELECT * FROM {name} WHERE part = 'p'")) == 1
    insert(table, ("a", "q", 2))
    assert_rows_equal(spark.table(name), [("a", "q", 2), ("b", "q", 1)])
    table.rollback(1)
    assert_rows_equal(spark.table(name), [("a", "p", 1), ("b", "q", 1)])

    insert(Table.open(spark, table.path), ("c", "p", 3))
    assert spark.table(name).count() == 3


def test_sql_prunes_files_of_uncompacted_keyed_table(spark, tmp_path, named):
    catalog, name = named
    table = catalog.register(name, make_table(spark, tmp_path, keyed=True).path)
    table.insert(
        spark.range(3000).selectExpr(
            "string(id) AS id", "concat('p', id % 3) AS part", "0 AS amount"
        )
    )
    insert(table, ("0", "p1", 1))

    by_part_df, by_id_df = (
        spark.sql(f"SELECT * FROM {name} WHERE {predicate}")
        for predicate in ("part = 'p0'", "id = '0'")
    )
    assert (files_read(by_part_df), count_shuffled_rows(by_part_df)) == (
        BY_ID.buckets + 1,
        0,
    )
    assert_rows_equal(by_part_df, [(str(key), "p0", 0) for key in range(3, 3000, 3)])
    assert files_read(by_id_df) == 3 + 2
    assert_rows_equal(by_id_df, [("0", "p1", 1)])


@pytest.mark.parametrize("keyed", [False, True])
def test_sql_reads_time_travel_and_metadata_views(spark, tmp_path, keyed):
    table = make_table(spark, tmp_path, keyed, layout=[BY_PART])
    insert(table, ("a", "p", 1), ("b", "q", 2))
    insert(table, ("undone", "p", 3))
    table.rollback(1)
    insert(table, ("a", "q", None))
    row_count = 2 if keyed else 3
    expected = {
        "SELECT * FROM t_v2": [("a", "p", 1), ("b", "q", 2), ("undone", "p", 3)],
        "SELECT count(*) FROM t": [(row_count,)],
        "SELECT version_no, parent_no, total_rows, total_files FROM t_versions": [
            (1, None, 2, 2),
            (2, 1, 3, 3),
            (3, 1, 3, 3),
        ],
        "SELECT version_no, row_count FROM t_history WHERE is_current_ancestor": [
            (1, 2),
            (1, 2),
            (3, row_count),
        ],
        "SELECT version_no, added_rows, upper_part FROM t_commits": [
            (1, 2, "q"),
            (2, 1, "p"),
            (3, 1, "q"),
        ],
        "SELECT part, record_count, current_rows FROM t_partitions": [
            ("p", 1, row_count - 2),
            ("q", 2, 2),
        ],
        "SELECT version_no, record_count FROM t_files": [(1, 1), (1, 1), (3, 1)],
        "SELECT filled_rows FROM t_schemas WHERE column_name = 'amount'": [
            (row_count - 1,)
        ],
    }
    with views_of(table, "t"):
        for statement, rows in expected.items():
            assert_rows_equal(spark.sql(statement), rows)
    assert not spark.catalog.tableExists("t_versions") and table.current_version == 3


def test_unregistered_table_can_be_reregistered_from_path(spark, tmp_path, named):
    catalog, name = named
    table = catalog.register(name, make_table(spark, tmp_path, keyed=True).path)
    insert(table, ("a", "p", 1))
    files, ledger = data_files(table), table.ledger
    catalog.unregister(name)
    with pytest.raises(NoSuchTable):
        catalog.open(name)

    for _ in range(2):
        assert catalog.register(name, str(tmp_path)).ledger == ledger
    assert data_files(table) == files
    database = name.partition(".")[0]
    assert database in catalog.databases() and catalog.tables(database) == ["events"]


def test_register_rejects_empty_directories_and_name_conflicts(spark, tmp_path, named):
    catalog, name = named
    with pytest.raises(NoSuchTable, match="holds no table"):
        catalog.register(name, str(tmp_path))
    catalog.register(name, make_table(spark, tmp_path / "first").path)
    spark.sql(f"CREATE VIEW {name}_foreign AS SELECT 1 AS one")
    other_table = make_table(spark, tmp_path / "second")
    for existing_name in (name, f"{name}_foreign"):
        with pytest.raises(ConflictError):
            catalog.register(existing_name, other_table.path)


def test_swap_updates_catalog_before_dropping_old_table(
    spark, tmp_path, named, monkeypatch
):
    catalog, name = named
    old_table = catalog.register(name, make_table(spark, tmp_path / "old").path)
    rows = [("a", "p", 1), ("a", "p", 1), (None, None, None)]
    insert(old_table, *rows)
    original_discard = migration.discard

    def discard_after_check(table):
        assert catalog.location(name).endswith("/new")
        return original_discard(table)

    monkeypatch.setattr(migration, "discard", discard_after_check)
    old_files_df = migration.repartition_and_swap(
        catalog, name, str(tmp_path / "new"), [BY_ID]
    )
    assert_rows_equal(old_files_df.select("removed").distinct(), [(True,)])
    assert catalog.open(name).definition.layout == [BY_ID]
    assert_rows_equal(spark.table(name), rows)
    assert not data_files(old_table)
    with pytest.raises(NoSuchTable):
        Table.open(spark, old_table.path)
