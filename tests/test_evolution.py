"""Tests for schema evolution, partition evolution and table copies."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_rows_equal
from tests.support import (
    BY_ID,
    BY_PART,
    data_files,
    files_read,
    make_df,
    insert,
    make_table,
)
from tickmere.tables import DefinitionError, PartitionField
from tickmere.tables.naming import view_sql
from tickmere.tables.migration import copy_table


@pytest.mark.parametrize("keyed", [False, True])
def test_schema_changes_leave_version_and_data_files_unchanged(spark, tmp_path, keyed):
    table = make_table(spark, tmp_path, keyed)
    insert(table, ("a", "p", 1))
    files = data_files(table)
    table.add_column("note", "string")
    table.rename_column("part", "region")
    table.rename_column("id", "part")
    table.drop_column("amount")
    assert (
        table.current_version,
        len(table.definition.schemas),
        data_files(table),
    ) == (1, 5, files)

    table.insert(
        make_df(
            spark, ("b", "q", "new"), columns="part string, region string, note string"
        )
    )
    for df in (table.read(), spark.sql(view_sql(table.path, table.ledger))):
        assert df.columns == ["part", "region", "note"]
        assert_rows_equal(df, [("a", "p", None), ("b", "q", "new")])
    for old_column in ("id", "amount"):
        with pytest.raises(AnalysisException):
            table.read().select(old_column)


def test_re_added_column_does_not_expose_dropped_values(spark, tmp_path):
    table = make_table(spark, tmp_path / "table")
    insert(table, ("old", "p", 1))
    table.drop_column("amount")
    table.add_column("amount", "int")
    insert(table, ("new", "p", 1))
    assert_rows_equal(table.read().filter("amount IS NULL"), [("old", "p", None)])
    assert_rows_equal(table.read().filter("amount > 0"), [("new", "p", 1)])

    table.rollback(1)
    assert_rows_equal(table.read(), [("old", "p", None)])
    ledger_before = table.ledger
    assert_rows_equal(
        copy_table(table, str(tmp_path / "restored"), version=1, schema_no=1).read(),
        [("old", "p", 1)],
    )
    assert table.ledger == ledger_before


def test_partition_pruning_applies_per_layout(spark, tmp_path):
    table = make_table(spark, tmp_path)
    rows = [(f"id{i}", "pq"[i % 2], i) for i in range(60)]
    insert(table, *rows)
    table.add_partition_field(BY_ID)
    insert(table, *rows)
    table.drop_partition_field(BY_PART)
    insert(table, *rows)
    assert table.current_version == 3
    assert_rows_equal(table.read(where={"part": "p"}), rows[::2] * 3)
    assert files_read(table.read(where={"part": "p"})) == 1 + 4 + 4
    assert files_read(table.read(where={"id": "id7"})) == 2 + 2 + 1
    table.drop_column("part")
    assert table.read().count() == 180


@pytest.mark.parametrize(
    "change",
    [
        lambda table: table.drop_column("id"),
        lambda table: table.drop_column("part"),
        lambda table: table.drop_column("missing"),
        lambda table: table.add_column("AMOUNT", "int"),
        lambda table: table.add_column("_hidden", "int"),
        lambda table: table.rename_column("amount", "part"),
        lambda table: table.add_partition_field(BY_PART),
        lambda table: table.add_partition_field(PartitionField("amount", buckets=0)),
        lambda table: table.drop_partition_field(PartitionField("amount")),
        lambda table: table.read(schema_no=2),
    ],
)
def test_invalid_definition_changes_are_rejected(spark, tmp_path, change):
    table = make_table(spark, tmp_path, keyed=True)
    ledger_before = table.ledger
    with pytest.raises(DefinitionError):
        change(table)
    assert table.ledger == ledger_before
