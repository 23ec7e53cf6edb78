"""Tests for incrementally maintained summaries, changelogs and distinct counts."""

from __future__ import annotations

from datetime import date

import pytest

from tests.compare import assert_rows_equal
from tests.support import DEFAULT_SCHEMA, make_df, insert, make_table
from tickmere.tables import NoSuchVersion, Table, maintenance
from tickmere.tables.derived import Changelog, DistinctCounts, Summary

NAN, INFINITY = float("nan"), float("inf")
PRICE_SCHEMA = "id string, part string, price double"


def test_summary_retracts_values_without_precision_loss(spark, tmp_path):
    table = Table.create(spark, str(tmp_path / "table"), PRICE_SCHEMA, key=["id"])
    summary = Summary(
        table, str(tmp_path / "summary"), ["part"], "rows", {"total": "price"}
    )
    assert not summary.refresh()

    def upsert_and_refresh(*rows):
        table.insert(make_df(spark, *rows, columns=PRICE_SCHEMA))
        assert summary.refresh() and not summary.refresh()
        return summary.read()

    initial_rows = [
        ("a", "p", 0.1),
        ("b", "p", 1e300),
        ("c", "q", NAN),
        ("d", None, INFINITY),
        ("e", "", 1e-30),
    ]
    assert_rows_equal(
        upsert_and_refresh(*initial_rows),
        [("p", 2, 1e300), ("q", 1, NAN), (None, 1, INFINITY), ("", 1, 1e-30)],
    )
    updated_rows = [("b", "p", 0.2), ("c", "q", None), ("d", "", 0.0)]
    assert_rows_equal(
        upsert_and_refresh(*updated_rows),
        [("p", 2, 0.3), ("q", 1, None), ("", 2, 1e-30)],
    )


@pytest.mark.parametrize("keyed", [False, True])
def test_summary_stays_consistent_after_compaction_rollback_and_expiry(
    spark, tmp_path, keyed
):
    table = make_table(spark, tmp_path / "table", keyed)
    summary = Summary(
        table, str(tmp_path / "summary"), ["part"], "rows", {"total": "amount"}
    )
    steps = [
        lambda: insert(table, ("a", "p", -(2**31)), ("b", "p", 2)),
        lambda: (insert(table, ("a", "q", 5)), maintenance.compact(table, full=True)),
        lambda: table.rollback(1),
        lambda: (insert(table, ("b", "q", 7)), maintenance.expire_versions(table)),
    ]
    for step in steps:
        step()
        summary.refresh()
        expected_df = spark.sql(
            "SELECT part, count(*), sum(amount) FROM {rows} GROUP BY part",
            rows=table.read(),
        )
        assert_rows_equal(summary.read(), expected_df.collect())


def test_changelog_emits_each_step_once(spark, tmp_path):
    table = make_table(spark, tmp_path / "table", keyed=True)
    changelog = Changelog(table, str(tmp_path / "log"))
    insert(table, ("a", "p", 1))
    assert (changelog.refresh(), changelog.refresh()) == (1, 0)
    table.add_column("note", "string")
    table.insert(
        make_df(
            spark,
            ("a", "p", 1, "x"),
            ("b", "p", 2, None),
            columns=f"{DEFAULT_SCHEMA}, note string",
        )
    )
    maintenance.compact(table, full=True)
    table.rollback(1)
    assert Changelog(table, str(tmp_path / "log")).refresh() == 3
    assert_rows_equal(
        changelog.table.read().select("step_no", "row_kind", "id", "note"),
        [
            (1, "+I", "a", None),
            (2, "-U", "a", None),
            (2, "+U", "a", "x"),
            (2, "+I", "b", None),
        ]
        + [(4, "-U", "a", "x"), (4, "+U", "a", None), (4, "-D", "b", None)],
    )


def test_compaction_changelog_emits_only_after_full_compaction(spark, tmp_path):
    table = make_table(spark, tmp_path / "table", keyed=True)
    changelog = Changelog(table, str(tmp_path / "log"), at_compactions=True)
    insert(table, ("a", "p", 1), ("b", "q", 1))
    insert(table, ("a", "p", 2))
    assert maintenance.compact(table) and maintenance.merge_small_loads(
        table, max_loads=1
    )
    assert changelog.refresh() == 0
    maintenance.compact(table, full=True)
    assert changelog.refresh() == 1
    assert_rows_equal(
        changelog.table.read().select("row_kind", "id", "amount"),
        [("+I", "a", 2), ("+I", "b", 1)],
    )


def test_changelog_raises_when_last_processed_version_has_expired(spark, tmp_path):
    table = make_table(spark, tmp_path / "table", keyed=True)
    changelog = Changelog(table, str(tmp_path / "log"))
    insert(table, ("a", "p", 1))
    changelog.refresh()
    insert(table, ("a", "p", 2))
    maintenance.expire_versions(table)
    with pytest.raises(NoSuchVersion, match="fell behind"):
        changelog.refresh()


def test_distinct_counts_update_incrementally(spark, tmp_path):
    counts = DistinctCounts(spark, str(tmp_path), ["part"], "day", "id")
    monday = date(2025, 3, 3)
    tuesday = date(2025, 3, 4)

    def make_load(day, *ids):
        return make_df(
            spark,
            *((value, None, day) for value in ids),
            columns="id string, part string, day date",
        )

    assert (
        counts.add(make_load(monday, "a", "", None))
        == counts.add(make_load(tuesday, "a", "b"))
        == 1
    )
    assert counts.add(make_load(tuesday, "a", "b")) == 0
    assert_rows_equal(counts.read("ids"), [(None, monday, 3, 2), (None, tuesday, 5, 3)])
