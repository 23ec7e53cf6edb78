"""Tests that late, multipart, rolled-back and retried batches are committed or rejected, never silently dropped."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.support import DEFAULT_SCHEMA, make_df, insert, make_table
from tickmere.streaming.batches import IMMEDIATE_TRIGGER
from tickmere.streaming.loads import start_daily_changelog
from tickmere.streaming.replay import Replay
from tickmere.tables import ConflictError, Table, maintenance
from tickmere.tables.derived import Changelog, DistinctCounts
from tickmere.tables.loading import deliver, load_daily


def make_march_df(spark, *rows):
    """Build a DataFrame from (day of March 2025, id, amount) tuples."""
    dated_rows = ((key, "p", amount, date(2025, 3, day)) for day, key, amount in rows)
    return make_df(spark, *dated_rows, columns=f"{DEFAULT_SCHEMA}, day date")


@pytest.mark.parametrize("keyed", [False, True])
def test_loads_late_multipart_and_rolled_back_batches_idempotently(
    spark, tmp_path, keyed
):
    table = make_table(spark, tmp_path, keyed)

    def load(*rows, part=""):
        reopened = Table.open(spark, table.path)
        return [
            version.number
            for version in load_daily(
                reopened, make_march_df(spark, *rows), "day", ["amount"], part
            )
        ]

    assert load((3, "a", 30), (5, "a", 50), (5, "b", 52)) == [1, 2]
    assert load((4, "a", 99), (4, "c", 40)) == [3]
    with pytest.raises(ConflictError, match="part name"):
        load((5, "b", 51), (6, "d", 60))
    assert load((5, "b", 51), (5, "c", 53), part="second") == [4]
    table.rollback(3)
    assert load((5, "b", 51), (5, "c", 53), part="second") == [5]

    maintenance.compact(table)
    maintenance.expire_versions(table)
    assert (
        load((5, "b", 52), (4, "c", 40), (5, "a", 50), (4, "a", 99), (3, "a", 30)) == []
    )
    superseded_rows = [] if keyed else [("a", 30), ("a", 99), ("b", 51), ("c", 40)]
    assert_rows_equal(
        table.read().select("id", "amount"),
        [("a", 50), ("b", 52), ("c", 53), *superseded_rows],
    )


def test_changelog_stream_accepts_late_and_multipart_batches(spark, tmp_path):
    input_df = make_march_df(
        spark, (5, "a", 10), (4, "a", 20), (4, "b", 21), (5, "a", 30)
    )
    replay = Replay(input_df, F.floor(F.col("amount") / 10))
    changelog = Changelog(
        make_table(spark, tmp_path / "table", keyed=True), str(tmp_path / "changes")
    )
    replay.play(
        start_daily_changelog(
            replay.stream(),
            "day",
            ["amount"],
            changelog,
            str(tmp_path / "run"),
            IMMEDIATE_TRIGGER,
        )
    )
    changes_df = changelog.table.read().select(
        F.day("delivery_day"), "row_kind", "id", "amount"
    )
    assert_rows_equal(
        changes_df,
        [
            (5, "+I", "a", 10),
            (4, "+I", "b", 21),
            (5, "-U", "a", 10),
            (5, "+U", "a", 30),
        ],
    )


def test_distinct_counts_accept_late_and_multipart_batches(spark, tmp_path):
    counts = DistinctCounts(spark, str(tmp_path), ["part"], "day", "id")
    assert counts.add(make_march_df(spark, (3, "a", 0), (5, "b", 0))) == 2
    assert counts.add(make_march_df(spark, (4, "c", 0))) == 1
    with pytest.raises(ConflictError):
        counts.add(make_march_df(spark, (4, "d", 0), (4, "a", 0)))
    assert [
        counts.add(make_march_df(spark, (4, "d", 0), (4, "a", 0)), part="second")
        for _ in range(2)
    ] == [1, 0]
    assert_rows_equal(
        counts.read("ids").select(F.day("day"), "row_count", "ids"),
        [(3, 1, 1), (4, 4, 3), (5, 5, 4)],
    )
