"""End-to-end tests of common SQL and CLI workflows on the append and keyed trade tables, using synthetic trades."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.compare import assert_rows_equal
from tickmere import trades
from tickmere.cli import main
from tickmere.plans.common import scratch_database


@pytest.fixture
def names(spark, tmp_path):
    """Register an empty append table and an empty keyed table, and yield their qualified names."""
    with scratch_database(spark) as (catalog, database):
        catalog.register(
            f"{database}.every",
            trades.append_table(spark, str(tmp_path / "every")).path,
        )
        catalog.register(
            f"{database}.latest",
            trades.keyed_table(spark, str(tmp_path / "latest")).path,
        )
        yield f"{database}.every", f"{database}.latest"


def run(*args: str) -> None:
    assert main(args) == 0


def test_upsert_compact_and_rollback(spark, names):
    _, keyed_table = names
    run(
        "insert",
        keyed_table,
        "VALUES ('demo-1', 'ABC', 1500, 10, TIMESTAMP_NTZ '2026-01-20 10:00:00')",
    )
    run(
        "insert",
        keyed_table,
        "VALUES ('demo-1', 'ABC', 1550, 25, TIMESTAMP_NTZ '2026-01-20 10:05:00')",
    )
    updated_rows = [("demo-1", "ABC", 1550.0, 25, datetime(2026, 1, 20, 10, 5))]
    assert_rows_equal(
        spark.sql(f"SELECT * FROM {keyed_table} WHERE trade_id = 'demo-1'"),
        updated_rows,
    )

    run("compact", keyed_table)
    run(
        "insert",
        keyed_table,
        "VALUES ('demo-2', 'ABC', 1510, 10, TIMESTAMP_NTZ '2026-01-20 10:00:00')",
    )
    assert_rows_equal(
        spark.sql(f"SELECT count(*) FROM {keyed_table} WHERE symbol = 'ABC'"), [(2,)]
    )
    run("rollback", keyed_table, "--version", "2")
    assert_rows_equal(spark.table(keyed_table), updated_rows)


def test_rollback_removes_test_trades(spark, names):
    append_table, _ = names
    timestamp_sql = "TIMESTAMP_NTZ '2026-02-28 10:00:00'"
    run("insert", append_table, f"VALUES ('real', 'ABC', 1200, 1, {timestamp_sql})")
    run(
        "insert",
        append_table,
        f"VALUES ('drill-1', 'ABC', 999.99, 10, {timestamp_sql}), ('drill-2', 'XYZ', 888.88, 20, {timestamp_sql})",
    )
    run(
        "insert",
        append_table,
        f"VALUES ('drill-3', 'XYZ', 998.99, 10, {timestamp_sql})",
    )
    for version, expected_count in ((3, 3), (2, 2), (1, 0)):
        run("rollback", append_table, "--version", str(version))
        assert (
            spark.sql(
                f"SELECT * FROM {append_table} WHERE trade_id LIKE 'drill-%'"
            ).count()
            == expected_count
        )


def test_dropped_and_readded_column_is_null_in_sql(spark, names):
    append_table, _ = names
    run(
        "insert",
        append_table,
        "VALUES ('real', 'ABC', 1200, 1, TIMESTAMP_NTZ '2026-02-28 10:00:00')",
    )
    run("alter", append_table, "--drop", "trade_time")
    run("alter", append_table, "--add", "trade_time", "timestamp_ntz")
    assert_rows_equal(
        spark.sql(
            f"SELECT trade_id, trade_time FROM {append_table} WHERE trade_time IS NULL"
        ),
        [("real", None)],
    )
