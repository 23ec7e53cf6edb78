"""End-to-end CLI tests, from publishing messages to table maintenance."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

import tickmere
from tests.support import BY_ID, BY_PART, insert, make_table
from tickmere.cli import main
from tickmere.plans.common import scratch_database


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_cli


def test_publish_ingest_and_query_by_table_name(spark, run, odd_dir, tmp_path):
    publish_args = (
        "publish",
        f"{odd_dir}/trade_loads.parquet",
        tmp_path / "log",
        "week-10",
        "--topic",
        "ticks",
    )
    assert "is published" in run(*publish_args)
    assert "already" in run(*publish_args)
    assert "ticks" in run("topics", tmp_path / "log")
    assert '"trade_id"' in run("peek", tmp_path / "log", "--topic", "ticks")
    with scratch_database(spark) as (_, database):
        paths = [tmp_path / name for name in ("log", "append", "keyed", "checkpoint")]
        run("ingest", *paths, "--topic", "ticks", "--database", database, "--drain")
        assert "all_trades, current_trades" in run(
            "browse", f"{database}.current_trades"
        )
        assert "committed version 2" in run(
            "compact", f"{database}.all_trades", "--full"
        )
        run("repartition", f"{database}.all_trades", tmp_path / "by-id", "trade_id:4")
        assert "|90 " in run("sql", f"SELECT count(*) FROM {database}.all_trades")


def test_load_and_maintenance_by_table_path(spark, run, odd_dir, tmp_path):
    table_path = tmp_path / "table"
    assert "committed 6 versions" in run(
        "load", f"{odd_dir}/trade_loads.parquet", table_path, "--keyed"
    )
    assert "+I" in run("changes", table_path, 1, 6, "--rows", 100)
    assert "version 2 is current" in run("rollback", table_path, "--version", 2)
    for report in (
        "versions",
        "history",
        "commits",
        "files",
        "partitions",
        "buckets",
        "schemas",
    ):
        run("inspect", table_path, report, "--output", tmp_path / report)
        assert not spark.read.parquet(str(tmp_path / report)).isEmpty()
    assert "[1, 3, 4, 5, 6]" in run(
        "expire", table_path, "--older-than", "2999-01-01T00:00:00+02:00"
    )
    assert "file_path" in run("maintain", table_path) and "file_path" in run(
        "orphans", table_path
    )
    assert "VEXQUOR" in run(
        "sql", "SELECT DISTINCT symbol FROM t", "--table", f"t={table_path}"
    )
    assert "VEXQUOR" in run("job", "count_by_symbol", odd_dir)


def test_maintenance_reports_but_does_not_delete_files_from_another_process(
    spark, run, odd_dir, tmp_path
):
    table_path = tmp_path / "table"
    load_cmd = [
        sys.executable,
        "-m",
        "tickmere",
        "load",
        f"{odd_dir}/trade_loads.parquet",
        str(table_path),
    ]
    submit_args = "--master local[2] --conf spark.ui.enabled=false pyspark-shell"
    env = os.environ | {
        "PYSPARK_SUBMIT_ARGS": submit_args,
        "PYTHONPATH": str(Path(tickmere.__file__).parents[1]),
    }
    subprocess.run(
        load_cmd, check=True, cwd=tmp_path, env=env, capture_output=True, timeout=300
    )
    external_files = {
        path: path.stat().st_size for path in table_path.rglob("*.parquet")
    }

    def read_retained_files(report: str) -> dict[Path, int]:
        rows = (
            spark.read.parquet(str(tmp_path / report)).filter("NOT removed").collect()
        )
        return {Path.from_uri(row.file_path): row.size_bytes for row in rows}

    run("compact", table_path, "--full")
    output = run(
        "expire",
        table_path,
        "--older-than",
        "2999-01-01",
        "--output",
        tmp_path / "expired",
    )
    assert (
        f"{len(external_files)} unneeded files of {sum(external_files.values())} bytes"
        in output
        and "not deleted" in output
    )
    assert read_retained_files("expired") == external_files
    with scratch_database(spark) as (_, database):
        run("register", f"{database}.trades", table_path)
        run("upkeep", database, "--days", 0, "--output", tmp_path / "unneeded")
        assert read_retained_files("unneeded") == external_files
        assert "not deleted" in run(
            "repartition",
            f"{database}.trades",
            tmp_path / "new",
            "--output",
            tmp_path / "old",
        )
    visible_files = {
        path: path.stat().st_size
        for path in table_path.rglob("[!.]*")
        if path.is_file()
    }
    assert (
        read_retained_files("old") == visible_files
        and external_files.items() <= visible_files.items()
    )


def test_alter_restore_and_delete(spark, run, tmp_path):
    table = make_table(spark, tmp_path / "table")
    insert(table, ("a", "p", 1))
    for alter_args in (
        "--add note string",
        "--rename note remark",
        "--drop amount",
        "--layout part id:4",
    ):
        run("alter", table.path, *alter_args.split())
    assert (table.columns, table.definition.layout) == (
        ["id", "part", "remark"],
        [BY_PART, BY_ID],
    )
    run("restore", table.path, tmp_path / "restored", "--schema", 1)
    assert "amount" in run("browse", tmp_path / "restored")
    assert "committed version 2" in run("delete", table.path, "id = 'a'")
    counts_sql = (
        "SELECT concat((SELECT count(*) FROM t_v1), ' then ', (SELECT count(*) FROM t))"
    )
    assert "1 then 0" in run("sql", counts_sql, "--table", f"t={table.path}")


def test_missing_table_exits_with_error_message(spark, capsys, tmp_path):
    assert main(["browse", str(tmp_path)]) == 1
    assert "holds no table" in capsys.readouterr().err
