"""Shared test helpers for building test data and inspecting data files and query plans."""

from __future__ import annotations

import json
import os
import time
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickmere.session import create_local_df
from tickmere.sources.logs import MESSAGE_SCHEMA
from tickmere.tables import PartitionField, Table

DEFAULT_SCHEMA = "id string, part string, amount int"
NOON = datetime(2025, 3, 3, 12)
BY_PART = PartitionField("part")
BY_ID = PartitionField("id", buckets=4)


def make_df(
    spark: SparkSession, *rows: Sequence, columns: str = DEFAULT_SCHEMA
) -> DataFrame:
    return create_local_df(spark, rows, columns)


def make_table(
    spark: SparkSession, path: Path, keyed: bool = False, **options
) -> Table:
    defaults = (
        {"layout": [BY_PART, BY_ID], "key": ["id"]} if keyed else {"layout": [BY_PART]}
    )
    return Table.create(spark, str(path), DEFAULT_SCHEMA, **(defaults | options))


def insert(table: Table, *rows: Sequence, **options):
    return table.insert(make_df(table.spark, *rows), **options)


def messages(
    spark: SparkSession, entries: Iterable[tuple[int, int, dict | bytes | None]]
) -> DataFrame:
    """Build a DataFrame of messages on the trades topic from (partition, offset, value) tuples."""
    rows = [
        (
            "trades",
            partition,
            offset,
            NOON,
            None,
            json.dumps(value).encode() if isinstance(value, dict) else value,
        )
        for partition, offset, value in entries
    ]
    return create_local_df(spark, rows, MESSAGE_SCHEMA)


def data_files(table: Table) -> dict[Path, int]:
    """Map each Parquet file under the table path to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(table.path.removeprefix("file:")).rglob("*.parquet")
    }


def backdate(paths: Iterable[Path], age: timedelta) -> None:
    timestamp = time.time() - age.total_seconds()
    for path in paths:
        os.utime(path, (timestamp, timestamp))


def _iter_plan_nodes(node) -> Iterator:
    yield node
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        yield from _iter_plan_nodes(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _iter_plan_nodes(node.plan())
    for i in range(node.children().size()):
        yield from _iter_plan_nodes(node.children().apply(i))


def _sum_plan_metric(rows: DataFrame, metric: str) -> int:
    rows.collect()
    nodes = _iter_plan_nodes(rows._jdf.queryExecution().executedPlan())
    return sum(
        node.metrics().apply(metric).value()
        for node in nodes
        if node.metrics().contains(metric)
    )


def files_read(rows: DataFrame) -> int:
    """Run a query and return the number of files scanned."""
    return _sum_plan_metric(rows, "numFiles")


def count_scanned_rows(rows: DataFrame) -> int:
    """Run a query and return the number of rows output by its file scans."""
    rows.collect()
    nodes = _iter_plan_nodes(rows._jdf.queryExecution().executedPlan())
    return sum(
        node.metrics().apply("numOutputRows").value()
        for node in nodes
        if node.metrics().contains("numFiles")
    )


def count_shuffled_rows(rows: DataFrame) -> int:
    """Run a query and return the number of shuffle records written."""
    return _sum_plan_metric(rows, "shuffleRecordsWritten")


def get_formatted_plan(rows: DataFrame) -> str:
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )
