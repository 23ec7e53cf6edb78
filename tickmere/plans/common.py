"""Input readers, batch loading helpers and metrics shared across jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmere import trades
from tickmere.operators.charts import Metric
from tickmere.session import run_concurrently
from tickmere.sources.datasets import dataset_path, read_dataset
from tickmere.sources.logs import FileLog
from tickmere.storage import create_scratch_folder
from tickmere.streaming.publish import publish_trades
from tickmere.streaming.replay import Replay
from tickmere.tables import Catalog, PartitionField, Table
from tickmere.tables.ledger import Load
from tickmere.tables.loading import load_daily, stage_periods

MARCH_6, MARCH_7, MARCH_8, MARCH_9 = (date(2025, 3, day) for day in (6, 7, 8, 9))
BATCH_CUTOFF_DATES = (MARCH_6, MARCH_8)

BUSIEST_SYMBOL = "VEXQUOR"
DRILL_PREFIX = "drill-"
PRICE_FLOOR = 1000
EXCHANGE_TYPES = {"exchange": "string"}
LOG_POSITION_TYPES = {"log_partition": "bigint", "log_offset": "bigint"}
REPLAY_SEGMENTS = 3

ROW_COUNT = Metric("row_count", "count")
TRADE_COUNT = Metric("trades", "count")
TOTAL_VALUE = Metric("total_value", "sum", "price")
TOTAL_VOLUME = Metric("total_volume", "sum", "volume")
AVG_PRICE = Metric("avg_price", "avg", "price")


def trade_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "trade_loads")


def trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived messages of the trade topic."""
    return read_dataset(spark, data_dir, "trade_messages").filter(
        F.col("topic") == trades.TOPIC
    )


def open_message_log(data_dir: str) -> FileLog:
    return FileLog(dataset_path(data_dir, "trade_messages"))


def create_message_replay(
    spark: SparkSession, data_dir: str, num_segments: int = REPLAY_SEGMENTS
) -> Replay:
    """Create a micro-batch replay of the trade topic that preserves offset order within each partition."""
    return Replay.in_order_of(
        trade_messages(spark, data_dir), F.col("log_offset"), num_segments
    )


def publish_loads_to_log(spark: SparkSession, data_dir: str) -> FileLog:
    """Publish the trade loads to a new log, one message per write, and return the log."""
    log = FileLog(f"{create_scratch_folder(spark, 'log')}/segments")
    publish_trades(trade_loads(spark, data_dir), log, trades.TOPIC, delivery="loads")
    return log


def create_checkpoint_dir(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "checkpoint")


def new_append_table(
    spark: SparkSession,
    layout: Sequence[PartitionField] = trades.APPEND_LAYOUT,
    extra_columns: Mapping[str, str] | None = None,
) -> Table:
    return trades.append_table(
        spark, create_scratch_folder(spark, "append"), layout, extra_columns
    )


def new_keyed_table(
    spark: SparkSession,
    layout: Sequence[PartitionField] = trades.KEYED_LAYOUT,
    extra_columns: Mapping[str, str] | None = None,
) -> Table:
    return trades.keyed_table(
        spark, create_scratch_folder(spark, "keyed"), layout, extra_columns
    )


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[tuple[Catalog, str]]:
    """Yield a catalog and a unique database name.

    The database is dropped on exit, but DataFrames created from it remain usable.
    """
    database = f"market_{uuid.uuid4().hex[:12]}"
    try:
        yield Catalog(spark, create_scratch_folder(spark, "warehouse")), database
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def stage_batches(
    table: Table, loads: DataFrame, cutoff_dates: Sequence[date]
) -> list[Load]:
    """Split the loads into batches at the cutoff dates and write them without committing."""
    return stage_periods(table, loads, "load_date", cutoff_dates, trades.ARRIVAL_ORDER)


def filled(table: Table, loads: DataFrame, cutoff_dates: Sequence[date] = ()) -> Table:
    """Commit one version per batch and return the table. Without cutoff dates, all loads form one batch."""
    for batch in stage_batches(table, loads, cutoff_dates):
        table.commit(batch)
    return table


def populate_tables(
    tables: Mapping[str, Table], loads: DataFrame, cutoff_dates: Sequence[date] = ()
) -> None:
    run_concurrently(
        loads.sparkSession,
        *(partial(filled, table, loads, cutoff_dates) for table in tables.values()),
    )


def populate_daily(table: Table, loads: DataFrame) -> Table:
    """Commit one version per load date, backdated to the following midnight, and return the table."""
    load_daily(table, loads, "load_date", trades.ARRIVAL_ORDER, backdated=True)
    return table


def loaded(
    loads: DataFrame, since: date = date.min, before: date = date.max
) -> DataFrame:
    """Filter the loads to ``since <= load_date < before``."""
    load_date = F.col("load_date")
    return loads.filter(
        (load_date >= since.isoformat()) & (load_date < before.isoformat())
    )


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames by name, prepending a label column that identifies each row's source."""
    return reduce(
        DataFrame.unionByName,
        (
            df.select(F.lit(label).alias(label_col), "*")
            for label, df in dfs_by_label.items()
        ),
    )


def run_on_both_tables(
    spark: SparkSession,
    operation: Callable[[Table], DataFrame],
    extra_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run ``operation`` on new append and keyed tables and union the results, labeled by ``table_kind``."""
    tables = (
        create_table(spark, extra_columns=extra_columns)
        for create_table in (new_append_table, new_keyed_table)
    )
    append_df, keyed_df = run_concurrently(
        spark, *(partial(operation, table) for table in tables)
    )
    return union_with_label("table_kind", {"append": append_df, "keyed": keyed_df})
