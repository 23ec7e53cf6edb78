"""Schema and partition evolution without rewriting data files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmere.plans.common import (
    BUSIEST_SYMBOL,
    EXCHANGE_TYPES,
    MARCH_6,
    MARCH_7,
    MARCH_8,
    filled,
    loaded,
    new_append_table,
    new_keyed_table,
    trade_loads,
)
from tickmere.plans.sql_parts import LOADS, TRADE_SELECT_LIST, latest_writes_sql
from tickmere.storage import create_scratch_folder
from tickmere.tables import Table, inspection
from tickmere.tables.migration import copy_table
from tickmere.trades import SYMBOL_PARTITION, LOOKUP_BUCKETS


def evolve_append_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``exchange`` between inserts, then rename it and drop ``trade_time``. Return both old and new rows."""
    loads = trade_loads(spark, data_dir)
    table = new_append_table(spark)
    table.insert(loaded(loads, before=MARCH_7))
    table.add_column("exchange", "string")
    table.insert(loaded(loads, since=MARCH_7))
    table.rename_column("exchange", "exchange_system")
    table.drop_column("trade_time")
    return table.read()


EVOLVE_APPEND_SCHEMA_SQL = """
    SELECT trade_id, symbol, price, volume,
           CASE WHEN load_date >= DATE '2025-03-07' THEN exchange END AS exchange_system
    FROM trade_loads
"""


def evolve_keyed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add and rename a column between upserts, then drop it. Return the snapshot from before the drop."""
    loads = trade_loads(spark, data_dir)
    table = new_keyed_table(spark)
    filled(table, loaded(loads, before=MARCH_6))
    table.add_column("exchange", "string")
    filled(table, loaded(loads, since=MARCH_6, before=MARCH_8))
    table.rename_column("exchange", "venue")
    filled(table, loaded(loads, since=MARCH_8).withColumnRenamed("exchange", "venue"))
    before_drop_df = table.read()
    table.drop_column("venue")
    return before_drop_df


EVOLVE_KEYED_SCHEMA_SQL = f"SELECT {TRADE_SELECT_LIST}, CASE WHEN batch_no > 1 THEN exchange END AS venue FROM {latest_writes_sql()}"


def _build_table_with_readded_time(spark: SparkSession, data_dir: str) -> Table:
    loads = trade_loads(spark, data_dir)
    table = new_append_table(spark, extra_columns=EXCHANGE_TYPES)
    table.insert(loaded(loads, before=MARCH_8))
    table.drop_column("trade_time")
    table.drop_column("exchange")
    table.add_column("trade_time", "timestamp_ntz")
    table.insert(loaded(loads, since=MARCH_8))
    return table


def readd_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and re-add ``trade_time``. The dropped values are not visible to reads or filters."""
    return _build_table_with_readded_time(spark, data_dir).read()


READD_COLUMN_SQL = f"""
    SELECT trade_id, symbol, price, volume, CASE WHEN batch_no = 3 THEN trade_time END AS trade_time FROM {LOADS}
"""


def restore_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore dropped columns by copying the first version, with its original schema, into a new table.

    A rollback is not enough because it keeps the current schema. The source table is not modified.
    """
    source_table = _build_table_with_readded_time(spark, data_dir)
    return copy_table(
        source_table, create_scratch_folder(spark, "restored"), version=1, schema_no=1
    ).read()


RESTORE_WITH_SCHEMA_SQL = (
    f"SELECT {TRADE_SELECT_LIST}, exchange FROM {LOADS} WHERE batch_no <= 2"
)


def evolve_partitioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one symbol's trades across three successive partition layouts: symbol, symbol and bucket, bucket only."""
    loads = trade_loads(spark, data_dir)
    table = new_append_table(spark)
    table.insert(loaded(loads, before=MARCH_6))
    table.add_partition_field(LOOKUP_BUCKETS)
    table.insert(loaded(loads, since=MARCH_6, before=MARCH_8))
    table.drop_partition_field(SYMBOL_PARTITION)
    table.insert(loaded(loads, since=MARCH_8))
    return table.read(where={"symbol": BUSIEST_SYMBOL}, provenance=["layout_no"])


EVOLVE_PARTITIONING_SQL = f"SELECT {TRADE_SELECT_LIST}, batch_no AS layout_no FROM {LOADS} WHERE symbol = 'VEXQUOR'"


def schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns in each of a table's five schema versions, with their stored non-null counts."""
    loads = trade_loads(spark, data_dir)
    table = new_append_table(spark)
    table.insert(loaded(loads, before=MARCH_6))
    table.add_column("exchange", "string")
    table.insert(loaded(loads, since=MARCH_6, before=MARCH_8))
    table.rename_column("exchange", "exchange_system")
    table.drop_column("trade_time")
    table.add_column("trade_time", "timestamp_ntz")
    table.insert(
        loaded(loads, since=MARCH_8).withColumnRenamed("exchange", "exchange_system")
    )
    return inspection.schemas(table).select(
        "schema_no", "column_name", "column_no", "filled_rows"
    )


SCHEMA_HISTORY_SQL = f"""
    WITH filled AS (
        SELECT ['trade_id', 'symbol', 'price', 'volume'] AS names,
               [count(trade_id), count(symbol), count(price), count(volume)] AS counts,
               count(trade_time) FILTER (batch_no < 3) AS old_time,
               count(trade_time) FILTER (batch_no = 3) AS new_time,
               count(exchange) FILTER (batch_no > 1) AS venue
        FROM {LOADS}
    ), lists(schema_no, names, counts) AS (
        SELECT 1, names || ['trade_time'], counts || [old_time] FROM filled
        UNION ALL SELECT 2, names || ['trade_time', 'exchange'], counts || [old_time, venue] FROM filled
        UNION ALL SELECT 3, names || ['trade_time', 'exchange_system'], counts || [old_time, venue] FROM filled
        UNION ALL SELECT 4, names || ['exchange_system'], counts || [venue] FROM filled
        UNION ALL SELECT 5, names || ['exchange_system', 'trade_time'], counts || [venue, new_time] FROM filled
    )
    SELECT schema_no, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_no,
           unnest(counts) AS filled_rows
    FROM lists
"""
