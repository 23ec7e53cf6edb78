"""Trade queries: filters, lookups by id and previews of catalog tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmere.operators.charts import preview
from tickmere.plans.common import (
    BUSIEST_SYMBOL,
    DRILL_PREFIX,
    MARCH_7,
    PRICE_FLOOR,
    filled,
    union_with_label,
    new_append_table,
    new_keyed_table,
    scratch_database,
    trade_loads,
)
from tickmere.plans.sql_parts import TRADE_SELECT_LIST, latest_writes_sql
from tickmere.tables import Table
from tickmere.tables.maintenance import compact
from tickmere.trades import SYMBOL_PARTITION, LOOKUP_BUCKETS, TRADE_COLUMNS

DESK_TICKET = "desk-ticket-7"
PREVIEW_ROWS = 10

log = logging.getLogger(__name__)


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades priced above 1000 across all symbols. The predicate is pushed down to the Parquet scan."""
    return (
        trade_loads(spark, data_dir)
        .filter(F.col("price") > PRICE_FLOOR)
        .select(*TRADE_COLUMNS)
    )


FILTER_RANGE_SQL = f"SELECT {TRADE_SELECT_LIST} FROM trade_loads WHERE price > 1000"


def filter_like_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manually inserted test trades, identified by their id prefix."""
    return (
        trade_loads(spark, data_dir)
        .filter(F.col("trade_id").startswith(DRILL_PREFIX))
        .select(*TRADE_COLUMNS)
    )


FILTER_LIKE_PREFIX_SQL = (
    f"SELECT {TRADE_SELECT_LIST} FROM trade_loads WHERE trade_id LIKE 'drill-%'"
)


def filter_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one symbol's trades from the append table, pruning all other partitions."""
    table = filled(new_append_table(spark), trade_loads(spark, data_dir))
    return table.read(where={"symbol": BUSIEST_SYMBOL})


FILTER_PARTITION_SQL = (
    f"SELECT {TRADE_SELECT_LIST} FROM trade_loads WHERE symbol = 'VEXQUOR'"
)


def filter_conjunction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one symbol's trades priced above 1000, using partition pruning and predicate pushdown."""
    return filter_partition(spark, data_dir).filter(F.col("price") > PRICE_FLOOR)


FILTER_CONJUNCTION_SQL = f"{FILTER_PARTITION_SQL} AND price > 1000"


def filter_partition_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one symbol's current trades from the keyed table, excluding trades updated to another symbol.

    After compaction, only that symbol's files are read. Without it the result would be the same,
    but the keys of newer loads would also have to be scanned.
    """
    table = filled(
        new_keyed_table(spark, [SYMBOL_PARTITION]),
        trade_loads(spark, data_dir),
        [MARCH_7],
    )
    compact(table, full=True)
    return table.read(where={"symbol": BUSIEST_SYMBOL})


FILTER_PARTITION_KEYED_SQL = (
    f"SELECT {TRADE_SELECT_LIST} FROM {latest_writes_sql()} WHERE symbol = 'VEXQUOR'"
)


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row for one trade id from the keyed table. Only that id's bucket is read."""
    table = filled(new_keyed_table(spark), trade_loads(spark, data_dir), [MARCH_7])
    return table.read(where={"trade_id": DESK_TICKET})


KEY_LOOKUP_SQL = f"SELECT {TRADE_SELECT_LIST} FROM {latest_writes_sql()} WHERE trade_id = 'desk-ticket-7'"


def bucket_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up one id in a bucketed append table, with and without a symbol filter, reading one bucket per symbol."""
    table = filled(
        new_append_table(spark, [SYMBOL_PARTITION, LOOKUP_BUCKETS]),
        trade_loads(spark, data_dir),
    )
    matched_df = table.read(where={"trade_id": DESK_TICKET})
    return union_with_label(
        "lookup_kind",
        {
            "id": matched_df,
            "id_and_symbol": matched_df.filter(F.col("symbol") == BUSIEST_SYMBOL),
        },
    )


BUCKET_LOOKUP_SQL = f"""
    SELECT 'id' AS lookup_kind, {TRADE_SELECT_LIST} FROM trade_loads WHERE trade_id = 'desk-ticket-7'
    UNION ALL
    SELECT 'id_and_symbol', {TRADE_SELECT_LIST} FROM trade_loads WHERE trade_id = 'desk-ticket-7' AND symbol = 'VEXQUOR'
"""


def _preview_table(table: Table) -> DataFrame:
    with scratch_database(table.spark) as (catalog, database):
        catalog.register(f"{database}.trades", table.path)
        listing = catalog.databases(), database, catalog.tables(database)
        log.info("databases: %s; tables in %s: %s", *listing)
        return preview(
            catalog.open(f"{database}.trades").read(),
            PREVIEW_ROWS,
            newest_by="trade_time",
        )


def browse_append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the append table, open it by name and return its ten latest trades."""
    return _preview_table(filled(new_append_table(spark), trade_loads(spark, data_dir)))


def browse_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the keyed table, open it by name and return its ten latest current trades."""
    return _preview_table(filled(new_keyed_table(spark), trade_loads(spark, data_dir)))


_ROW_NO = "(row_number() OVER (ORDER BY trade_time DESC, trade_id, symbol, price, volume))::INT AS row_no"
BROWSE_APPEND_TABLE_SQL = (
    f"SELECT {_ROW_NO}, {TRADE_SELECT_LIST} FROM trade_loads QUALIFY row_no <= 10"
)
BROWSE_KEYED_TABLE_SQL = f"SELECT {_ROW_NO}, {TRADE_SELECT_LIST} FROM {latest_writes_sql()} QUALIFY row_no <= 10"
