"""Batch loading: appends, upserts, corrections and recovery of lost catalog entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickmere.operators.charts import chart
from tickmere.plans.common import (
    MARCH_8,
    ROW_COUNT,
    TOTAL_VOLUME,
    populate_tables,
    filled,
    populate_daily,
    union_with_label,
    loaded,
    new_append_table,
    new_keyed_table,
    scratch_database,
    trade_loads,
)
from tickmere.plans.sql_parts import (
    LOADS,
    TRADE_SELECT_LIST,
    TOTAL_VOLUME_EXPR,
    latest_writes_sql,
)
from tickmere.sources.datasets import read_dataset
from tickmere.storage import create_scratch_folder
from tickmere.tables import Table
from tickmere.tables.loading import insert_manual_entries
from tickmere.trades import SYMBOL_PARTITION, LOOKUP_BUCKETS, TRADE_COLUMNS


def batch_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each daily load as one version and return every row with the version that added it."""
    table = populate_daily(new_append_table(spark), trade_loads(spark, data_dir))
    return table.read(provenance=["version_no"]).select("version_no", *TRADE_COLUMNS)


BATCH_APPEND_SQL = f"SELECT day_no AS version_no, {TRADE_SELECT_LIST} FROM {LOADS}"


def batch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each daily load as one version and return the latest record per id with the version that wrote it.

    Rows with a null id are skipped, and each version records its skipped row count.
    """
    table = populate_daily(new_keyed_table(spark), trade_loads(spark, data_dir))
    return table.read(provenance=["version_no"])


BATCH_UPSERT_SQL = (
    f"SELECT {TRADE_SELECT_LIST}, day_no AS version_no FROM {latest_writes_sql()}"
)


def bucketed_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all trades partitioned by symbol into 16 trade id buckets, and return every row with its bucket."""
    table = filled(
        new_append_table(spark, [SYMBOL_PARTITION, LOOKUP_BUCKETS]),
        trade_loads(spark, data_dir),
    )
    return table.read(provenance=["bucket_no"])


BUCKETED_WRITE_SQL = f"SELECT {TRADE_SELECT_LIST} FROM trade_loads"


def insert_typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert manually entered trades, quarantine invalid ones with their raw text, and return each entry's outcome."""
    entries_df = read_dataset(spark, data_dir, "manual_entries")
    rejects_schema = StructType(list(entries_df.schema)).add("bad_column", "string")
    rejects_table = Table.create(
        spark, create_scratch_folder(spark, "rejects"), rejects_schema
    )
    source_columns = {
        "price": "price_text",
        "volume": "volume_text",
        "trade_time": "time_text",
    }
    outcomes_df = insert_manual_entries(
        new_append_table(spark), rejects_table, entries_df, source_columns
    )
    return outcomes_df.select("entry_id", *TRADE_COLUMNS, "bad_column", "inserted")


INSERT_TYPED_VALUES_SQL = r"""
    WITH texts AS (
        SELECT *, trim(price_text, ' ') AS p, trim(volume_text, ' ') AS v, trim(time_text, ' ') AS t
        FROM manual_entries
    )
    SELECT entry_id, trade_id, symbol,
           CASE WHEN regexp_full_match(p, '[+-]?\d+(\.\d+)?')
                 AND isfinite(try_cast(p AS DOUBLE)) THEN try_cast(p AS DOUBLE) END AS price,
           CASE WHEN regexp_full_match(v, '[+-]?\d+') THEN try_cast(v AS INT) END AS volume,
           CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?')
                THEN try_cast(left(t, 23) AS TIMESTAMP) END AS trade_time,
           CASE WHEN p IS NOT NULL AND price IS NULL THEN 'price'
                WHEN v IS NOT NULL AND volume IS NULL THEN 'volume'
                WHEN t IS NOT NULL AND trade_time IS NULL THEN 'trade_time' END AS bad_column,
           bad_column IS NULL AS inserted
    FROM texts
"""


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert manual corrections into the keyed table and return each trade with its merge outcome.

    The commit writes only the corrections, without reading or rewriting the large target table.
    """
    table = filled(new_keyed_table(spark), trade_loads(spark, data_dir))
    return table.merge(
        read_dataset(spark, data_dir, "trade_corrections"), ["correction_id"]
    )


MERGE_CORRECTIONS_SQL = f"""
    WITH stored AS (SELECT {TRADE_SELECT_LIST} FROM {latest_writes_sql()}), corrections AS (
        SELECT {TRADE_SELECT_LIST} FROM trade_corrections WHERE trade_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY correction_id DESC) = 1
    )
    SELECT *, 'untouched' AS outcome FROM stored ANTI JOIN corrections USING (trade_id)
    UNION ALL
    SELECT c.*, CASE WHEN s.trade_id IS NULL THEN 'inserted'
                     WHEN c IS NOT DISTINCT FROM s THEN 'unchanged' ELSE 'updated' END
    FROM corrections c LEFT JOIN stored s ON c.trade_id = s.trade_id
"""


def register_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-register both tables from their paths after their catalog entries are lost, then resume writing by name.

    Return the row count and volume per symbol for both tables, read by their SQL table names.
    """
    loads_df = trade_loads(spark, data_dir)
    tables = {"append": new_append_table(spark), "keyed": new_keyed_table(spark)}
    populate_tables(tables, loaded(loads_df, before=MARCH_8))
    with scratch_database(spark) as (catalog, database):
        table_names = {kind: f"{database}.{kind}_trades" for kind in tables}
        for kind, name in table_names.items():
            catalog.register(name, tables[kind].path)
            catalog.unregister(name)
            for _ in range(2):
                catalog.register(name, tables[kind].path)
        populate_tables(
            {kind: catalog.open(name) for kind, name in table_names.items()},
            loaded(loads_df, since=MARCH_8),
        )
        trades_df = union_with_label(
            "table_kind",
            {kind: spark.table(name) for kind, name in table_names.items()},
        )
        return chart(trades_df, ["table_kind", "symbol"], [ROW_COUNT, TOTAL_VOLUME])


REGISTER_EXISTING_SQL = f"""
    SELECT 'append' AS table_kind, symbol, count(*) AS row_count, {TOTAL_VOLUME_EXPR} FROM trade_loads GROUP BY symbol
    UNION ALL SELECT 'keyed', symbol, count(*), {TOTAL_VOLUME_EXPR} FROM {latest_writes_sql()} GROUP BY symbol
"""
