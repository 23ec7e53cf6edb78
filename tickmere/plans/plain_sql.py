"""Spark SQL access to tables: pruned lookups by table name, time travel and metadata reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickmere.plans.common import (
    BUSIEST_SYMBOL,
    MARCH_6,
    MARCH_8,
    BATCH_CUTOFF_DATES,
    filled,
    run_on_both_tables,
    loaded,
    new_keyed_table,
    scratch_database,
    stage_batches,
    trade_loads,
)
from tickmere.plans.sql_parts import LOADS, TRADE_SELECT_LIST, latest_writes_sql
from tickmere.sources.datasets import read_dataset
from tickmere.tables import Table
from tickmere.tables.maintenance import compact
from tickmere.tables.views import views_of
from tickmere.trades import TRADE_COLUMNS

PLACEHOLDER_ID = "UNASSIGNED"


def _generate_alias() -> str:
    return f"trades_{uuid.uuid4().hex[:12]}"


def sql_keyed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up a symbol and a trade id in the corrected, uncompacted keyed table, by table name in Spark SQL.

    The symbol lookup reads only that symbol's files from the bulk load, and the id lookup only that id's bucket.
    """
    table = filled(new_keyed_table(spark), trade_loads(spark, data_dir))
    table.insert(read_dataset(spark, data_dir, "trade_corrections"), ["correction_id"])
    with scratch_database(spark) as (catalog, database):
        catalog.register(f"{database}.trades", table.path)
        return spark.sql(f"""
            SELECT 'symbol' AS lookup_kind, * FROM {database}.trades WHERE symbol = '{BUSIEST_SYMBOL}'
            UNION ALL SELECT 'id', * FROM {database}.trades WHERE trade_id = '{PLACEHOLDER_ID}'
        """)


SQL_KEYED_LOOKUPS_SQL = f"""
    WITH corrected AS (
        SELECT {TRADE_SELECT_LIST} FROM (FROM {latest_writes_sql()} UNION ALL BY NAME FROM trade_corrections) WHERE trade_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY correction_id DESC NULLS LAST) = 1
    )
    SELECT 'symbol' AS lookup_kind, * FROM corrected WHERE symbol = 'VEXQUOR'
    UNION ALL SELECT 'id', * FROM corrected WHERE trade_id = 'UNASSIGNED'
"""


def sql_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both tables in Spark SQL after two writes, a rollback, a third write and a compaction.

    Return each version's lineage with the per-symbol summary as of that version.
    """
    loads_df = trade_loads(spark, data_dir)

    def write_and_audit(table: Table) -> DataFrame:
        first_batch, second_batch, third_batch = stage_batches(
            table, loads_df, BATCH_CUTOFF_DATES
        )
        table.commit(first_batch)
        table.rollback(table.commit(second_batch).parent)
        table.commit(third_batch)
        version_numbers = range(1, compact(table, full=True).number + 1)
        alias = _generate_alias()
        snapshots_sql = " UNION ALL ".join(
            f"SELECT {n} AS version_no, symbol, price FROM {alias}_v{n}"
            for n in version_numbers
        )
        with views_of(
            table, alias, ["versions", "history", *(f"v{n}" for n in version_numbers)]
        ):
            return spark.sql(f"""
                SELECT version_no, parent_no, operation, is_current_ancestor, symbol, trades, total_value
                FROM (SELECT version_no, symbol, count(*) AS trades, sum(price) AS total_value
                      FROM ({snapshots_sql}) GROUP BY ALL)
                JOIN {alias}_versions USING (version_no)
                JOIN (SELECT DISTINCT version_no, is_current_ancestor FROM {alias}_history) USING (version_no)
            """)

    return run_on_both_tables(spark, write_and_audit)


SQL_TIME_TRAVEL_SQL = f"""
    WITH versions(version_no, parent_no, operation, is_current_ancestor, last_batch) AS (
        VALUES (1, NULL, 'append', true, 1), (2, 1, 'append', false, 2), (3, 1, 'append', true, 3),
               (4, 3, 'replace', true, 3)
    ), shown AS (
        SELECT *, row_number() OVER (PARTITION BY version_no, trade_id ORDER BY load_date DESC, write_id DESC) AS age
        FROM versions JOIN {LOADS} ON batch_no IN (1, last_batch)
    )
    SELECT table_kind, version_no, parent_no, operation, is_current_ancestor, symbol,
           count(*) AS trades, sum(price) AS total_value
    FROM (SELECT 'append' AS table_kind, * FROM shown
          UNION ALL SELECT 'keyed', * FROM shown WHERE age = 1 AND trade_id IS NOT NULL)
    GROUP BY ALL
"""


def keyed_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single report of the keyed table's versions, commits, partitions and schemas using Spark SQL.

    The table has had three upserts, a new column and a compaction. ``row_count`` counts current trades, while
    ``stored_rows`` also includes rows superseded by later writes.
    """
    loads_df = trade_loads(spark, data_dir)
    alias = _generate_alias()
    table = filled(new_keyed_table(spark), loaded(loads_df, before=MARCH_6))
    table.add_column("exchange", "string")
    second_batch, third_batch = stage_batches(
        table, loaded(loads_df, since=MARCH_6), [MARCH_8]
    )
    table.commit(second_batch)
    compact(table, full=True)
    table.commit(third_batch)
    with views_of(
        table, alias, ["versions", "history", "commits", "partitions", "schemas"]
    ):
        return spark.sql(f"""
            SELECT 'version' AS report, version_no, string(NULL) AS symbol, int(NULL) AS schema_no,
                   string(NULL) AS column_name, row_count, total_rows AS stored_rows, total_files AS file_count
            FROM {alias}_versions JOIN {alias}_history USING (version_no)
            UNION ALL
            SELECT 'commit', version_no, NULL, NULL, NULL, v.added_rows, zeroifnull(c.added_rows),
                   zeroifnull(c.added_files)
            FROM {alias}_versions v LEFT JOIN {alias}_commits c USING (version_no)
            UNION ALL
            SELECT 'partition', NULL, symbol, NULL, NULL, current_rows, record_count, file_count
            FROM {alias}_partitions WHERE current_rows > 0
            UNION ALL
            SELECT 'schema', NULL, NULL, schema_no, column_name, filled_rows, NULL, NULL FROM {alias}_schemas
        """)


_NON_NULL_COUNTS = ", ".join(
    f"{{'name': '{name}', 'n': count({name})}}" for name in (*TRADE_COLUMNS, "exchange")
)
KEYED_TABLE_REPORT_SQL = f"""
    WITH spans(report, version_no, first_batch, last_batch) AS (
        VALUES ('version', 1, 1, 1), ('version', 2, 1, 2), ('version', 3, 1, 2), ('version', 4, 1, 3),
               ('commit', 1, 1, 1), ('commit', 2, 2, 2), ('commit', 3, 1, 2), ('commit', 4, 3, 3)
    ), trades AS (SELECT {TRADE_SELECT_LIST}, CASE WHEN batch_no > 1 THEN exchange END AS exchange FROM {latest_writes_sql()})
    SELECT report, version_no, NULL::TEXT AS symbol, NULL::INT AS schema_no, NULL::TEXT AS column_name,
           count(DISTINCT trade_id) AS row_count
    FROM spans LEFT JOIN {LOADS} ON batch_no BETWEEN first_batch AND last_batch GROUP BY report, version_no
    UNION ALL SELECT 'partition', NULL, symbol, NULL, NULL, count(*) FROM trades GROUP BY symbol
    UNION ALL
    SELECT 'schema', NULL, NULL, unnest(CASE WHEN c.name = 'exchange' THEN [2] ELSE [1, 2] END), c.name, c.n
    FROM (SELECT unnest([{_NON_NULL_COUNTS}]) AS c FROM trades)
"""
