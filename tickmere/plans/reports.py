"""Reporting jobs: trade counts, summaries and chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmere.operators.charts import Metric, chart, build_dashboard, build_time_series
from tickmere.operators.keyed import has_key, get_latest_per_key, reconcile
from tickmere.operators.quality import classify_duplicate_trades
from tickmere.plans.common import (
    AVG_PRICE,
    BUSIEST_SYMBOL,
    MARCH_9,
    PRICE_FLOOR,
    ROW_COUNT,
    TOTAL_VALUE,
    TOTAL_VOLUME,
    TRADE_COUNT,
    populate_tables,
    filled,
    union_with_label,
    loaded,
    new_append_table,
    new_keyed_table,
    scratch_database,
    stage_batches,
    trade_loads,
)
from tickmere.plans.sql_parts import (
    TRADE_SELECT_LIST,
    TOTAL_VOLUME_EXPR,
    latest_writes_sql,
)
from tickmere.session import run_concurrently
from tickmere.sources.datasets import read_dataset
from tickmere.trades import ARRIVAL_ORDER, TRADE_COLUMNS, TRADE_KEY


def _get_latest_writes(loads_df: DataFrame) -> DataFrame:
    return get_latest_per_key(
        loads_df.filter(has_key(TRADE_KEY)), TRADE_KEY, ARRIVAL_ORDER
    ).select(*TRADE_COLUMNS)


def symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the append table's trade count and sum of prices per symbol, ordered by descending count."""
    table = filled(new_append_table(spark), trade_loads(spark, data_dir))
    return chart(table.read(), ["symbol"], [TRADE_COUNT, TOTAL_VALUE]).orderBy(
        F.desc("trades")
    )


SYMBOL_SUMMARY_SQL = """
    SELECT symbol, count(*) AS trades, sum(price) AS total_value
    FROM trade_loads GROUP BY symbol ORDER BY trades DESC
"""


def count_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows per symbol."""
    return chart(trade_loads(spark, data_dir), ["symbol"], [ROW_COUNT])


COUNT_BY_SYMBOL_SQL = (
    "SELECT symbol, count(*) AS row_count FROM trade_loads GROUP BY symbol"
)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the loads produce for each table kind, in total and for the most traded symbol."""
    df = trade_loads(spark, data_dir)
    counts = [
        ROW_COUNT.aggregate(),
        F.count_if(F.col("symbol") == BUSIEST_SYMBOL).alias("symbol_rows"),
    ]
    return union_with_label(
        "table_kind",
        {"append": df.agg(*counts), "keyed": _get_latest_writes(df).agg(*counts)},
    )


TABLE_ROW_COUNTS_SQL = f"""
    SELECT 'append' AS table_kind, count(*) AS row_count, count(*) FILTER (symbol = 'VEXQUOR') AS symbol_rows
    FROM trade_loads
    UNION ALL SELECT 'keyed', count(*), count(*) FILTER (symbol = 'VEXQUOR') FROM {latest_writes_sql()}
"""


def chart_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bar chart metrics (count, sums and averages) per symbol and exchange for trades priced above 1000."""
    metrics = [
        TRADE_COUNT,
        TOTAL_VALUE,
        TOTAL_VOLUME,
        AVG_PRICE,
        Metric("avg_volume", "avg", "volume"),
    ]
    return chart(
        trade_loads(spark, data_dir),
        ["symbol", "exchange"],
        metrics,
        [F.col("price") > PRICE_FLOOR],
    )


CHART_METRICS_SQL = f"""
    SELECT symbol, exchange, count(*) AS trades, sum(price) AS total_value, {TOTAL_VOLUME_EXPR},
           avg(price) AS avg_price, avg(volume) AS avg_volume
    FROM trade_loads WHERE price > 1000 GROUP BY ALL
"""


def chart_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trade count, total volume and average price per symbol and hour of trade time."""
    metrics = [TRADE_COUNT, TOTAL_VOLUME, AVG_PRICE]
    return build_time_series(
        trade_loads(spark, data_dir), "trade_time", "hour", ["symbol"], metrics
    )


CHART_TIMESERIES_SQL = f"""
    SELECT date_trunc('hour', trade_time) AS hour_start, symbol, count(*) AS trades, {TOTAL_VOLUME_EXPR},
           avg(price) AS avg_price
    FROM trade_loads WHERE trade_time IS NOT NULL GROUP BY ALL
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build total, per-symbol and daily charts from one snapshot, so they agree despite a mid-refresh commit."""
    table = new_append_table(spark)
    initial_batch, concurrent_batch = stage_batches(
        table, trade_loads(spark, data_dir), [MARCH_9]
    )
    table.commit(initial_batch)
    snapshot_df = table.read().withColumn(
        "trade_date", F.col("trade_time").cast("date")
    )
    table.commit(concurrent_batch)
    chart_dimensions = {"total": [], "by_symbol": ["symbol"], "by_day": ["trade_date"]}
    return build_dashboard(
        snapshot_df, chart_dimensions, [TRADE_COUNT, TOTAL_VOLUME, AVG_PRICE]
    )


DASHBOARD_REFRESH_SQL = f"""
    SELECT ['by_symbol', 'by_day', 'total'][grouping(symbol, trade_date)] AS chart, symbol, trade_date,
           count(*) AS trades, {TOTAL_VOLUME_EXPR}, avg(price) AS avg_price
    FROM (SELECT *, trade_time::DATE AS trade_date FROM trade_loads WHERE load_date < DATE '2025-03-09')
    GROUP BY GROUPING SETS ((), (symbol), (trade_date))
"""


def repeated_trades_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate trade ids (redelivered, resent or amended), which explain the append table's extra rows."""
    return classify_duplicate_trades(trade_loads(spark, data_dir))


REPEATED_TRADES_REPORT_SQL = """
    SELECT trade_id, count(*) AS row_count, count(DISTINCT write_id) AS writes,
           count(DISTINCT row(symbol, price, volume, trade_time)) AS variants,
           count(DISTINCT row(symbol)) AS symbols, min(load_date) AS first_load, max(load_date) AS last_load
    FROM trade_loads WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING count(*) > 1
"""


def sql_across_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query both tables by name in one SQL statement, comparing total writes with current trades per symbol."""
    tables = {
        "all_trades": new_append_table(spark),
        "current_trades": new_keyed_table(spark),
    }
    populate_tables(tables, trade_loads(spark, data_dir), [MARCH_9])
    with scratch_database(spark) as (catalog, database):
        for name, table in tables.items():
            catalog.register(f"{database}.{name}", table.path)
        return spark.sql(f"""
            SELECT symbol, count_if(NOT is_current) AS writes, count_if(is_current) AS current_trades,
                   sum(volume) FILTER (WHERE is_current) AS current_volume
            FROM (SELECT symbol, volume, false AS is_current FROM {database}.all_trades
                  UNION ALL SELECT symbol, volume, true FROM {database}.current_trades)
            GROUP BY symbol
        """)


SQL_ACROSS_TABLES_SQL = f"""
    SELECT w.symbol, writes, count(trade_id) AS current_trades, sum(volume)::BIGINT AS current_volume
    FROM (SELECT symbol, count(*) AS writes FROM trade_loads GROUP BY symbol) w
    LEFT JOIN {latest_writes_sql()} c ON w.symbol IS NOT DISTINCT FROM c.symbol
    GROUP BY ALL
"""


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the append table by trade id with a keyed table that is a day behind and has corrections applied."""
    loads_df = trade_loads(spark, data_dir)
    append_table = new_append_table(
        spark, extra_columns={"load_date": "date", "write_id": "bigint"}
    )
    keyed_table = new_keyed_table(spark)

    def populate_keyed_table() -> None:
        filled(keyed_table, loaded(loads_df, before=MARCH_9))
        keyed_table.insert(
            read_dataset(spark, data_dir, "trade_corrections"), ["correction_id"]
        )

    run_concurrently(spark, lambda: append_table.insert(loads_df), populate_keyed_table)
    return reconcile(
        _get_latest_writes(append_table.read()),
        keyed_table.read(),
        TRADE_KEY,
        ("append", "keyed"),
    )


RECONCILE_TABLES_SQL = f"""
    WITH writes AS (
        SELECT NULL AS correction_id, {TRADE_SELECT_LIST} FROM {latest_writes_sql("load_date < DATE '2025-03-09'")}
        UNION ALL SELECT correction_id, {TRADE_SELECT_LIST} FROM trade_corrections WHERE trade_id IS NOT NULL
    ), keyed AS (
        FROM writes QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY correction_id DESC NULLS LAST) = 1
    ), pairs AS (
        SELECT trade_id, a.trade_id AS in_append, k.trade_id AS in_keyed, concat_ws(',',
            CASE WHEN a.symbol IS DISTINCT FROM k.symbol THEN 'symbol' END,
            CASE WHEN a.price IS DISTINCT FROM k.price THEN 'price' END,
            CASE WHEN a.volume IS DISTINCT FROM k.volume THEN 'volume' END,
            CASE WHEN a.trade_time IS DISTINCT FROM k.trade_time THEN 'trade_time' END) AS unequal
        FROM {latest_writes_sql()} a FULL JOIN keyed k USING (trade_id)
    )
    SELECT trade_id,
           CASE WHEN in_keyed IS NULL THEN 'append_only' WHEN in_append IS NULL THEN 'keyed_only'
                WHEN unequal = '' THEN 'match' ELSE 'differs' END AS status,
           CASE WHEN status = 'differs' THEN unequal END AS differing
    FROM pairs
"""
