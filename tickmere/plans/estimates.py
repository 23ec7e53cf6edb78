"""Approximate aggregation and forecasting jobs. Tests check their error against exact results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmere.operators import estimates
from tickmere.operators.forecast import forecast_hourly_counts
from tickmere.plans.common import trade_loads
from tickmere.storage import create_scratch_folder
from tickmere.tables.derived import DistinctCounts

PRICE_PERCENTILES = (5, 25, 50, 75, 95)
HOT_KEY_FRACTION = 1 / 1000


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and approximate cumulative distinct trade count per symbol and load date.

    One sketch is stored per symbol and load date, so a new load needs only the sketches and its own rows.
    """
    distinct_counts = DistinctCounts(
        spark,
        create_scratch_folder(spark, "sketches"),
        ["symbol"],
        "load_date",
        "trade_id",
    )
    distinct_counts.add(trade_loads(spark, data_dir))
    return distinct_counts.read("distinct_trades")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of each symbol's finite prices, for distribution charts and filter thresholds."""
    quantiles_df = estimates.estimate_quantiles(
        trade_loads(spark, data_dir), ["symbol"], "price", PRICE_PERCENTILES
    )
    return quantiles_df.select(
        "symbol", "pct", F.col("value_count").alias("priced_rows"), "price"
    )


def approx_hot_trade_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which trade IDs account for at least 0.1% of rows and so skew a log partition and bucket."""
    return estimates.estimate_frequent_values(
        trade_loads(spark, data_dir), "trade_id", HOT_KEY_FRACTION
    )


def hourly_trades_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's hourly trade counts for 9 March from the previous six days, alongside actuals."""
    loads = trade_loads(spark, data_dir)
    forecast_df = forecast_hourly_counts(
        loads,
        "symbol",
        "trade_time",
        learn_from=datetime(2025, 3, 3),
        day=datetime(2025, 3, 9),
    )
    return forecast_df.withColumnsRenamed(
        {"actual": "actual_trades", "predicted": "predicted_trades"}
    )
