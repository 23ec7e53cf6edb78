"""Next-day forecast of hourly row counts for time series with shared daily seasonality."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmere.functions.clock import timestamp_ntz_literal
from tickmere.functions.names import column
from tickmere.storage import materialize

# Prior strength: at this row count, a series' own hourly profile and the global profile have equal weight.
PRIOR_ROWS = 2_000


def forecast_hourly_counts(
    df: DataFrame, series_col: str, time_col: str, learn_from: datetime, day: datetime
) -> DataFrame:
    """Forecast the hourly row counts on ``day`` for each series observed from ``learn_from`` until ``day``.

    Returns 24 rows per series with ``hour_start``, ``actual`` and ``predicted``. Both timestamps must
    be at midnight. Each series' mean daily count is distributed over the hours using a weighted average
    of its own hourly profile and the global one, which shrinks sparse series toward the global profile.
    Rows from ``day`` itself contribute only to ``actual``.
    """
    event_time = column(time_col)
    day_start = timestamp_ntz_literal(day)
    in_range = (event_time >= timestamp_ntz_literal(learn_from)) & (
        event_time < timestamp_ntz_literal(day + timedelta(days=1))
    )
    hourly_counts = materialize(
        df.filter(column(series_col).isNotNull() & in_range)
        .groupBy(column(series_col), F.hour(event_time).alias("hour"))
        .agg(
            F.count_if(event_time < day_start).alias("seen"),
            F.count_if(event_time >= day_start).alias("actual"),
        )
    )
    global_total = hourly_counts.agg(F.sum("seen")).scalar()
    global_profile = hourly_counts.groupBy("hour").agg(
        F.try_divide(F.sum("seen"), global_total).alias("common_share")
    )
    series_hours = (
        hourly_counts.groupBy(column(series_col))
        .agg(F.sum("seen").alias("total"))
        .filter("total > 0")
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    smoothed_share = (F.col("seen") + PRIOR_ROWS * F.col("common_share")) / (
        F.col("total") + PRIOR_ROWS
    )
    return (
        series_hours.join(hourly_counts, [series_col, "hour"], "left")
        .join(
            F.broadcast(global_profile), "hour", "left"
        )  # Safe to broadcast: at most 24 rows
        .fillna(0, ["seen", "actual", "common_share"])
        .select(
            column(series_col),
            F.timestamp_add("HOUR", F.col("hour"), day_start).alias("hour_start"),
            "actual",
            (F.col("total") / (day - learn_from).days * smoothed_share).alias(
                "predicted"
            ),
        )
    )
