"""Approximate aggregations with bounded error, using mergeable sketches that Spark builds before any shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmere.functions.names import column, identifier
from tickmere.functions.parsing import is_finite

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
_HLL_PRECISION = 14
_QUANTILE_ACCURACY = 2_000
_MERGE_GROUPS = 256


def build_hll_sketches(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's ``row_count`` and a HyperLogLog ``sketch`` of its non-null values."""
    # Hash the values first: the sketch ignores empty strings, which must count as a distinct value here.
    hashed = F.when(column(value_col).isNotNull(), F.xxhash64(column(value_col)))
    sketch = F.hll_sketch_agg(hashed, _HLL_PRECISION)
    return df.groupBy(*map(identifier, group_by)).agg(
        F.count("*").alias("row_count"), sketch.alias("sketch")
    )


def estimate_cumulative_distinct(
    sketches: DataFrame, group_by: Sequence[str], period_col: str, output_col: str
) -> DataFrame:
    """Merge sketches into cumulative row counts and approximate distinct counts per group and period."""
    merged = sketches.groupBy(*map(identifier, [*group_by, period_col])).agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("sketch").alias("sketch")
    )
    cumulative_window = Window.partitionBy(*map(identifier, group_by)).orderBy(
        column(period_col)
    )
    return merged.select(
        *map(identifier, [*group_by, period_col]),
        F.sum("row_count").over(cumulative_window).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            output_col
        ),
    )


def estimate_quantiles(
    df: DataFrame, group_by: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return an approximate percentile of the finite values per group and ``pct``, along with ``value_count``.

    Each result is an actual value from the group, with a rank error of at most 0.05%.
    """
    quantiles = F.percentile_approx(
        column(value_col), [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        df.filter(is_finite(column(value_col)))
        .groupBy(*map(identifier, group_by))
        .agg(
            F.count("*").alias("value_count"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("_found"),
        )
        .select(
            *map(identifier, group_by),
            "value_count",
            F.explode("_found").alias("pct", value_col),
        )
    )


def estimate_frequent_values(
    df: DataFrame, value_col: str, min_support: float
) -> DataFrame:
    """Return the values found in at least a ``min_support`` fraction of non-null rows, with ``estimated_rows``.

    Values below half that threshold are never returned, and the count error is under a quarter of it. Each task
    keeps a fixed-size frequent-items sketch (Misra and Gries, 1982), so distinct values are never shuffled.
    """
    # The sketch's error is below 3.5 / capacity of the total row count.
    capacity = math.ceil(16 / min_support)
    top_k = math.ceil(2 / min_support)
    partial_sketches = (
        df.filter(column(value_col).isNotNull())
        .withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate({identifier(value_col)}, {capacity}) AS sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Spark cannot combine zero sketches, so group by a constant to make empty input produce no rows.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
        F.sum("rows").alias("rows"),
    )
    candidates = merged.selectExpr(
        "rows", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    frequent = candidates.filter(F.col("count") >= F.col("rows") * (0.75 * min_support))
    return frequent.select(
        F.col("item").alias(value_col), F.col("count").alias("estimated_rows")
    )
