"""Incremental counts and sums over a changelog that do not drift from a full recomputation.

Retracting a value from a floating-point sum leaves rounding error, and NaN or infinity cannot be
retracted at all. Values are therefore summed as decimals. Outliers that do not fit the decimal type
are tracked in separate groups, each with a count, until they are retracted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmere.functions.names import column, identifier

# Values below 1e12 keep 12 decimal places, so 1e14 of the largest can be summed without overflow.
_DECIMAL_TYPE = "decimal(38,12)"
_SMALLEST, _LARGEST = 1e-4, 1e12


def _is_floating(df: DataFrame, name: str) -> bool:
    return dict(df.dtypes)[name] in ("float", "double")


def apply_changelog(
    state: DataFrame | None,
    changelog: DataFrame,
    dimensions: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Apply a changelog to the previous aggregation state, if any. Read the new state with :func:`report`."""
    sign = F.when(F.col("row_kind").startswith("+"), 1).otherwise(-1).cast("long")
    group_cols = {name: column(name) for name in dimensions}
    measures = {"rows": sign}
    for name in sum_cols:
        value = column(name)
        measures[f"{name}_count"] = F.when(value.isNotNull(), sign)
        if _is_floating(changelog, name):
            fits_decimal = (value == 0) | F.abs(value).between(_SMALLEST, _LARGEST)
            group_cols[f"{name}_outlier"] = F.when(~fits_decimal, value)
            value = F.when(fits_decimal, value.try_cast(_DECIMAL_TYPE))
        elif not dict(changelog.dtypes)[name].startswith("decimal"):
            value = value.cast("long")
        measures[f"{name}_sum"] = F.when(sign > 0, value).otherwise(-value)

    delta_df = changelog.select(
        *(value.alias(name) for name, value in (group_cols | measures).items())
    )
    combined_df = delta_df if state is None else delta_df.unionByName(state)
    new_state = combined_df.groupBy(*map(identifier, group_cols)).agg(
        *(F.sum(column(name)).alias(name) for name in measures)
    )
    return new_state.filter(F.col("rows") != 0)


def report(
    state: DataFrame,
    dimensions: Sequence[str],
    count_col: str,
    sum_cols: Mapping[str, str],
) -> DataFrame:
    """Return each group's row count and sums from the aggregation state.

    ``sum_cols`` maps each output column to its source column. A sum with no non-null values is null.
    """

    def finalize_sum(name: str) -> Column:
        total = F.sum(column(f"{name}_sum"))
        if f"{name}_outlier" in state.columns:
            outlier_sum = F.sum(column(f"{name}_outlier") * F.col("rows"))
            total = F.coalesce(total.cast("double"), F.lit(0.0)) + F.coalesce(
                outlier_sum, F.lit(0.0)
            )
        return F.when(F.sum(column(f"{name}_count")) > 0, total)

    sum_exprs = (finalize_sum(source).alias(name) for name, source in sum_cols.items())
    return state.groupBy(*map(identifier, dimensions)).agg(
        F.sum("rows").alias(count_col), *sum_exprs
    )
