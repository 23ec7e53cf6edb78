"""Queries for previews, charts and dashboards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmere.functions.clock import truncate
from tickmere.functions.names import column, identifier
from tickmere.operators.keyed import get_latest_per_key

_AGGREGATES = {"count": F.count, "sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Metric:
    """A named ``count``, ``sum``, ``avg``, ``min`` or ``max`` of a column. A count with no column counts rows."""

    name: str
    function: str
    source: str | None = None

    def __post_init__(self) -> None:
        if self.function not in _AGGREGATES:
            raise ValueError(
                f"unknown function {self.function!r}; use one of {tuple(_AGGREGATES)}"
            )
        if self.source is None and self.function != "count":
            raise ValueError(f"{self.function} needs a column")

    def aggregate(self) -> Column:
        return _AGGREGATES[self.function](
            F.lit(1) if self.source is None else column(self.source)
        ).alias(self.name)


def chart(
    df: DataFrame,
    dimensions: Sequence[str],
    metrics: Sequence[Metric],
    filters: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply all filters, then aggregate the metrics by the dimensions. Nulls form their own group."""
    for condition in filters:
        df = df.filter(condition)
    return df.groupBy(*map(identifier, dimensions)).agg(
        *(metric.aggregate() for metric in metrics)
    )


def build_time_series(
    df: DataFrame,
    time_col: str,
    grain: str,
    dimensions: Sequence[str],
    metrics: Sequence[Metric],
    filters: Sequence[Column | str] = (),
) -> DataFrame:
    """Build a :func:`chart` with ``<grain>_start`` as its first dimension. Rows with a null time are dropped."""
    period_col = f"{grain}_start"
    with_period = df.filter(column(time_col).isNotNull()).withColumn(
        period_col, truncate(column(time_col), grain)
    )
    return chart(with_period, [period_col, *dimensions], metrics, filters)


def build_dashboard(
    df: DataFrame, charts: Mapping[str, Sequence[str]], metrics: Sequence[Metric]
) -> DataFrame:
    """Compute several charts in a single scan, so that they are always consistent with each other.

    ``charts`` maps each chart name to its dimensions. A dimension is null in the charts that do not use it.
    A chart without dimensions always has one row.
    """
    dimensions = list(dict.fromkeys(name for dims in charts.values() for name in dims))
    aggregates = [metric.aggregate() for metric in metrics]
    grand_total_charts = F.lit(
        [name for name, dims in charts.items() if not dims]
    ).cast("array<string>")
    if not dimensions:
        return df.agg(*aggregates).select(
            F.explode(grand_total_charts).alias("chart"), "*"
        )

    def grouping_id(dims: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in dims
        )

    grouping_sets = {
        grouping_id(dims): [column(name) for name in dims] for dims in charts.values()
    }
    chart_names = F.array(
        *(
            F.when(F.col("_set") == grouping_id(dims), name)
            for name, dims in charts.items()
        )
    )
    aggregated = (
        df.groupingSets(list(grouping_sets.values()), *map(identifier, dimensions))
        .agg(F.grouping_id().alias("_set"), *aggregates)
        .select(F.explode(F.array_compact(chart_names)).alias("chart"), "*")
    )
    # Grouping sets return no grand total for empty input, so add fallback rows. Deduplication prefers a real total.
    fallback_totals = (
        df.limit(0).agg(*aggregates).withColumn("chart", F.explode(grand_total_charts))
    )
    candidates = aggregated.unionByName(fallback_totals, allowMissingColumns=True)
    return get_latest_per_key(candidates, ["chart", *dimensions], ["_set"]).drop("_set")


def preview(df: DataFrame, limit: int, newest_by: str | None = None) -> DataFrame:
    """Return a deterministic first page of rows, numbered by ``row_no``.

    Sorts by ``newest_by`` descending, if given, then by all other sortable columns ascending, with nulls last.
    """
    sort_order = [] if newest_by is None else [column(newest_by).desc_nulls_last()]
    sortable_cols = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    sort_order += [
        column(name).asc_nulls_last() for name in sortable_cols if name != newest_by
    ]
    page = df.orderBy(*sort_order).limit(limit)
    return page.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("row_no"), "*"
    )
