"""Skew-resistant window functions for groups that are too large for one task.

A plain ``Window.partitionBy(group)`` sends an entire group to one task. These functions split each
group into chunks, process the chunks in parallel and exchange only one summary row per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmere.functions.names import identifier
from tickmere.storage import materialize

POSITIONS_PER_CHUNK = 1 << 18


def sort_with_salting(
    df: DataFrame, order_by: Sequence[str | Column], max_tasks: int | None = None
) -> DataFrame:
    """Sort globally, salting the sort key to spread skewed values across tasks.

    The salt is the input partition ID, which is stable across task retries.
    """
    salted_df = df.withColumn("_source", F.spark_partition_id())
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_args = (
        [max_tasks] if max_tasks is not None and shuffle_partitions > max_tasks else []
    )
    return (
        salted_df.repartitionByRange(*partition_args, *order_by, "_source")
        .sortWithinPartitions(*order_by)
        .drop("_source")
    )


def with_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
    distinct: bool = False,
) -> DataFrame:
    """Add a 64-bit ``row_number`` within each group, starting at 1.

    With ``distinct``, rows are deduplicated in the same shuffle.
    """
    sort_cols = [*group_by, *order_by]
    if distinct:
        sorted_df = (
            df.repartitionByRange(*sort_cols)
            .distinct()
            .sortWithinPartitions(*sort_cols)
        )
    else:
        sorted_df = sort_with_salting(df, sort_cols)
    # Range boundaries are sampled, so materialize the chunks to keep them stable before counting.
    indexed_df = materialize(
        sorted_df.withColumns(
            {"_task": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
        )
    ).withColumn("_piece", F.struct("_task", *group_by))
    cumulative_window = Window.partitionBy(
        *(F.col("_piece")[name] for name in group_by)
    ).orderBy("_piece._task")
    chunk_offsets = materialize(
        indexed_df.groupBy("_piece")
        .agg(F.count("*").alias("size"), F.max("_place").alias("last_place"))
        .select(
            "_piece",
            (F.sum("size").over(cumulative_window) - F.col("last_place")).alias(
                "_shift"
            ),
        )
    )
    row_number = (F.col("_place") + F.col("_shift")).alias(output_col)
    return indexed_df.join(chunk_offsets, "_piece").select(
        *map(identifier, df.columns), row_number
    )


def aggregate_preceding(
    df: DataFrame,
    group_by: Sequence[str],
    position_col: str,
    agg_func: Callable[[str], Column],
    output_cols: Mapping[str, str],
    positions_per_piece: int = POSITIONS_PER_CHUNK,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group. The first row gets null.

    ``position_col`` must hold integers that are unique within a group, which bounds the chunk size.
    ``agg_func`` must be able to merge its own partial results, like ``sum``, ``min`` and ``max``.
    ``output_cols`` maps each output column to its source column.
    """
    source_cols = list(dict.fromkeys(output_cols.values()))
    chunked_df = df.withColumn(
        "_piece", F.expr(f"{position_col} div {positions_per_piece}")
    )

    preceding_chunks = (
        Window.partitionBy(*group_by)
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        chunked_df.groupBy(*group_by, "_piece")
        .agg(*(agg_func(source).alias(source) for source in source_cols))
        .withColumns(
            {source: agg_func(source).over(preceding_chunks) for source in source_cols}
        )
        .dropna(how="all", subset=source_cols)
    )

    # A prefix aggregate row has a null position, so it sorts first in its chunk.
    preceding_rows = (
        Window.partitionBy(*group_by, "_piece")
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        chunked_df.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_func(source).over(preceding_rows)
                for name, source in output_cols.items()
            }
        )
        .filter(F.col(position_col).isNotNull())
        .drop("_piece")
    )
