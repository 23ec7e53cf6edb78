"""Data quality checks that run before and after ingestion."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmere.functions.names import column
from tickmere.functions.parsing import MANUAL_ENTRY, parse


def parse_manual_entries(
    entries: DataFrame, source_cols: Mapping[str, str], column_types: Mapping[str, str]
) -> DataFrame:
    """Parse manually entered text into typed columns, recording the first that fails in ``bad_column``.

    ``source_cols`` maps each output column to its text column. Surrounding spaces are trimmed. Null input
    is valid; any other value that cannot be parsed produces null for that column only.
    """
    typed_cols = {
        name: parse(F.trim(column(source)), column_types[name], MANUAL_ENTRY)
        for name, source in source_cols.items()
    }
    parse_failures = (
        F.when(column(source).isNotNull() & column(name).isNull(), name)
        for name, source in source_cols.items()
    )
    return entries.withColumns(typed_cols).withColumn(
        "bad_column", F.coalesce(*parse_failures)
    )


def classify_duplicate_trades(loads: DataFrame) -> DataFrame:
    """Return counts that distinguish redeliveries, resends and amendments for each duplicated trade ID.

    The three distinct counts are hierarchical: rows roll up into writes, writes into variants, and
    variants into symbols. Each level aggregates the previous one, so a hot key stays distributed across
    tasks until it has been reduced to one row per symbol.
    """
    variant_cols = ["trade_id", "symbol", "price", "volume", "trade_time"]
    aggregated_df = (
        loads.filter(F.col("trade_id").isNotNull())
        .groupBy(*variant_cols, "write_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("load_date").alias("first_load"),
            F.max("load_date").alias("last_load"),
        )
    )
    count_cols = ["row_count"]
    for group_cols, count_col in (
        (variant_cols, "writes"),
        (variant_cols[:2], "variants"),
        (variant_cols[:1], "symbols"),
    ):
        aggregated_df = aggregated_df.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.count("*").alias(count_col),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
        count_cols.append(count_col)
    return aggregated_df.filter("row_count > 1")
