"""Publish rows to a file log as keyed JSON messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmere.functions.clock import timestamp_ntz_literal, utc_now
from tickmere.functions.names import column, identifier
from tickmere.operators.messages import encode
from tickmere.operators.offsets import get_offset_ranges
from tickmere.operators.ordering import with_row_number
from tickmere.sources.logs import POSITION_COLUMNS, FileLog
from tickmere.storage import temporary_steps
from tickmere.trades import ARRIVAL_ORDER, TRADE_COLUMNS

PARTITIONS = 8


def publish(
    df: DataFrame,
    log: FileLog,
    topic: str,
    delivery: str,
    key_col: str,
    fields: Sequence[str],
    order_by: Sequence[str],
    partitions: int = PARTITIONS,
    distinct: bool = False,
) -> bool:
    """Atomically append one message per row to a topic. Return False if ``delivery`` was already published.

    Rows with the same key go to the same partition, sorted by ``order_by``; null keys are distributed evenly.
    Offsets continue from each partition's end offset, without gaps. Only one publisher may write to a topic at a time.
    With ``distinct``, rows are deduplicated on the key, fields and ordering columns.
    """
    spark = df.sparkSession
    segment = f"{topic}--{delivery}"
    if log.has_segment(spark, segment):
        return False

    partition_hash = F.when(column(key_col).isNull(), F.xxhash64(*order_by)).otherwise(
        F.xxhash64(column(key_col).cast("string"))
    )
    required_cols = map(identifier, dict.fromkeys([key_col, *fields, *order_by]))
    partitioned_df = df.select(
        *required_cols, F.pmod(partition_hash, F.lit(partitions)).alias("log_partition")
    )
    # At most one row per partition, so this is small enough to broadcast.
    end_offsets_df = get_offset_ranges(log.read(spark, topic)).filter(
        F.col("log_partition").between(0, partitions - 1)
    )
    metadata_cols = {
        "topic": F.lit(topic),
        "log_offset": F.coalesce("latest_offset", F.lit(0)) + F.col("_place") - 1,
        "logged_at": timestamp_ntz_literal(utc_now()),
    }
    with temporary_steps(spark):
        numbered_df = with_row_number(
            partitioned_df, ["log_partition"], order_by, "_place", distinct
        )
        joined_df = numbered_df.join(
            F.broadcast(end_offsets_df.select("log_partition", "latest_offset")),
            "log_partition",
            "left",
        )
        return log.append(
            encode(
                joined_df.withColumns(metadata_cols),
                key_col,
                fields,
                ["topic", *POSITION_COLUMNS, "logged_at"],
            ),
            segment,
        )


def publish_trades(
    loads_df: DataFrame,
    log: FileLog,
    topic: str,
    delivery: str,
    partitions: int = PARTITIONS,
) -> bool:
    """Publish the records in trade loads, keyed by trade ID. Duplicate records are published once."""
    return publish(
        loads_df,
        log,
        topic,
        delivery,
        "trade_id",
        TRADE_COLUMNS,
        ARRIVAL_ORDER,
        partitions,
        distinct=True,
    )
