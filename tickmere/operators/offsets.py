"""Message log offsets: offset ranges, consumer lag and late message detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmere.operators.ordering import aggregate_preceding

OFFSETS_PER_BLOCK = 1 << 14
_PARTITION_KEY = ["topic", "log_partition"]
_CONSUMER_KEY = ["group_name", *_PARTITION_KEY]


def get_earliest_messages(messages: DataFrame, limit: int) -> DataFrame:
    """Return the earliest messages of a topic without decoding them."""
    return messages.orderBy("log_offset", "log_partition").limit(limit).drop("topic")


def get_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return the earliest offset, log end offset (exclusive) and message count for each topic partition."""
    return messages.groupBy(*_PARTITION_KEY).agg(
        F.min("log_offset").alias("earliest_offset"),
        (F.max("log_offset") + 1).alias("latest_offset"),
        F.count("*").alias("messages"),
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each consumer group's last committed ``next_offset`` per partition, even if it moved backward."""
    return commits.groupBy(*_CONSUMER_KEY).agg(
        F.max_by("next_offset", "commit_id").alias("next_offset")
    )


def filter_from_offsets(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Keep messages at or after their partition's ``next_offset``. Partitions without one are kept in full."""
    joined_df = messages.join(
        start_offsets.select(*_PARTITION_KEY, "next_offset"), _PARTITION_KEY, "left"
    )
    return joined_df.filter("next_offset IS NULL OR log_offset >= next_offset").select(
        *messages.columns
    )


def compute_consumer_lag(
    messages: DataFrame, commits: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Compute each consumer group's lag and oldest pending timestamp for every partition of its topics.

    Offsets have gaps, so messages must be counted. Counts are pre-aggregated by offset block; each group
    sums the blocks after its committed offset and counts individual messages only in its current block.
    The join on topic uses only one row per partition, so a high-volume topic does not cause skew.
    """

    def get_block_id(offset_col: str) -> Column:
        return F.expr(f"{offset_col} div {offsets_per_block}")

    messages = messages.select(
        *_PARTITION_KEY,
        "log_offset",
        "logged_at",
        get_block_id("log_offset").alias("block"),
    )
    block_stats = messages.groupBy(*_PARTITION_KEY, "block").agg(
        F.count("*").alias("pending"),
        F.min("logged_at").alias("logged_at"),
        F.max("log_offset").alias("last"),
    )
    committed_offsets = get_committed_offsets(commits)

    partition_stats = block_stats.groupBy(*_PARTITION_KEY).agg(
        F.sum("pending").alias("pending"),
        F.min("logged_at").alias("logged_at"),
        F.max("last").alias("last"),
    )
    has_no_commit = F.col("next_offset").isNull()
    full_partition_lag = (
        partition_stats.join(
            committed_offsets.select("group_name", "topic").distinct(), "topic"
        )
        .join(committed_offsets, _CONSUMER_KEY, "left")
        .select(
            *_CONSUMER_KEY,
            "last",
            *(
                F.when(has_no_commit, F.col(name)).alias(name)
                for name in ("pending", "logged_at")
            ),
        )
    )
    full_block_lag = (
        block_stats.join(committed_offsets, _PARTITION_KEY)
        .filter(F.col("block") > get_block_id("next_offset"))
        .select(*_CONSUMER_KEY, "pending", "logged_at", "last")
    )
    current_block_lag = (
        messages.join(
            committed_offsets.withColumn("block", get_block_id("next_offset")),
            [*_PARTITION_KEY, "block"],
        )
        .filter("log_offset >= next_offset")
        .select(*_CONSUMER_KEY, F.lit(1).alias("pending"), "logged_at")
    )
    return (
        committed_offsets.unionByName(full_partition_lag, allowMissingColumns=True)
        .unionByName(full_block_lag, allowMissingColumns=True)
        .unionByName(current_block_lag, allowMissingColumns=True)
        .groupBy(*_CONSUMER_KEY)
        .agg(
            F.max("next_offset").alias("next_offset"),
            (F.max("last") + 1).alias("latest_offset"),
            F.coalesce(F.sum("pending"), F.lit(0)).alias("pending"),
            F.min("logged_at").alias("oldest_pending_at"),
        )
    )


def mark_late(df: DataFrame, time_col: str, allowed_lateness: timedelta) -> DataFrame:
    """Add an ``is_late`` flag to rows from a single topic. Requires ``log_partition`` and ``log_offset``.

    A row is late if its event time is more than ``allowed_lateness`` behind the maximum event time at
    lower offsets in its partition. Unlike a streaming watermark, this is independent of batch boundaries.
    """
    running_max_df = aggregate_preceding(
        df, ["log_partition"], "log_offset", F.max, {"_seen": time_col}
    )
    is_late = F.coalesce(
        F.col("_seen") - F.col(time_col) > F.lit(allowed_lateness), F.lit(False)
    )
    return running_max_df.withColumn("is_late", is_late).drop("_seen")
