"""Batch operations on the message log: publishing, inspection and decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmere.operators import messages, offsets
from tickmere.plans.common import publish_loads_to_log, trade_messages
from tickmere.plans.sql_parts import DECODED_MESSAGES, MESSAGES, TRADE_SELECT_LIST
from tickmere.sources.datasets import read_dataset
from tickmere.sources.logs import MESSAGE_SCHEMA, POSITION_COLUMNS
from tickmere.storage import materialize, create_scratch_folder
from tickmere.tables import Table
from tickmere.trades import TOPIC, TRADE_COLUMNS, TRADE_TYPES

PEEK_MESSAGES = 10


def publish_keyed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish deduplicated writes keyed by trade id, then read the messages back with their decoded fields."""
    published_df = publish_loads_to_log(spark, data_dir).read(spark, TOPIC)
    decoded_df = messages.decode(
        published_df,
        TRADE_TYPES | {"trade_time": "string"},
        keep=[*POSITION_COLUMNS, "msg_key", "msg_value"],
    )
    string_casts = {
        name: F.col(name).cast("string") for name in ("msg_key", "msg_value")
    }
    return decoded_df.withColumns(string_casts).withColumnRenamed(
        "trade_time", "time_text"
    )


PUBLISH_KEYED_JSON_SQL = """
    SELECT trade_id AS msg_key, trade_id, symbol, CASE WHEN isfinite(price) THEN price END AS price, volume,
           replace(strftime(trade_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS time_text
    FROM (SELECT DISTINCT * FROM trade_loads)
"""


def log_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten raw messages of the trade topic."""
    return offsets.get_earliest_messages(trade_messages(spark, data_dir), PEEK_MESSAGES)


LOG_PEEK_SQL = """
    SELECT * EXCLUDE (topic) FROM trade_messages WHERE topic = 'trades' ORDER BY log_offset, log_partition LIMIT 10
"""


def log_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest offset, exclusive end offset and message count for each topic and partition."""
    return offsets.get_offset_ranges(read_dataset(spark, data_dir, "trade_messages"))


LOG_OFFSET_RANGES_SQL = """
    SELECT topic, log_partition, min(log_offset) AS earliest_offset, max(log_offset) + 1 AS latest_offset,
           count(*) AS messages
    FROM trade_messages GROUP BY ALL
"""


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode trades with their partition and offset. Malformed messages are dropped and invalid fields become null."""
    return messages.decode(
        trade_messages(spark, data_dir), TRADE_TYPES, keep=POSITION_COLUMNS
    )


DECODE_JSON_SQL = (
    f"SELECT log_partition, log_offset, {TRADE_SELECT_LIST} FROM {DECODED_MESSAGES}"
)


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data silently lost by permissive decoding, per partition and day, and quarantine dropped messages."""
    findings_df = materialize(
        messages.inspect(trade_messages(spark, data_dir), TRADE_TYPES, key="trade_id")
    )
    quarantine_table = Table.create(
        spark, create_scratch_folder(spark, "quarantine"), MESSAGE_SCHEMA
    )
    quarantine_table.insert(findings_df.filter("dropped"))
    return messages.count_findings(findings_df)


_NULL_COUNTS = ", ".join(
    f"count(doc) - count({name}) AS null_{name}" for name in TRADE_COLUMNS
)
MESSAGE_QUALITY_REPORT_SQL = f"""
    SELECT log_partition, logged_at::DATE AS log_date, count(*) AS messages, count(*) - count(doc) AS dropped,
           {_NULL_COUNTS}, count(trade_id) FILTER (encode(trade_id) IS DISTINCT FROM msg_key) AS key_mismatch
    FROM {MESSAGES} GROUP BY ALL
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag and oldest pending message timestamp, per topic and partition."""
    commits_df = read_dataset(spark, data_dir, "consumer_offsets")
    return offsets.compute_consumer_lag(
        read_dataset(spark, data_dir, "trade_messages"), commits_df
    )


CONSUMER_LAG_SQL = """
    WITH positions AS (
        SELECT group_name, topic, log_partition, arg_max(next_offset, commit_id) AS next_offset
        FROM consumer_offsets GROUP BY ALL
    ), readers AS (
        SELECT group_name, topic, log_partition FROM positions
        UNION SELECT group_name, topic, m.log_partition
        FROM positions JOIN (SELECT DISTINCT topic, log_partition FROM trade_messages) m USING (topic)
    )
    SELECT group_name, topic, log_partition, next_offset, max(log_offset) + 1 AS latest_offset,
           count(*) FILTER (log_offset >= coalesce(next_offset, log_offset)) AS pending,
           min(logged_at) FILTER (log_offset >= coalesce(next_offset, log_offset)) AS oldest_pending_at
    FROM readers LEFT JOIN positions USING (group_name, topic, log_partition)
    LEFT JOIN trade_messages USING (topic, log_partition)
    GROUP BY group_name, topic, log_partition, next_offset
"""
