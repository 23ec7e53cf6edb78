"""Message logs: topics of binary key-value messages, addressed by partition and offset."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tickmere import storage
from tickmere.functions.clock import from_instant
from tickmere.session import create_local_df

MESSAGE_SCHEMA = "topic string, log_partition bigint, log_offset bigint, logged_at timestamp_ntz, msg_key binary, msg_value binary"
# An offset committed by a consumer group.
OFFSETS_SCHEMA = (
    "commit_id bigint, group_name string, topic string, log_partition bigint, next_offset bigint, "
    "committed_at timestamp_ntz"
)
POSITION_COLUMNS = ("log_partition", "log_offset")
# Sort order for messages with the same key; the highest value is the latest.
LOG_ORDER = ("log_offset", "log_partition")
BULK_ROWS_PER_FILE = 1_000_000
_ROW_GROUP_BYTES = 8 << 20
# Only used to size micro-batches when reading a backlog. Sinks count rows and enforce the limit themselves.
_STORED_BYTES_PER_MESSAGE = 64


def segment_writer(
    df: DataFrame, folder: str, rows_per_file: int | None
) -> DataFrameWriter:
    """Return a log file writer. Small row groups parallelize decoding, which costs far more than reading."""
    options = {
        "maxRecordsPerFile": rows_per_file or 0,
        "parquet.block.size": _ROW_GROUP_BYTES,
    }
    return storage.writer(df, folder).options(**options)


class Log(Protocol):
    """A source of rows in :data:`MESSAGE_SCHEMA`."""

    def read(self, spark: SparkSession, topic: str | None = None) -> DataFrame:
        """Batch-read the available messages from one topic, or from all topics by default."""

    def stream(
        self, spark: SparkSession, topic: str, max_rows: int | None = None
    ) -> DataFrame:
        """Stream a topic from its earliest offsets, with ``max_rows`` as a best-effort micro-batch size."""


@dataclass(frozen=True)
class FileLog:
    """A Parquet-backed log: either a single file or a folder with one subfolder per segment.

    Streams read whole files. Spark sizes new files by bytes, unless ``rows_per_file`` sets a lower limit.
    """

    path: str
    rows_per_file: int | None = None

    def _pattern(self) -> str:
        """Return the path as a glob, so it can be a single file and need not exist when a stream starts."""
        parent, separator, name = str(self.path).rstrip("/").rpartition("/")
        escaped_name = storage.escape_glob(name).replace(",", r"\,")
        return storage.escape_glob(parent) + separator + "{" + escaped_name + "}"

    def read(self, spark: SparkSession, topic: str | None = None) -> DataFrame:
        if not storage.exists(spark, str(self.path)):
            return create_local_df(spark, [], MESSAGE_SCHEMA)
        reader = spark.read.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", True)
        messages_df = reader.parquet(storage.escape_glob(str(self.path)))
        return (
            messages_df
            if topic is None
            else messages_df.filter(F.col("topic") == topic)
        )

    def stream(
        self, spark: SparkSession, topic: str, max_rows: int | None = None
    ) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if max_rows is not None:
            reader = reader.option(
                "maxBytesPerTrigger", max_rows * _STORED_BYTES_PER_MESSAGE
            )
        return reader.parquet(self._pattern()).filter(F.col("topic") == topic)

    def _segment(self, name: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name, re.ASCII):
            raise ValueError(
                f"{name!r} cannot name a segment; use letters, digits, '.', '_' and '-'"
            )
        return f"{self.path}/{name}"

    def has_segment(self, spark: SparkSession, name: str) -> bool:
        return storage.exists(spark, self._segment(name))

    def append(self, messages_df: DataFrame, segment: str) -> bool:
        """Atomically append messages as one segment. Return False if the segment already exists."""
        spark = messages_df.sparkSession
        staging_folder = storage.create_unique_folder(spark, str(self.path), "_draft-")
        segment_writer(messages_df, staging_folder, self.rows_per_file).save()
        appended = storage.rename_if_absent(
            spark, staging_folder, self._segment(segment)
        )
        if not appended:
            storage.remove_tracked_path(spark, staging_folder)
        return appended


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to :data:`MESSAGE_SCHEMA`."""
    return kafka_df.select(
        "topic",
        F.col("partition").cast("long").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        from_instant(F.col("timestamp")).alias("logged_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka-backed log. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

    bootstrap_servers: str

    def _options(self, topic: str | None) -> dict[str, str]:
        subscription = (
            {"subscribePattern": "[^_].*"} if topic is None else {"subscribe": topic}
        )
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "startingOffsets": "earliest",
            **subscription,
        }

    def read(self, spark: SparkSession, topic: str | None = None) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self._options(topic)).load()
        )

    def stream(
        self, spark: SparkSession, topic: str, max_rows: int | None = None
    ) -> DataFrame:
        rate_limit = {} if max_rows is None else {"maxOffsetsPerTrigger": max_rows}
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**self._options(topic), **rate_limit)
            .load()
        )
