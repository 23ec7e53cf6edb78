"""SparkSession helpers and default configuration for the jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# This logger prints a harmless stack trace whenever files are read with a glob pattern.
_GLOB_WARNING_LOGGER = "org.apache.spark.sql.execution.streaming.sinks.FileStreamSink"


def build_session(app_name: str = "tickmere") -> SparkSession:
    """Get or create the application's SparkSession and apply the library defaults."""
    builder = SparkSession.builder.appName(app_name)
    # Recording a call site for every column expression makes building each micro-batch's plan slow.
    spark = builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    ).getOrCreate()
    getattr(spark._jvm, "org.apache.logging.log4j.core.config.Configurator").setLevel(
        _GLOB_WARNING_LOGGER, "ERROR"
    )
    return apply_performance_defaults(spark)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def apply_performance_defaults(spark: SparkSession) -> SparkSession:
    """Apply performance defaults. They never change results or override user or cluster settings."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    defaults = {
        # A small batch can still open hundreds of files, so avoid coalescing its write into a single task.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
        # Split skewed join partitions even when the join is followed by an aggregation on the same key.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    if is_local(spark):
        # Spark's defaults are tuned for clusters; in local mode they cause idle tasks and stragglers.
        defaults["spark.sql.shuffle.partitions"] = parallelism
        defaults["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = "16m"
        defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = (
            parallelism
        )
    return _apply_defaults(spark, defaults)


def allow_duplicate_json_keys(spark: SparkSession) -> SparkSession:
    """Allow duplicate JSON keys in variants (last value wins). Set per session, as Spark has no per-call option."""
    return _apply_defaults(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


def _apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_isolated_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Create a separate session with SQL config overrides, so that concurrent jobs are not affected."""
    new_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **conf_overrides}.items():
        if new_session.conf.get(key, None) != value and (
            new_session.conf.isModifiable(key) or key.startswith("fs.")
        ):
            new_session.conf.set(key, value)
    return new_session


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast join threshold. Reads no rows."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows via Arrow, so Spark knows its size and needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
