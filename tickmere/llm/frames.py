"""Helpers for running vectorized code on DataFrame text columns in size-bounded batches."""

from __future__ import annotations

import contextlib
import io
import math
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickmere import storage
from tickmere.llm import arrays

# Limit the batch size because vectorized code uses tens of bytes of memory per byte of text.
PORTION_BYTES = 1 << 21
_LEAST_TASK_BYTES = 1 << 20
_SMALL_TASK_BYTES = 1 << 22

_shipped_to: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in Python workers, even if it is not installed on the executors."""
    if spark.sparkContext in _shipped_to:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("tickmere", resources.files("tickmere"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    folder, name = (
        storage.create_scratch_folder(spark, "code"),
        f"tickmere-{uuid.uuid4().hex}.zip",
    )
    storage.create_file(spark, folder, name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{name}")
    _shipped_to.add(spark.sparkContext)


def unused_column_name(rows: DataFrame, candidate: str) -> str:
    """Return ``candidate``, with underscores appended as needed to avoid colliding with an existing column."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def normalize_text_column(name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def document_identity(docs: DataFrame, key: str, text: str) -> Column:
    """Build a struct that identifies and sorts documents by key (nulls last), then by text hash."""
    # Match the type read back from Parquet so that joins to stored identities need no cast or extra shuffle.
    stored_type = (
        f"struct<keyless: boolean, key: {docs.select(key).dtypes[0][1]}, variant: long>"
    )
    return F.struct(F.col(key).isNull(), F.col(key), F.xxhash64(text)).cast(stored_type)


def deduplicate_by(
    rows: DataFrame, key_col: str, order_by: Column | None = None
) -> DataFrame:
    """Keep one row per value of ``key_col``. Each task deduplicates locally before the shuffle."""
    rank_col = unused_column_name(rows, "rank")
    window = Window.partitionBy(key_col).orderBy(
        F.col(key_col) if order_by is None else order_by
    )
    return (
        rows.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )


@contextlib.contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each query ends instead of waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition inputs of up to a few MB per core, which Spark would read in one task. Return others unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if not _LEAST_TASK_BYTES < size_bytes <= parallelism * _SMALL_TASK_BYTES:
        return rows
    return rows.repartition(min(parallelism, math.ceil(size_bytes / _LEAST_TASK_BYTES)))


def split_text_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``PORTION_BYTES`` of text. An oversized row gets its own batch."""
    for batch in batches:
        for chunk in arrays.chunk_slices(
            pc.binary_length(batch[column]).to_numpy(), PORTION_BYTES
        ):
            yield batch[chunk]


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Convert Arrow arrays, NumPy arrays or lists to a record batch with exactly the given schema."""
    typed_columns = [
        (
            pa.array(values).cast(field.type)
            if isinstance(values, np.ndarray | pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(typed_columns, schema=schema)


def map_text_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    ddl: str,
) -> DataFrame:
    """Apply ``func``, which yields lists of columns, to each partition's batches. ``text`` must be non-null."""
    ship_library(rows.sparkSession)
    spark_schema = StructType.fromDDL(ddl)
    schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(split_text_batches(batches)):
            yield to_record_batch(columns, schema)

    return rows.mapInArrow(process_partition, spark_schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Sequence],
    ddl: str,
) -> DataFrame:
    """Apply ``func``, which returns a list of columns, to each group. The caller must bound the group size."""
    ship_library(rows.sparkSession)
    spark_schema = StructType.fromDDL(ddl)
    schema = to_arrow_schema(spark_schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [to_record_batch(func(pa.concat_batches(group.to_batches())), schema)]
        )

    return rows.groupBy(*keys).applyInArrow(process_group, spark_schema)


def with_computed_columns(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    ddl: str,
    **inputs: Column,
) -> DataFrame:
    """Add the columns that ``func`` computes from ``inputs``, with one output row per input row.

    Only ``inputs`` are serialized to Python. The first must be a non-null string or binary column, and its size
    determines how batches are split.
    """
    ship_library(rows.sparkSession)
    spark_schema = StructType.fromDDL(ddl)
    schema = to_arrow_schema(spark_schema)
    sizing_col = next(iter(inputs))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_text_batches(
            map(pa.RecordBatch.from_struct_array, batches), sizing_col
        ):
            yield to_record_batch(func(batch), schema).to_struct_array()

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    udf = F.arrow_udf(process_batches, spark_schema).asNondeterministic()
    result_col = unused_column_name(rows, "computed")
    computed = rows.withColumn(
        result_col,
        udf(F.struct(*(value.alias(name) for name, value in inputs.items()))),
    )
    return computed.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)
