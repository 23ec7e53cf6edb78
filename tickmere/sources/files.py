"""File utilities: file listings, raw Parquet, Avro, JSON documents and sorted exports."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmere.functions.clock import from_instant
from tickmere.functions.json_text import is_object
from tickmere.operators.ordering import sort_with_salting
from tickmere.session import allow_duplicate_json_keys
from tickmere.sources import mounted
from tickmere.storage import escape_glob, materialize, writer

# The short name "avro" needs an extra package; the class itself ships with Spark.
_AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
_COMPRESSED_SUFFIX_REGEX = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
# Spark pads task numbers in file names to five digits.
_TASKS_WITH_SORTABLE_NAMES = 100_000


def list_files(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Return ``file_path``, ``size_bytes`` and ``modified_at`` (UTC) for non-hidden files under the glob patterns."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(patterns))
    )
    return files_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("length").alias("size_bytes"),
        from_instant(F.col("modificationTime")).alias("modified_at"),
    )


def read_parquet_glob(
    spark: SparkSession, pattern: str, merge_schemas: bool = False
) -> DataFrame:
    """Recursively read the Parquet files matching a glob pattern, using their embedded schema."""
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": "*.parquet",
        "mergeSchema": merge_schemas,
    }
    return spark.read.options(**options).parquet(pattern)


def write_avro(df: DataFrame, folder: str) -> None:
    """Write a DataFrame to a new folder as Avro files."""
    df.write.format(_AVRO_FORMAT).save(folder)


def read_avro(spark: SparkSession, pattern: str) -> DataFrame:
    """Read Avro files using their embedded schema."""
    return spark.read.format(_AVRO_FORMAT).load(pattern)


def write_documents(
    documents_df: DataFrame, name_col: str, body_col: str, folder: str
) -> DataFrame:
    """Write each ``body_col`` value to its own text file. Nulls produce blank files. Names must be unique.

    Each file goes in a folder named after the hash of its ``name_col`` value. Returns ``name_col`` and that
    hash as ``document_id``, matching what :func:`document_id` extracts from the file path.
    """
    spark = documents_df.sparkSession
    num_tasks = mounted.estimate_task_count(spark, documents_df.count())
    # Each task writes one bucket, so folder size stays bounded as the document count grows.
    bucket = F.pmod(F.xxhash64(name_col), F.lit(num_tasks)).cast("int").alias("shelf")
    digest = F.sha2(F.to_json(F.array(name_col)), 256).alias("document_id")
    bucketed_df = documents_df.select(
        bucket, digest, F.col(body_col).alias("body")
    ).repartitionById(num_tasks, "shelf")
    if mounted.is_mounted(spark, folder):
        path = F.format_string(
            "shelf=%d/document_id=%s/document.json", "shelf", "document_id"
        )
        mounted.write_texts(
            bucketed_df.select(path.alias("path"), F.col("body").alias("text")), folder
        )
    else:
        writer(bucketed_df, folder).format("text").partitionBy(
            "shelf", "document_id"
        ).save()
    return documents_df.select(name_col, digest)


def document_id(path: Column) -> Column:
    """Extract the document ID from the path of a file written by :func:`write_documents`."""
    return F.regexp_extract(path, r"/document_id=([0-9a-f]+)/[^/]*$", 1)


def _infer_struct_ddl(documents_df: DataFrame) -> str:
    """Infer struct DDL covering all ``document`` variants. Fields stay VARIANT where a single type
    would be lossy: when types conflict across documents, or integers may mix with fractional values.
    """
    merged_schema = documents_df.agg(F.schema_of_variant_agg("document")).first()[0]

    def to_ddl_token(match: re.Match) -> str:
        return {"name": match[0], "object": "STRUCT<", "lossy": "VARIANT"}[
            match.lastgroup
        ]

    token_regex = r"(?P<name>`[^`]*`)|(?P<object>OBJECT<)|(?P<lossy>(?:DECIMAL\(\d+,\d+\)|DOUBLE|VOID)(?=[,>]))"
    return (
        re.sub(token_regex, to_ddl_token, merged_schema)
        if merged_schema.startswith("OBJECT")
        else "STRUCT<>"
    )


def _read_whole_text_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Recursively read the files matching a glob pattern, one ``source_file`` and ``value`` row per file.

    Falls back to Spark's reader for non-mounted storage and compressed files, and to raise if nothing matches.
    """
    if mounted.is_mounted(spark, pattern):
        files_df = mounted.list_files(spark, pattern)
        agg_exprs = (
            F.count("*"),
            F.sum("size_bytes"),
            F.bool_or(F.col("path").rlike(_COMPRESSED_SUFFIX_REGEX)),
        )
        num_files, size_bytes, has_compressed = files_df.agg(*agg_exprs).first()
        if num_files and not has_compressed:
            return mounted.read_texts(
                files_df.repartition(
                    mounted.estimate_task_count(spark, num_files, size_bytes)
                )
            )
    text_df = spark.read.option("recursiveFileLookup", True).text(
        pattern, wholetext=True
    )
    return text_df.select(F.col("_metadata.file_path").alias("source_file"), "value")


def read_json_documents(spark: SparkSession, pattern: str) -> DataFrame:
    """Read single-line or multi-line JSON documents, one row per file.

    Returns ``source_file`` and a ``document`` struct whose schema is inferred from all files. The struct is
    null if the file is not exactly one JSON object. Each file is opened once and, unlike in Spark's
    multi-line JSON reader, schema inference runs in parallel.
    """
    text_df = _read_whole_text_files(allow_duplicate_json_keys(spark), pattern)
    # Materialize as text: a Parquet round trip may widen a variant's integers to decimals.
    body = F.when(is_object(F.col("value")), F.col("value")).alias("body")
    bodies_df = materialize(text_df.select("source_file", body))
    parsed_df = bodies_df.select(
        "source_file", F.try_parse_json("body").alias("document")
    )
    return parsed_df.withColumn(
        "document", F.try_variant_get("document", "$", _infer_struct_ddl(parsed_df))
    )


def write_sorted(
    df: DataFrame,
    order_by: Sequence[str | Column],
    columns: Sequence[Column],
    folder: str,
) -> None:
    """Export ``columns`` as Parquet files that are globally sorted when read in file name order."""
    sorted_df = sort_with_salting(df, order_by, _TASKS_WITH_SORTABLE_NAMES)
    sorted_df.select(*columns).write.option("maxRecordsPerFile", 0).parquet(folder)


def read_in_name_order(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of Parquet files and add a 1-based ``row_no`` in file name order.

    Only the per-file row counts are moved to a single partition; the rows stay distributed.
    """
    df = spark.read.parquet(escape_glob(folder))
    indexed_df = df.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_index"),
    )
    row_offset = F.sum("count").over(Window.orderBy("_file")) - F.col("count")
    offsets_df = materialize(
        indexed_df.groupBy("_file").count().select("_file", row_offset.alias("_ahead"))
    )
    return indexed_df.join(offsets_df, "_file").select(
        (F.col("_ahead") + F.col("_index") + 1).alias("row_no"), *df.columns
    )
