"""Executor-side writing, listing and reading of many small files on a mounted (``file:``) file system.

Without its native library, Hadoop spawns a ``chmod`` process for every file and folder it creates there,
and Spark's file readers collect the full listing on the driver before reading anything.
"""

from __future__ import annotations

import itertools
import os
import re
import uuid
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmere import storage
from tickmere.session import create_local_df

_FILE_SCHEME = "file:"
_ESCAPED_IN_URLS = re.compile(r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]')
_ENTRY_SCHEMA = "path string, is_folder boolean, size_bytes bigint"
_FILES_PER_TASK = 10_000
_BYTES_PER_TASK = 64 << 20
_BYTES_PER_BATCH = 4 << 20


def is_mounted(spark: SparkSession, path: str) -> bool:
    return storage.qualify_path(spark, path).startswith(_FILE_SCHEME)


def estimate_task_count(
    spark: SparkSession, num_files: int, size_bytes: int = 0
) -> int:
    """Estimate the number of tasks needed to use all cores and bound the files and bytes per task."""
    parallelism = min(num_files, spark.sparkContext.defaultParallelism)
    return max(
        1, parallelism, num_files // _FILES_PER_TASK, size_bytes // _BYTES_PER_TASK
    )


def write_texts(text_df: DataFrame, folder: str) -> None:
    """Write each ``text`` to its ``path``, relative to ``folder``. A null value produces an empty file.

    Rows with the same path must be in the same partition, and become the lines of that file. Each file is written
    atomically, so task retries are safe.
    """
    spark = text_df.sparkSession
    storage.make_folder(spark, folder)
    root = storage.qualify_path(spark, folder).removeprefix(_FILE_SCHEME)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        staging_name = f"_draft-{uuid.uuid4().hex}"
        rows = (row for batch in batches for row in batch.to_pylist())
        for path, lines in itertools.groupby(rows, lambda row: row["path"]):
            target_path = Path(root, path)
            target_path.parent.mkdir(parents=True, exist_ok=True)
            staging_path = target_path.with_name(staging_name)
            staging_path.write_bytes(b"\n".join(line["text"] or b"" for line in lines))
            staging_path.replace(target_path)
        return iter(())

    contents_df = text_df.select(
        "path", F.col("text").cast("binary")
    ).sortWithinPartitions("path")
    contents_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return ``path`` and ``size_bytes`` for non-hidden files at or under a glob pattern, listed breadth-first."""

    def is_visible(name: str) -> bool:
        """Apply the same hidden-file filter as Spark's readers."""
        return not (
            name.startswith(".")
            or (name.startswith("_") and "=" not in name)
            or name.endswith("._COPYING_")
        )

    def list_entries(folder: str) -> Iterator[dict]:
        with os.scandir(folder) as entries:
            for entry in entries:
                if is_visible(entry.name) and (entry.is_dir() or entry.is_file()):
                    yield {
                        "path": entry.path,
                        "is_folder": entry.is_dir(),
                        "size_bytes": entry.stat().st_size,
                    }

    def scan_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for folder in batch["path"].to_pylist()
            for entry in list_entries(folder)
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk))
            for chunk in itertools.batched(entries, _FILES_PER_TASK)
        )

    matched_paths = (
        Path(path.removeprefix(_FILE_SCHEME))
        for path in storage.matches(spark, pattern)
    )
    roots = (path for path in matched_paths if path.is_dir() or is_visible(path.name))
    entries_df = level_df = create_local_df(
        spark,
        ((str(path), path.is_dir(), path.stat().st_size) for path in roots),
        _ENTRY_SCHEMA,
    )
    while num_folders := (
        folders_df := level_df.filter("is_folder").select("path")
    ).count():
        level_df = storage.materialize(
            folders_df.repartition(estimate_task_count(spark, num_folders)).mapInArrow(
                scan_folders, _ENTRY_SCHEMA
            )
        )
        entries_df = entries_df.union(level_df)
    return entries_df.filter("NOT is_folder").drop("is_folder")


def read_texts(files_df: DataFrame) -> DataFrame:
    """Read the file at each ``path``, returning its URL as ``source_file`` and its full text as ``value``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            content = Path(path).read_bytes()
            url = _FILE_SCHEME + _ESCAPED_IN_URLS.sub(
                lambda match: quote(match[0]), path
            )
            rows.append({"source_file": url, "value": content})
            buffered_bytes += len(path) + len(content)
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    contents_df = files_df.select("path").mapInArrow(
        read_partition, "source_file string, value binary"
    )
    return contents_df.withColumn("value", F.col("value").cast("string"))
