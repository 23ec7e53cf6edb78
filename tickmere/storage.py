"""Folder and small-file utilities for any file system accessible to Spark.

The library only deletes paths it created. Every path created by this process is tracked
here, and :func:`remove_tracked_path` is the only function that deletes anything.
"""

from __future__ import annotations

import atexit
import contextlib
import contextvars
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tickmere.session import is_local

_made_in_this_run: set[str] = set()
_lock = threading.RLock()
_temporary_steps: contextvars.ContextVar[list[str]] = contextvars.ContextVar(
    "temporary_steps"
)


def _track_path(path: str) -> None:
    with _lock:
        _made_in_this_run.add(path)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, str(path))
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the base name of the last glob match in name order, or None if nothing matches."""
    fs, hadoop_path = _resolve(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[-1].getPath().getName() if statuses else None


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths matching a glob pattern, without recursing into them."""
    fs, hadoop_path = _resolve(spark, qualify_path(spark, pattern))
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Join the paths in the JVM, since one Py4J call per path would be slow.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def matches_any(spark: SparkSession, pattern: str) -> bool:
    return find_last_match(spark, pattern) is not None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def rename_if_absent(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a staged file or folder to its final path. Return False if the target already exists."""
    fs, hadoop_path = _resolve(spark, target)
    with _lock:
        if fs.exists(hadoop_path):
            return False
        if fs.rename(_resolve(spark, source)[1], hadoop_path):
            _made_in_this_run.discard(source)
            return True
    if fs.exists(hadoop_path):
        return False
    raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    with contextlib.closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, folder: str, name: str, text: str) -> bool:
    """Atomically create a text file. Return False if it already exists."""
    return create_file(spark, folder, name, text.encode())


def create_file(spark: SparkSession, folder: str, name: str, content: bytes) -> bool:
    """Atomically create a small file. Return False if it already exists."""
    staging_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    target_path = f"{folder}/{name}"
    fs, hadoop_path = _resolve(spark, staging_path)
    with contextlib.closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    _track_path(staging_path)
    if not rename_if_absent(spark, staging_path, target_path):
        remove_tracked_path(spark, staging_path)
        return False
    _track_path(target_path)
    return True


def create_unique_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder and track it so this process can delete it later."""
    folder = f"{parent}/{prefix}{uuid.uuid4().hex}"
    make_folder(spark, folder)
    _track_path(folder)
    return folder


def track_subfolder(parent: str, name: str) -> str:
    """Track a subfolder this run's Spark job wrote in a :func:`create_unique_folder` folder, and return its path."""
    if parent not in _made_in_this_run:
        raise ValueError(f"{parent} was not made in this run")
    folder = f"{parent}/{name}"
    _track_path(folder)
    return folder


def list_tracked_paths(folder: str) -> list[str]:
    """List the paths under a folder that this process created and has not yet deleted."""
    with _lock:
        return sorted(
            path for path in _made_in_this_run if path.startswith(f"{folder}/")
        )


def remove_tracked_path(spark: SparkSession, path: str) -> bool:
    """Delete a file or folder created by this process. For untracked paths, do nothing and return False."""
    if path not in _made_in_this_run:
        return False
    fs, hadoop_path = _resolve(spark, path)
    if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
        raise OSError(f"could not remove {path}")
    with _lock:
        _made_in_this_run.difference_update([path, *list_tracked_paths(path)])
    return True


def remove_tracked_subfolder(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> bool:
    """Delete the subfolder at path components ``names``. Return False if it is missing or ``folder`` is untracked."""
    if folder not in _made_in_this_run:
        return False
    for name in names:
        if name not in list_names(spark, folder):
            return False
        folder = track_subfolder(folder, name)
    return remove_tracked_path(spark, folder)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if folder:
            return folder
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickmere-"))
        return sc.getCheckpointDir()


def _remove_at_exit(spark: SparkSession, folder: str) -> None:
    with contextlib.suppress(Py4JError, OSError):
        remove_tracked_path(spark, folder)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until this process ends."""
    folder = create_unique_folder(
        spark, qualify_path(spark, _get_checkpoint_root(spark)), f"tickmere-{label}-"
    )
    atexit.register(_remove_at_exit, spark, folder)
    return folder


def writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Return a Parquet writer for a new or empty folder that skips ``_SUCCESS`` and ``.crc`` files.

    On a local disk Hadoop would add a checksum file for every file, although Parquet has its own checksums.
    """
    options = {
        "path": folder,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    spark = rows.sparkSession
    if qualify_path(spark, folder).startswith(
        "file:"
    ) and not spark._jsc.hadoopConfiguration().get("fs.file.impl"):
        options |= {
            "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "fs.file.impl.disable.cache": "true",
        }
    return rows.write.format("parquet").mode("append").options(**options)


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing the rows to shared storage, where they survive executor loss.

    This also helps when joining to an aggregate: Spark knows its actual size and broadcasts it if it is small.
    Otherwise Spark can split skewed keys on the other side, which an unmaterialized aggregate prevents.
    """
    folder = create_scratch_folder(rows.sparkSession, "step")
    _temporary_steps.get([]).append(folder)
    return write_and_read_back(rows, folder)


@contextlib.contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files written by this thread's :func:`materialize` calls inside the block."""
    folders: list[str] = []
    token = _temporary_steps.set(folders)
    try:
        yield
    finally:
        _temporary_steps.reset(token)
        for folder in folders:
            remove_tracked_path(spark, folder)


@contextlib.contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Context manager version of :func:`materialize` that deletes the files on exit."""
    folder = create_scratch_folder(rows.sparkSession, "step")
    try:
        yield write_and_read_back(rows, folder)
    finally:
        remove_tracked_path(rows.sparkSession, folder)


def write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows to an empty folder as Parquet and read them back."""
    writer(rows, folder).save()
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder))
