"""Table migration: copy a table to restore an earlier state or change its partition layout."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmere import storage
from tickmere.sources.files import list_files
from tickmere.tables.catalog import Catalog
from tickmere.tables.definition import PartitionField
from tickmere.tables.errors import ConflictError
from tickmere.tables.table import Table

_PARTS = ("ledger", "history", "data")

log = logging.getLogger(__name__)


def copy_table(
    source: Table,
    path: str,
    version: int | None = None,
    schema_no: int | None = None,
    layout: Sequence[PartitionField] | None = None,
) -> Table:
    """Copy a version into a new table with the same key and retention policy.

    Passing an earlier ``schema_no`` restores dropped columns, provided the version's files still contain them.
    """
    definition = source.definition
    column_names = {
        field.stored_name: field.name for field in definition.schema(schema_no)
    }
    if layout is None:
        source_layout = definition.layouts[-1]
        layout = [
            replace(level, column=column_names[level.column])
            for level in source_layout
            if level.column in column_names
        ]
    source_df = source.read(version, schema_no=schema_no)
    key_cols = [column_names[stored_name] for stored_name in definition.key]
    target = Table.create(
        source.spark, path, source_df.schema, layout, key_cols, definition.retention
    )
    target.insert(source_df)
    return target


def discard(table: Table) -> bool:
    """Delete a table if this process wrote all of its files. Otherwise leave it intact and return ``False``."""
    spark = table.spark
    tracked_paths = storage.list_tracked_paths(table.path)
    subfolders = [f"{table.path}/{folder}" for folder in _PARTS]
    if any(
        f"{folder}/{name}" not in tracked_paths
        for folder in subfolders
        for name in storage.list_names(spark, folder)
    ):
        log.warning("%s holds files of earlier runs and is left in place", table.path)
        return False
    for folder in subfolders:
        for path in storage.list_tracked_paths(folder):
            storage.remove_tracked_path(spark, path)
    return True


def repartition_and_swap(
    catalog: Catalog, name: str, path: str, layout: Sequence[PartitionField]
) -> DataFrame:
    """Copy a table to ``path`` with a new partition layout, repoint its catalog entry, then discard the old table.

    Returns every file of the old table, with the columns ``file_path``, ``size_bytes``, ``modified_at`` and
    ``removed``. Stop the table's writers first: the swap fails if anything is committed during the copy.
    """
    source = catalog.open(name)
    head_before_copy = source.head
    copy_table(source, path, layout=layout)
    if source.head != head_before_copy:
        raise ConflictError(
            f"{name} changed while it was copied; it still stands for the old table"
        )
    catalog.repoint(name, path)
    source_glob = storage.escape_glob(source.path) + "/{" + ",".join(_PARTS) + "}"
    files_df = storage.materialize(list_files(source.spark, [source_glob]))
    return files_df.withColumn("removed", F.lit(discard(source)))
