"""Table metadata reports: versions, history, files, partitions, buckets and schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmere.functions.names import column, identifier
from tickmere.session import create_local_df
from tickmere.sources.files import list_files, read_parquet_glob
from tickmere.storage import escape_glob, matches_any
from tickmere.tables import folders
from tickmere.tables.definition import PartitionField
from tickmere.tables.errors import DefinitionError
from tickmere.tables.ledger import Ledger, Load
from tickmere.tables.table import Table


def list_folder_files(table: Table, loads: Sequence[Load]) -> DataFrame:
    """List all files in the loads' directories with their ``folder`` and ``partition``, without opening them."""
    non_empty_folders = list(dict.fromkeys(load.folder for load in loads if load.rows))
    return with_folder_and_partition(
        list_files(table.spark, folders.load_globs(table.path, non_empty_folders))
    )


def with_folder_and_partition(files_df: DataFrame) -> DataFrame:
    """Add each file's load ``folder`` (empty if it is outside any load) and ``partition``."""
    path = F.col("file_path")
    return files_df.withColumns(
        {
            "folder": folders.load_folder_from_path(path),
            "partition": folders.partition_from_path(path),
        }
    )


def join_loads(
    files_df: DataFrame, loads: Sequence[Load], how: str = "inner"
) -> DataFrame:
    """Join files to the loads referencing their ``folder`` and ``partition``. An inner join adds the ``load`` name."""
    load_rows = ((load.name, load.folder, load.without) for load in loads)
    loads_df = create_local_df(
        files_df.sparkSession,
        load_rows,
        "load string, _folder string, _without array<string>",
    )
    join_condition = F.expr(
        "folder = _folder AND NOT array_contains(_without, `partition`)"
    )
    return files_df.join(loads_df, join_condition, how).drop("_folder", "_without")


def list_load_files(table: Table, loads: Sequence[Load]) -> DataFrame:
    """List the loads' files with their ``folder``, ``partition`` and ``load``, without opening them."""
    return join_loads(list_folder_files(table, loads), loads)


def _stored_row_counts(ledger: Ledger) -> dict[int, int]:
    counts: dict[int, int] = {}
    for version in ledger.versions:
        if version.parent in counts:
            counts[version.number] = (
                counts[version.parent] + version.added_rows - version.removed_rows
            )
        else:
            counts[version.number] = sum(
                load.rows for load in ledger.loads_of(version.number)
            )
    return counts


def versions(table: Table) -> DataFrame:
    """Return the retained versions, newest first, with statistics on what each added and removed.

    Row counts are physical, so for a keyed table they include superseded rows until compaction.
    """
    ledger = table.ledger
    row_counts = _stored_row_counts(ledger)
    commits_df = create_local_df(
        table.spark,
        (
            (v.number, v.parent, v.operation, v.committed_at)
            + (v.added_rows, v.removed_rows, row_counts[v.number], v.skipped_rows)
            for v in ledger.versions
        ),
        "version_no int, parent_no int, operation string, committed_at timestamp_ntz, "
        "added_rows bigint, removed_rows bigint, total_rows bigint, skipped_rows bigint",
    )
    version_loads = (
        (load.name, version.number, load.name == version.added)
        for version in ledger.versions
        for load in ledger.loads_of(version.number)
    )
    file_stats_df = (
        list_load_files(table, ledger.loads)
        .groupBy("load")
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
        .join(
            create_local_df(
                table.spark, version_loads, "load string, version_no int, added boolean"
            ),
            "load",
        )
        .groupBy("version_no")
        .agg(
            *(
                F.sum(F.when(F.col("added"), F.col(name))).alias(f"added_{name}")
                for name in ("files", "bytes")
            ),
            F.sum("files").alias("total_files"),
        )
    )
    report_df = commits_df.join(file_stats_df, "version_no", "left").fillna(
        0, file_stats_df.columns[1:]
    )
    return report_df.orderBy(F.desc("version_no"))


def history(table: Table) -> DataFrame:
    """Return when each version became current, whether it is still an ancestor, and its logical row count."""
    ledger = table.ledger
    ancestors = {version.number for version in ledger.ancestors(ledger.current)}
    steps_df = create_local_df(
        table.spark,
        (
            (
                s.number,
                s.made_current_at,
                s.version_no,
                ledger.version(s.version_no).parent,
                s.version_no in ancestors,
            )
            for s in ledger.history
        ),
        "step_no int, made_current_at timestamp_ntz, version_no int, parent_no int, is_current_ancestor boolean",
    )
    if ledger.definition.key:
        counts_df = table.version_totals("row_count")
    else:
        counts_df = create_local_df(
            table.spark,
            _stored_row_counts(ledger).items(),
            "version_no int, row_count bigint",
        )
    return (
        steps_df.join(counts_df, "version_no", "left")
        .fillna(0, ["row_count"])
        .select(*steps_df.columns, "row_count")
    )


def _partition_columns(table: Table) -> list[str]:
    return [level.column for level in table.definition.layout if not level.buckets]


def _count_rows_per_file(
    table: Table, group_by: Sequence[str] = (), every_version: bool = False
) -> DataFrame:
    ledger = table.ledger if every_version else table.head
    reader = table.reader(ledger)
    loads = ledger.needed_loads if every_version else ledger.loads_of(ledger.current)
    group_columns = [
        column(ledger.definition.field(name).stored_name).alias(name)
        for name in group_by
    ]
    counts_df = (
        reader.stored_rows(loads)
        .groupBy("_file_path", "_file_size", "_bucket_no", *group_columns)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_load", folders.load_folder_from_path(F.col("_file_path")))
    )
    return reader.with_version_no(
        counts_df, [replace(load, without=()) for load in loads]
    )


def files(table: Table) -> DataFrame:
    """Return the data files of the current version."""
    return _count_rows_per_file(table).selectExpr(
        "_file_path AS file_path",
        "_version_no AS version_no",
        "_bucket_no AS bucket_no",
        "_rows AS record_count",
        "_file_size AS file_size_in_bytes",
    )


def partitions(table: Table) -> DataFrame:
    """Return stored row, file and byte counts for each current partition, and the last version to add data to it.

    ``current_rows`` excludes rows of a keyed table that have been superseded by later writes.
    """
    names = _partition_columns(table)
    counts_df = _count_rows_per_file(table, names)
    partition_columns = list(map(identifier, names))
    if table.definition.key:
        current_df = (
            table.read().groupBy(*partition_columns).agg(F.count("*").alias("_current"))
        )
        counts_df = counts_df.withColumn("_current", F.lit(0)).unionByName(
            current_df, allowMissingColumns=True
        )
    return counts_df.groupBy(*partition_columns).agg(
        F.sum("_rows").alias("record_count"),
        F.max("_version_no").alias("last_version_no"),
        F.count("_file_path").alias("file_count"),
        F.sum("_file_size").alias("total_bytes"),
        F.sum("_current" if table.definition.key else "_rows").alias("current_rows"),
    )


def buckets(table: Table) -> DataFrame:
    """Return stored row and file counts per partition and bucket, including empty buckets, to show data skew."""
    num_buckets = next(
        (level.buckets for level in table.definition.layout if level.buckets), None
    )
    if num_buckets is None:
        raise DefinitionError("the table has no buckets")
    names = _partition_columns(table)
    partition_columns = [column(name) for name in names]
    stats_by_bucket = F.map_from_entries(
        F.collect_list(
            F.when(F.col("_bucket_no").isNotNull(), F.struct("_bucket_no", "_in"))
        )
    )
    bucket_stats = F.try_element_at("_filled", F.col("bucket_no"))
    return (
        _count_rows_per_file(table, names)
        .groupBy(*partition_columns, "_bucket_no")
        .agg(
            F.struct(F.sum("_rows").alias("rows"), F.count("*").alias("files")).alias(
                "_in"
            )
        )
        .groupBy(*partition_columns)
        .agg(
            F.sum("_in.rows").alias("partition_rows"), stats_by_bucket.alias("_filled")
        )
        .withColumn(
            "bucket_no", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
        )
        .select(
            *partition_columns,
            "bucket_no",
            "partition_rows",
            F.coalesce(bucket_stats["rows"], F.lit(0)).alias("record_count"),
            F.coalesce(bucket_stats["files"], F.lit(0)).alias("file_count"),
        )
    )


def commits(table: Table) -> DataFrame:
    """Return the added rows, files, bytes and first partition column's bounds for each commit with stored rows."""
    partition_column = next(iter(_partition_columns(table)), None)
    if partition_column is None:
        raise DefinitionError(
            "the table has no partition column; its versions tell the rest"
        )
    partition_value = column(partition_column)
    contains_null = F.bool_or(partition_value.isNull())
    return (
        _count_rows_per_file(table, [partition_column], every_version=True)
        .groupBy(F.col("_version_no").alias("version_no"))
        .agg(
            F.sum("_rows").alias("added_rows"),
            (F.count_distinct(partition_value) + contains_null.cast("long")).alias(
                "partition_count"
            ),
            F.min(partition_value).alias(f"lower_{partition_column}"),
            F.max(partition_value).alias(f"upper_{partition_column}"),
            contains_null.alias("contains_null"),
            F.count("*").alias("added_files"),
            F.sum("_file_size").alias("added_bytes"),
        )
    )


def schemas(table: Table) -> DataFrame:
    """Return the columns of every schema version, each with its non-null count over the current rows."""
    ledger = table.head
    definition = ledger.definition
    merged_df = table.reader(ledger).merged_rows(ledger.loads_of(ledger.current))
    counts_df = merged_df.agg(
        *(F.count(column(name)).alias(name) for name in definition.original_fields)
    )
    columns_df = create_local_df(
        table.spark,
        (
            (field.stored_name, schema_no, field.name, column_no, field.type)
            for schema_no, schema in enumerate(definition.schemas, 1)
            for column_no, field in enumerate(schema, 1)
        ),
        "stored_name string, schema_no int, column_name string, column_no int, column_type string",
    )
    return columns_df.join(
        counts_df.unpivot([], None, "stored_name", "filled_rows"), "stored_name"
    ).drop("stored_name")


REPORTS = {
    report.__name__: report
    for report in (versions, history, commits, files, partitions, buckets, schemas)
}


def read_raw_files(
    table: Table, partition_filters: Mapping[PartitionField, object] | None = None
) -> DataFrame:
    """Read data files by path glob, regardless of which version, if any, they belong to.

    ``partition_filters`` maps partition fields of the current layout to a value or bucket number; omitted
    fields are unfiltered. The schema comes from the files, so columns have their stored names.
    """
    definition = table.definition
    unknown_levels = set(partition_filters or {}) - set(definition.layout)
    if unknown_levels:
        raise DefinitionError(f"the layout has no {unknown_levels.pop()}")
    stored_levels = dict(zip(definition.layout, definition.layouts[-1]))
    encoded_filters = {
        folders.level_name(stored_levels[level]): (
            F.lit(value)
            if level.buckets
            else folders.encode_partition_value(level, F.lit(value))
        )
        for level, value in (partition_filters or {}).items()
    }
    all_loads_glob = f"{escape_glob(folders.data_folder(table.path))}/{folders.WRITE_ID}=*/{folders.LOAD_NO}=*"
    pattern = all_loads_glob + folders.partition_glob(
        table.spark, definition.layouts[-1], encoded_filters
    )
    if not matches_any(table.spark, pattern):
        schema_ddl = ", ".join(
            f"{identifier(field.stored_name)} {field.type}"
            for field in definition.fields
        )
        return table.spark.read.schema(schema_ddl).parquet()
    return read_parquet_glob(
        table.spark, pattern, merge_schemas=len(definition.schemas) > 1
    )
