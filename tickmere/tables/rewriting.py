"""Copy-on-write rewrites of whole loads or selected partitions. Earlier versions keep their files."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmere import storage
from tickmere.functions.names import column, identifier, string_literal
from tickmere.operators.keyed import build_key_probe, get_latest_per_key
from tickmere.session import create_isolated_session
from tickmere.tables.folders import LOAD_NO
from tickmere.tables.ledger import DELETE, REPLACE, Ledger, Load, Rewrite, Version
from tickmere.tables.reading import LoadReader
from tickmere.tables.table import Table
from tickmere.tables.writing import ORIGIN, SEQUENCE_COLUMNS, write_loads

TARGET_FILE_BYTES = 256 << 20
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


def _create_sized_reader(table: Table, ledger: Ledger, target_bytes: int) -> LoadReader:
    """Create a reader in an isolated session tuned to write files of about ``target_bytes``."""
    # For keyed tables each task sorts its input split, and Spark's default 128 MB can hold over four million rows.
    split_conf = {
        _MAX_PARTITION_BYTES_CONF: table.spark.conf.get(
            _MAX_PARTITION_BYTES_CONF, "64m"
        )
    }
    session = create_isolated_session(
        table.spark,
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
            **split_conf,
        },
    )
    return LoadReader(session, table.path, ledger.definition)


def _commit(
    table: Table,
    reader: LoadReader,
    df: DataFrame,
    rewrite_spec: Rewrite,
    at: datetime | None,
) -> Version:
    """Write and commit rows in the current layout, preserving their sequence columns, origin and deliveries."""
    definition = reader.definition
    column_names = [
        *(field.stored_name for field in definition.fields),
        *(SEQUENCE_COLUMNS if definition.key else ()),
        ORIGIN,
    ]
    stored_df = reader.with_origin(df, rewrite_spec.loads).select(
        *map(identifier, column_names), F.lit(0).alias(LOAD_NO)
    )
    (load,) = write_loads(table.path, definition, stored_df, load_count=1)
    epochs = [
        epoch for source_load in rewrite_spec.loads for epoch in source_load.epochs
    ] or [0]
    deliveries = tuple(
        delivery
        for source_load in rewrite_spec.loads
        for delivery in source_load.deliveries
    )
    return table.commit(
        replace(load, epochs=(min(epochs), max(epochs)), deliveries=deliveries),
        at,
        rewrite=rewrite_spec,
    )


def rewrite(
    table: Table,
    loads: Sequence[Load],
    target_bytes: int = TARGET_FILE_BYTES,
    at: datetime | None = None,
    tidying: bool = False,
) -> Version:
    """Compact the given current loads into one and commit it as a ``replace`` version."""
    reader = _create_sized_reader(table, table.head, target_bytes)
    return _commit(
        table, reader, reader.merged_rows(loads), Rewrite(loads, tidying=tidying), at
    )


def _count_remaining_rows(
    stored_df: DataFrame, loads: Sequence[Load], is_selected: Column
) -> dict[str, int]:
    """Count the rows outside the selected partitions, by load name. Loads with no such rows may be omitted.

    The ledger records each load's total, so counting either side is enough. Spark plans scan tasks from file
    sizes, so the task counts show whether the unselected side is clearly smaller without opening any files.
    """
    selected_df, unselected_df = (
        stored_df.filter(predicate).select("_load")
        for predicate in (is_selected, ~is_selected)
    )
    if 2 * unselected_df.rdd.getNumPartitions() <= selected_df.rdd.getNumPartitions():
        return dict(unselected_df.groupBy("_load").count().collect())
    selected_counts = dict(selected_df.groupBy("_load").count().collect())
    return {load.name: load.rows - selected_counts.get(load.name, 0) for load in loads}


def rewrite_partitions(
    table: Table,
    ledger: Ledger,
    load_partitions: Iterable[tuple[str, str]],
    target_bytes: int = TARGET_FILE_BYTES,
    at: datetime | None = None,
    survivors: Callable[[DataFrame], DataFrame] | None = None,
) -> Version:
    """Compact partitions of current loads, given as (load name, partition). The loads' other files stay in use.

    If a ``survivors`` filter is given, only the rows it returns are written, and the version is a ``delete``.
    """
    partitions_by_load = defaultdict(list)
    for name, partition in load_partitions:
        partitions_by_load[name].append(partition)
    loads = [
        load
        for load in ledger.loads_of(ledger.current)
        if load.name in partitions_by_load or not load.rows
    ]
    reader = _create_sized_reader(table, ledger, target_bytes)
    paths_sql = ", ".join(
        string_literal(name + partition)
        for name in partitions_by_load
        for partition in partitions_by_load[name]
    )
    stored_df = reader.stored_rows(loads)
    is_selected = F.expr(f"_load || _partition IN ({paths_sql or 'NULL'})")
    selected_df = stored_df.filter(is_selected)

    remaining_counts = _count_remaining_rows(stored_df, loads, is_selected)
    remaining_loads = [
        replace(
            load,
            rows=row_count,
            without=tuple(sorted([*load.without, *partitions_by_load[load.name]])),
            deliveries=(),
        )
        for load in loads
        if (row_count := remaining_counts.get(load.name))
    ]
    if ledger.definition.key and len(partitions_by_load) > 1:
        selected_df = get_latest_per_key(
            selected_df, ledger.definition.key, SEQUENCE_COLUMNS
        )
    rewrite_spec = Rewrite(loads, remaining_loads, DELETE if survivors else REPLACE)
    return _commit(
        table,
        reader,
        survivors(selected_df) if survivors else selected_df,
        rewrite_spec,
        at,
    )


def delete(
    table: Table, condition: Column | str, at: datetime | None = None
) -> Version:
    """Delete the current rows that match a condition on the table's columns, as one ``delete`` version.

    Only the affected partitions are rewritten. In a keyed table the condition is evaluated on each key's current
    row only, and that key's superseded rows are deleted too so they cannot reappear. A later write can reinsert the key.
    """
    head = table.head
    definition = head.definition
    reader = table.reader(head)
    loads = head.loads_of(head.current)
    columns_by_name = {
        field.name: column(field.stored_name) for field in definition.fields
    }
    should_delete = (
        F.expr(condition) if isinstance(condition, str) else condition
    ).eqNullSafe(True)

    def filter_stored_rows(df: DataFrame, predicate: Column) -> DataFrame:
        aliased_df = df.select(
            F.struct("*").alias("_stored"),
            *(col.alias(name) for name, col in columns_by_name.items()),
        )
        return aliased_df.filter(predicate).select("_stored.*")

    def collect_partitions(df: DataFrame) -> list[tuple[str, str]]:
        return df.select("_load", "_partition").distinct().collect()

    matching_df = filter_stored_rows(reader.merged_rows(loads), should_delete)
    if not definition.key:
        return rewrite_partitions(
            table,
            head,
            collect_partitions(matching_df),
            at=at,
            survivors=lambda df: filter_stored_rows(df, ~should_delete),
        )
    with storage.materialized(
        matching_df.select(*map(identifier, definition.key))
    ) as keys_df:
        load_partitions = collect_partitions(reader.rows_with_keys(loads, keys_df))
        probe = build_key_probe(keys_df, definition.key)
        return rewrite_partitions(
            table,
            head,
            load_partitions,
            at=at,
            survivors=lambda df: df.join(*probe, "left_anti"),
        )
