"""Plain SQL views that expose tables by name.

Any SQL client that shares Spark's catalog can query ``database.table`` without this library. The view definition
also records the table path, so a single ``ALTER VIEW`` switches both readers and writers to another table.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from tickmere.functions.names import identifier, string_literal
from tickmere.operators.keyed import rank_sql
from tickmere.storage import escape_glob
from tickmere.tables import folders
from tickmere.tables.definition import TableDefinition
from tickmere.tables.ledger import Ledger, Load
from tickmere.tables.reading import group_loads_by_scan
from tickmere.tables.writing import SEQUENCE_COLUMNS


def _iter_scan_queries(
    table_path: str, definition: TableDefinition, loads: Sequence[Load]
) -> Iterator[str]:
    """Yield scan queries for loads written with the same schema and partition layout."""
    layout = definition.layouts[loads[0].layout_no - 1]
    stored_cols = {field.stored_name for field in definition.schema(loads[0].schema_no)}
    data_path = folders.data_folder(table_path)
    load_glob = (
        loads[0].folder
        if len(loads) == 1
        else "{" + ",".join(load.folder for load in loads) + "}"
    )
    source = f"parquet.{identifier(f'{escape_glob(data_path)}/{load_glob}')} WITH ('basePath' = {string_literal(data_path)})"
    # Always true, but enables bucket pruning: given "column = constant", Spark propagates it and reads one bucket.
    bucket_predicates = [
        f"{identifier(folders.level_name(level))} = pmod(xxhash64({identifier(level.column)}), {level.buckets})"
        for level in layout
        if level.buckets
    ]
    has_long_values = any(load.long_values for load in loads)
    for values_in_path, condition in folders.get_scan_conditions(
        layout, loads[0].without, has_long_values
    ):
        identity_partitions = {
            level.column: level
            for level in layout
            if values_in_path and not level.buckets
        }
        select_exprs = list(SEQUENCE_COLUMNS) if definition.key else []
        for field in definition.fields:
            if field.stored_name in identity_partitions:
                expr = folders.column_from_folder_sql(
                    identity_partitions[field.stored_name], field.type
                )
            else:
                expr = (
                    identifier(field.stored_name)
                    if field.stored_name in stored_cols
                    else f"CAST(NULL AS {field.type})"
                )
            select_exprs.append(f"{expr} AS {identifier(field.name)}")
        yield f"SELECT {', '.join(select_exprs)} FROM {source} WHERE {' AND '.join([condition, *bucket_predicates])}"


def _stored_sql(
    table_path: str, definition: TableDefinition, loads: Sequence[Load]
) -> str:
    scans = (
        scan
        for group in group_loads_by_scan(loads, by_schema=True)
        for scan in _iter_scan_queries(table_path, definition, group)
    )
    null_columns = ", ".join(
        f"CAST(NULL AS {field.type}) AS {identifier(field.name)}"
        for field in definition.fields
    )
    return " UNION ALL ".join(scans) or f"SELECT {null_columns} WHERE false"


def _merged_sql(
    table_path: str,
    definition: TableDefinition,
    base_load: Load,
    delta_loads: Sequence[Load],
) -> str:
    """Build SQL that selects the latest row per key using anti-joins. Filters are pushed down to the base
    (largest) load, which is not shuffled as long as the delta loads are small."""
    base_sql, delta_sql = (
        _stored_sql(table_path, definition, loads)
        for loads in ([base_load], delta_loads)
    )
    if len(delta_loads) > 1:
        rank = rank_sql(definition.key_names, SEQUENCE_COLUMNS)
        delta_sql = f"SELECT * EXCEPT (_rank) FROM (SELECT *, {rank} AS _rank FROM ({delta_sql})) WHERE _rank = 1"
    equality_op = "=" if len(definition.key) == 1 else "<=>"
    key_condition = " AND ".join(
        f"ours.{name} {equality_op} theirs.{name}"
        for name in map(identifier, definition.key_names)
    )
    left_seq, right_seq = (
        f"struct({', '.join(f'{side}.{name}' for name in SEQUENCE_COLUMNS)})"
        for side in ("ours", "theirs")
    )

    def build_join_sql(
        left_sql: str, how: str, right_sql: str, condition: str = "true"
    ) -> str:
        return f"SELECT * FROM ({left_sql}) ours LEFT {how} JOIN ({right_sql}) theirs ON {key_condition} AND {condition}"

    latest_base_sql = build_join_sql(
        base_sql, "ANTI", delta_sql, f"{right_seq} >= {left_seq}"
    )
    if any(load.epochs[0] <= base_load.epochs[1] for load in delta_loads):
        delta_sql = build_join_sql(
            delta_sql,
            "ANTI",
            build_join_sql(base_sql, "SEMI", delta_sql, f"{right_seq} < {left_seq}"),
        )
    return f"{latest_base_sql} UNION ALL {delta_sql}"


def view_sql(table_path: str, ledger: Ledger) -> str:
    """Build a plain Spark SQL query for the table's current rows."""
    definition = ledger.definition
    loads = sorted(
        (load for load in ledger.loads_of(ledger.current) if load.rows),
        key=lambda load: -load.rows,
    )
    if definition.key and len(loads) > 1:
        subquery = _merged_sql(table_path, definition, loads[0], loads[1:])
    else:
        subquery = _stored_sql(table_path, definition, loads)
    select_list = ", ".join(identifier(field.name) for field in definition.fields)
    return f"SELECT /* folder {quote(table_path, safe='/:')} */ {select_list} FROM ({subquery})"


def quote_table_name(name: str) -> str:
    """Quote ``database.table`` for use in SQL."""
    database, _, table = name.partition(".")
    if not database or not table:
        raise ValueError(f"expected database.table, not {name!r}")
    return f"{identifier(database)}.{identifier(table)}"


def view_text(spark: SparkSession, name: str) -> str | None:
    """Return the view's SQL, ``None`` if the name does not exist, or an empty string if it is not a view."""
    if not spark.catalog.tableExists(quote_table_name(name)):
        return None
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {quote_table_name(name)} AS JSON").first()[0]
    ).get("view_text", "")


def parse_table_path(sql: str | None) -> str | None:
    """Extract the table path recorded in a view's SQL, if any."""
    match = re.search(r"/\* folder (\S+) \*/", sql or "")
    return unquote(match[1]) if match else None


def define_view(
    spark: SparkSession, command: str, name: str, table_path: str, ledger: Ledger
) -> None:
    """``CREATE`` or ``ALTER`` the view."""
    spark.sql(
        f"{command} VIEW {quote_table_name(name)} AS {view_sql(table_path, ledger)}"
    )


def refresh(
    spark: SparkSession,
    name: str,
    table_path: str,
    get_latest_ledger: Callable[[], Ledger],
) -> None:
    """Update the view if it points to this table, repeating until it is current in case of concurrent commits."""
    while parse_table_path(current_sql := view_text(spark, name)) == table_path:
        ledger = get_latest_ledger()
        if current_sql != view_sql(table_path, ledger):
            define_view(spark, "ALTER", name, table_path, ledger)
        if get_latest_ledger() is ledger:
            break
