"""Write DataFrames to load directories as appends or upserts."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F

from tickmere import storage
from tickmere.functions.names import column, identifier
from tickmere.operators.keyed import has_key
from tickmere.tables import folders
from tickmere.tables.definition import TableDefinition, PartitionField
from tickmere.tables.folders import LOAD_NO, WRITE_ID
from tickmere.tables.ledger import Load

# Stored with every row of a keyed table; for duplicate keys, the highest sequence takes precedence.
SEQUENCE_COLUMNS = ("_epoch", "_position", "_tiebreak")
# Stored with each rewritten row: the version that originally added it.
ORIGIN = "_origin"
_SKIPPED = "_skipped"
# Lookups read whole Parquet pages, which hold 20,000 rows by default.
_ROWS_PER_PAGE = 2_000


def _build_write_metrics(
    layout: Sequence[PartitionField], load_count: int, skipped_sql: str
) -> list[Column]:
    """Build the load metrics to observe during a write. ``skipped_sql`` gives the skipped count a row represents."""
    load_col = identifier(LOAD_NO)
    load_numbers = range(load_count)
    row_count_exprs = (
        f"count_if({load_col} = {load_no} AND {skipped_sql} = 0)"
        for load_no in load_numbers
    )
    return [
        F.expr(f"array({', '.join(row_count_exprs)}) AS rows"),
        F.expr(
            f"count_if(({load_col} >= 0 AND {load_col} < {load_count}) IS NOT TRUE) AS strays"
        ),
        # These two lists have at most one item per load.
        F.expr(
            f"collect_set(if({skipped_sql} > 0, array({load_col}, {skipped_sql}), NULL)) AS skipped"
        ),
        F.expr(
            f"collect_set(if({folders.has_digest_sql(layout)}, {load_col}, NULL)) AS long_values"
        ),
    ]


def _rebalance(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Cluster each output partition's rows into a few tasks, splitting skewed partitions across many.

    The shuffle starts with more partitions than final tasks, so two large output partitions rarely hash to the same one.
    """
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        4 * spark.sparkContext.defaultParallelism,
    )
    return df.hint("rebalance", num_partitions, *map(identifier, partition_cols))


def data_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Create a data file writer. Use Zstandard unless the session sets a codec, as Snappy compresses IDs poorly."""
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return storage.writer(df, path).option("compression", codec)


def write_loads(
    table_path: str, definition: TableDefinition, stored_df: DataFrame, load_count: int
) -> list[Load]:
    """Write each load to a new directory. The input must use stored column names and include a load number.

    A row with ``_skipped`` above zero only carries a count of skipped rows and is not written. Metrics are
    observed after the shuffle, where Spark counts a retried task only once. Files are sorted by key and
    bucket columns, so that Parquet statistics narrow a lookup to one page per file.
    """
    layout = definition.layouts[-1]
    partition_cols = {
        folders.level_name(field): folders.encode_partition_value(
            field, column(field.column)
        )
        for field in layout
    }
    skipped_sql = _SKIPPED if _SKIPPED in stored_df.columns else "0"
    lookup_cols = dict.fromkeys(
        [*definition.key, *(field.column for field in layout if field.buckets)]
    )
    observation = Observation()
    sorted_df = (
        _rebalance(stored_df.withColumns(partition_cols), [LOAD_NO, *partition_cols])
        .observe(observation, *_build_write_metrics(layout, load_count, skipped_sql))
        .filter(f"{skipped_sql} = 0")
        .drop(_SKIPPED)
        .sortWithinPartitions(
            *map(identifier, [LOAD_NO, *partition_cols, *lookup_cols])
        )
    )
    spark = stored_df.sparkSession
    data_path = folders.data_folder(table_path)
    output_path = storage.create_unique_folder(spark, data_path, f"{WRITE_ID}=")
    page_options = (
        {"parquet.page.row.count.limit": _ROWS_PER_PAGE} if lookup_cols else {}
    )
    data_writer(sorted_df, output_path).options(**page_options).partitionBy(
        LOAD_NO, *partition_cols
    ).save()
    metrics = observation.get
    if metrics["strays"]:
        raise ValueError(f"every row needs a load number from 0 to {load_count - 1}")

    loads = [
        Load(
            storage.track_subfolder(output_path, f"{LOAD_NO}={load_no}").removeprefix(
                f"{data_path}/"
            ),
            row_count,
            schema_no=len(definition.schemas),
            layout_no=len(definition.layouts),
            skipped_rows=dict(metrics["skipped"]).get(load_no, 0),
            long_values=load_no in metrics["long_values"],
        )
        for load_no, row_count in enumerate(metrics["rows"])
    ]
    if not any(metrics["rows"]):
        storage.remove_tracked_path(spark, output_path)
    return loads


def _to_stored_schema(
    definition: TableDefinition, df: DataFrame, load_no: Column, *extra_sql: str
) -> DataFrame:
    cast_exprs = (
        f"CAST({identifier(f.name)} AS {f.type}) AS {identifier(f.stored_name)}"
        for f in definition.fields
    )
    return df.withColumn(LOAD_NO, load_no).selectExpr(
        *cast_exprs, f"int(`{LOAD_NO}`) AS `{LOAD_NO}`", *extra_sql
    )


def write_appends(
    table_path: str,
    definition: TableDefinition,
    df: DataFrame,
    load_no: Column,
    load_count: int,
) -> list[Load]:
    """Write all rows without deduplication."""
    return write_loads(
        table_path, definition, _to_stored_schema(definition, df, load_no), load_count
    )


def write_upserts(
    table_path: str,
    definition: TableDefinition,
    df: DataFrame,
    load_no: Column,
    order_by: Sequence[str],
    epochs: Sequence[int],
    positioned: bool,
) -> list[Load]:
    """Write the latest row per key in each load, skipping and counting rows with a missing key.

    ``epochs`` has one item per load. If ``positioned`` is true, ``order_by`` begins with two integer columns,
    which are stored with the rows and also order them across loads in the same epoch.
    """
    key_cols = [identifier(name) for name in definition.key]
    value_cols = [
        identifier(field.stored_name)
        for field in definition.fields
        if field.stored_name not in definition.key
    ]
    order_exprs = {
        f"_order{index}": identifier(name) for index, name in enumerate(order_by)
    } or {"_order0": "0"}
    stored_order_cols = list(order_exprs)[:2] if positioned else []
    # The timestamp is only a tiebreaker for concurrent writers that started from the same version.
    position_exprs = [f"_last.{name}" for name in stored_order_cols] or [
        time.time_ns(),
        0,
    ]
    sequence_exprs = zip(
        SEQUENCE_COLUMNS,
        [f"get(array({', '.join(map(str, epochs))}), `{LOAD_NO}`)", *position_exprs],
        strict=True,
    )

    # One aggregation deduplicates and counts, map-side too, so a hot or missing key shuffles one row per task.
    # Break ties on the partition columns so that a retried task writes each key to the same partition.
    partition_source_cols = {
        identifier(field.column) for field in definition.layouts[-1]
    }
    rank_cols = [
        *order_exprs,
        *(col for col in value_cols if col in partition_source_cols),
    ]
    latest_sql = f"max_by(struct({', '.join([*value_cols, *stored_order_cols])}), struct({', '.join(rank_cols)})) AS _last"
    latest_df = (
        _to_stored_schema(
            definition,
            df,
            load_no,
            *(f"{expr} AS {name}" for name, expr in order_exprs.items()),
        )
        .groupBy(*key_cols, identifier(LOAD_NO))
        .agg(
            F.expr(latest_sql),
            F.expr(f"count_if(NOT {has_key(definition.key)}) AS {_SKIPPED}"),
        )
        .selectExpr(
            *key_cols,
            *(f"_last.{col}" for col in value_cols),
            *(f"bigint({expr}) AS {name}" for name, expr in sequence_exprs),
            identifier(LOAD_NO),
            _SKIPPED,
        )
    )
    loads = write_loads(table_path, definition, latest_df, len(epochs))
    return [replace(load, epochs=(epoch, epoch)) for epoch, load in zip(epochs, loads)]
