"""Read a table's loads as DataFrames."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmere.functions.names import column, identifier, string_literal
from tickmere.operators.keyed import build_key_probe, get_latest_per_key
from tickmere.session import can_broadcast, create_local_df
from tickmere.storage import matches_any
from tickmere.tables import folders
from tickmere.tables.definition import TableDefinition, PartitionField
from tickmere.tables.folders import LOAD_NO, WRITE_ID
from tickmere.tables.ledger import Load
from tickmere.tables.writing import ORIGIN, SEQUENCE_COLUMNS

# At or above this row count ratio, joining against the smaller side's keys is cheaper than shuffling the larger side.
_SIZE_RATIO_THRESHOLD = 4
# Up to this many key values are inlined as literals in a scan filter, if their type round-trips through a string.
_SMALL_KEY_SET_LIMIT = 256
_SQL_LITERAL_TYPES = (
    "string",
    "date",
    "timestamp_ntz",
    "tinyint",
    "smallint",
    "int",
    "bigint",
)


def _row_count(loads: Sequence[Load]) -> int:
    return sum(load.rows for load in loads)


def _distinct_loads(load_sets: Iterable[Sequence[Load]]) -> list[Load]:
    return list(dict.fromkeys(load for loads in load_sets for load in loads))


def group_loads_by_scan(
    loads: Sequence[Load], by_schema: bool = False
) -> list[list[Load]]:
    """Group the non-empty loads so that each group can be read in a single scan."""
    groups = defaultdict(list)
    for load in loads:
        if load.rows:
            groups[
                load.layout_no, by_schema and load.schema_no, load.without and load.name
            ].append(load)
    return list(groups.values())


@dataclass(frozen=True)
class LoadReader:
    """Reads loads using their stored column names.

    Filters are equality predicates, given as a mapping of stored column name to literal. They enable bucket
    pruning, which Spark could not derive from a filter on the resulting DataFrame.
    """

    spark: SparkSession
    table_path: str
    definition: TableDefinition

    @property
    def _stored_types(self) -> dict[str, str]:
        types = {
            name: field.type for name, field in self.definition.original_fields.items()
        }
        return (
            types
            | dict.fromkeys(SEQUENCE_COLUMNS if self.definition.key else (), "bigint")
            | {ORIGIN: "int"}
        )

    def stored_rows(
        self, loads: Sequence[Load], filters: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Return the stored rows without deduplication, with metadata columns describing their location.

        These are ``_load``, ``_layout_no``, ``_partition``, ``_bucket_no``, ``_file_path`` and ``_file_size``.
        """
        return reduce(
            DataFrame.union,
            (
                self._scan(group, filters or {})
                for group in group_loads_by_scan(loads) or [[]]
            ),
        )

    def _files(
        self,
        loads: Sequence[Load],
        layout: Sequence[PartitionField],
        filters: Mapping[str, Column],
    ) -> DataFrame:
        """Read the loads' Parquet files. Partitions excluded by the filters are pruned before file listing."""
        partition_filters = {
            folders.level_name(level): folders.encode_partition_value(
                level, filters[level.column]
            )
            for level in layout
            if level.column in filters
        }
        if partition_filters:
            partition_pattern = folders.partition_glob(
                self.spark, layout, partition_filters
            )
            patterns = (
                folders.load_glob(self.table_path, load.folder) + partition_pattern
                for load in loads
            )
            paths = [
                pattern for pattern in patterns if matches_any(self.spark, pattern)
            ]
        else:
            paths = folders.load_globs(
                self.table_path,
                [load.folder for load in loads],
                partitioned=bool(layout),
            )

        types = self._stored_types | {WRITE_ID: "string", LOAD_NO: "int"}
        types |= {
            folders.level_name(level): "int" if level.buckets else "string"
            for level in layout
        }
        reader = self.spark.read.schema(
            ", ".join(f"{identifier(name)} {dtype}" for name, dtype in types.items())
        )
        if paths:
            reader = reader.option("basePath", folders.data_folder(self.table_path))
        return _apply_filters(reader.parquet(*paths), partition_filters)

    def _scan(self, loads: Sequence[Load], filters: Mapping[str, Column]) -> DataFrame:
        layout_no, excluded_partitions = (
            (loads[0].layout_no, loads[0].without)
            if loads
            else (len(self.definition.layouts), ())
        )
        layout = self.definition.layouts[layout_no - 1]
        types = self._stored_types
        folder_sql = f"concat('{WRITE_ID}=', `{WRITE_ID}`, '/{LOAD_NO}=', `{LOAD_NO}`)"
        metadata_exprs = {
            "_load": (
                string_literal(loads[0].name) if excluded_partitions else folder_sql
            ),
            "_layout_no": str(layout_no),
            "_partition": folders.partition_sql(layout),
            "_bucket_no": (
                identifier(folders.level_name(level))
                if (level := _first_bucket_field(layout))
                else "int(NULL)"
            ),
            "_file_path": "_metadata.file_path",
            "_file_size": "_metadata.file_size",
        }
        raw_df = self._files(loads, layout, filters)
        scans = []
        for values_in_path, condition in folders.get_scan_conditions(
            layout, excluded_partitions, any(load.long_values for load in loads)
        ):
            column_exprs = {name: identifier(name) for name in types} | metadata_exprs
            for level in layout:
                if values_in_path and not level.buckets:
                    column_exprs[level.column] = folders.column_from_folder_sql(
                        level, types[level.column]
                    )
            select_exprs = (
                f"{sql} AS {identifier(name)}" for name, sql in column_exprs.items()
            )
            scans.append(raw_df.filter(condition).selectExpr(*select_exprs))
        return _apply_filters(reduce(DataFrame.union, scans), filters)

    def rows_with_keys(
        self, loads: Sequence[Load], keys_df: DataFrame, may_be_few: bool = True
    ) -> DataFrame:
        """Return the stored rows matching ``keys_df``. The loads are not shuffled if Spark can broadcast the keys."""
        df = self.stored_rows(loads)
        return self._against(
            self._narrowed(df, loads, keys_df) if may_be_few and loads else df,
            keys_df,
            "left_semi",
        )

    def _narrowed(
        self, df: DataFrame, loads: Sequence[Load], keys_df: DataFrame
    ) -> DataFrame:
        """Prune partitions, buckets and Parquet pages when the first key column has few distinct values."""
        key_col = self.definition.key[0]
        key_type = self._stored_types[key_col]
        if key_type not in _SQL_LITERAL_TYPES:
            return df
        bucket_field, *other_bucket_fields = {
            _first_bucket_field(self.definition.layouts[load.layout_no - 1])
            for load in loads
        }
        is_bucketed = (
            bucket_field is not None
            and bucket_field.column == key_col
            and not other_bucket_fields
        )
        bucket = (
            folders.encode_partition_value(bucket_field, column(key_col))
            if is_bucketed
            else F.lit(None)
        )
        distinct_keys = (
            keys_df.select(bucket, F.hex(column(key_col).cast("string")))
            .distinct()
            .take(_SMALL_KEY_SET_LIMIT + 1)
        )
        if len(distinct_keys) > _SMALL_KEY_SET_LIMIT:
            return df
        filters_by_bucket = defaultdict(list)
        for bucket_no, hex_value in distinct_keys:
            literal = (
                "NULL"
                if hex_value is None
                else f"CAST(string(X'{hex_value}') AS {key_type})"
            )
            filters_by_bucket[
                f"_bucket_no = {bucket_no}" if is_bucketed else "true"
            ].append(f"{identifier(key_col)} <=> {literal}")
        scans = (
            df.filter(bucket_filter).filter(" OR ".join(key_filters))
            for bucket_filter, key_filters in filters_by_bucket.items()
        )
        return reduce(DataFrame.union, scans, df.limit(0))

    def merged_rows(
        self, loads: Sequence[Load], filters: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Merge the loads on read, returning the latest row per key for a keyed table and all rows otherwise.

        Only filters on key columns can be applied before deduplication. Any other filter could drop the
        latest row for a key and expose a superseded one.
        """
        filters = filters or {}
        loads = sorted(
            (load for load in loads if load.rows), key=lambda load: -load.rows
        )
        if not self.definition.key or len(loads) < 2:
            return self.stored_rows(loads, filters)

        key_filters = {
            name: value
            for name, value in filters.items()
            if name in self.definition.key
        }
        base_load, delta_loads = loads[0], loads[1:]
        if not key_filters and (
            filters or base_load.rows >= _SIZE_RATIO_THRESHOLD * _row_count(delta_loads)
        ):
            return self._merge_into(base_load, delta_loads, filters)
        return _apply_filters(
            get_latest_per_key(
                self.stored_rows(loads, key_filters),
                self.definition.key,
                SEQUENCE_COLUMNS,
            ),
            filters,
        )

    def _merge_into(
        self,
        base_load: Load,
        delta_loads: Sequence[Load],
        filters: Mapping[str, Column],
    ) -> DataFrame:
        """Merge by anti-join. Filters are pushed down to the base, which is not shuffled if the deltas are small."""
        delta_df = self.stored_rows(delta_loads)
        if len(delta_loads) > 1:
            delta_df = get_latest_per_key(
                delta_df, self.definition.key, SEQUENCE_COLUMNS
            )
        base_seq = F.struct(*SEQUENCE_COLUMNS)
        delta_seq = F.col("_rival_sequence")

        base_df = self.stored_rows([base_load], filters)
        if any(load.epochs[1] >= base_load.epochs[0] for load in delta_loads):
            base_df = self._against(
                base_df, delta_df, "left_anti", delta_seq >= base_seq
            )
        if any(load.epochs[0] <= base_load.epochs[1] for load in delta_loads):
            newer_base_df = self._against(
                self.stored_rows([base_load]),
                delta_df,
                "left_semi",
                delta_seq < base_seq,
            )
            delta_df = self._against(delta_df, newer_base_df, "left_anti")
        return base_df.union(_apply_filters(delta_df, filters))

    def _against(
        self, left_df: DataFrame, right_df: DataFrame, how: str, *conditions: Column
    ) -> DataFrame:
        sequence_cols = (
            [F.struct(*SEQUENCE_COLUMNS).alias("_rival_sequence")] if conditions else []
        )
        right_df, key_condition = build_key_probe(
            right_df, self.definition.key, *sequence_cols
        )
        return left_df.join(right_df, [key_condition, *conditions], how)

    def rows_per_state(
        self,
        snapshots: Mapping[str, Sequence[Load]],
        row: Column,
        only_disputed: bool = False,
    ) -> DataFrame:
        """Return the latest ``row`` per key in each snapshot (a named set of loads), using one scan and one shuffle.

        With ``only_disputed``, keys that appear only in loads shared by all snapshots may be omitted.
        """
        all_loads = _distinct_loads(snapshots.values())
        common_loads = set(all_loads).intersection(*snapshots.values())
        changed_loads = [load for load in all_loads if load not in common_loads]
        unchanged_loads = (
            [load for load in all_loads if load in common_loads]
            if only_disputed
            else []
        )
        key_cols = [identifier(name) for name in self.definition.key]
        # Identify loads by number rather than by their much longer names to reduce sort and shuffle size.
        load_numbers = {
            load.name: str(number) for number, load in enumerate(all_loads, 1)
        }
        load_number = F.expr(
            f"array_position(array({', '.join(map(string_literal, load_numbers))}), _load)"
        )

        def is_in_loads(loads: Sequence[Load]) -> Column:
            return F.expr(
                f"_load_number IN ({', '.join(load_numbers[load.name] for load in loads) or 'NULL'})"
            )

        def get_latest_row(loads: Sequence[Load]) -> Column:
            return F.max_by(
                row, F.when(is_in_loads(loads), F.struct(*SEQUENCE_COLUMNS))
            )

        lookup_df = self._looked_up(changed_loads, unchanged_loads)
        df = (
            self.stored_rows(all_loads) if lookup_df is None else lookup_df
        ).withColumn("_load_number", load_number)
        if unchanged_loads and lookup_df is None:
            # A key has at most one row per load, so windows stay small. The aggregation reuses their shuffle and sort.
            key_in_changed_load = F.bool_or(is_in_loads(changed_loads)).over(
                Window.partitionBy(*key_cols)
            )
            df = df.withColumn("_disputed", key_in_changed_load).filter("_disputed")
        latest_exprs = (
            get_latest_row(loads).alias(name) for name, loads in snapshots.items()
        )
        return df.groupBy(*key_cols).agg(*latest_exprs).select(*snapshots)

    def _looked_up(
        self, changed_loads: Sequence[Load], unchanged_loads: Sequence[Load]
    ) -> DataFrame | None:
        """Return the rows of the changed loads, plus the rows of the unchanged loads with matching keys.

        Returns ``None`` unless the lookup avoids a large shuffle: it reads the changed loads twice, and still
        shuffles the unchanged loads if there are too many keys to broadcast.
        """
        if _row_count(
            [*changed_loads, *unchanged_loads]
        ) <= _SIZE_RATIO_THRESHOLD * _row_count(changed_loads):
            return None
        changed_df = self.stored_rows(changed_loads)
        has_few_keys = _row_count(changed_loads) <= _SMALL_KEY_SET_LIMIT
        if not has_few_keys and not can_broadcast(
            changed_df.select(*map(identifier, self.definition.key))
        ):
            return None
        return changed_df.union(
            self.rows_with_keys(unchanged_loads, changed_df, may_be_few=has_few_keys)
        )

    def rows_by_version(
        self, versions: Mapping[int, Sequence[Load]], row: Column
    ) -> DataFrame:
        """Return ``version_no`` and ``row`` for every row of every version, using a single scan."""
        if self.definition.key and versions:
            wide_df = self.rows_per_state(
                {str(version_no): loads for version_no, loads in versions.items()}, row
            )
            long_df = wide_df.unpivot([], None, "version_no", "row").filter(
                F.col("row").isNotNull()
            )
            return long_df.withColumn("version_no", F.col("version_no").cast("int"))
        load_versions = (
            (load.name, version_no)
            for version_no, loads in versions.items()
            for load in loads
        )
        load_versions_df = create_local_df(
            self.spark, load_versions, "_load string, _version_no int"
        )
        df = self.stored_rows(_distinct_loads(versions.values())).join(
            load_versions_df, "_load"
        )
        return df.select(F.col("_version_no").alias("version_no"), row.alias("row"))

    def sums_by_version(
        self, versions: Mapping[int, Sequence[Load]], measures: Mapping[str, Column]
    ) -> DataFrame:
        """Return ``version_no`` and the sum of each measure per version, without replicating rows for each version.

        Rows are pre-aggregated by their load and by the loads that contain a newer row for their key (each load has
        at most one). A version adds up the partial sums of its loads, except those superseded by another of its loads.
        """
        superseding_loads = F.array().cast("array<string>")
        if self.definition.key:
            key_window = Window.partitionBy(*map(identifier, self.definition.key))
            newest_first = key_window.orderBy(*map(F.desc, SEQUENCE_COLUMNS), "_load")
            superseding_loads = F.collect_list("_load").over(
                newest_first.rowsBetween(Window.unboundedPreceding, -1)
            )
        measure_cols = (expr.alias(name) for name, expr in measures.items())
        df = self.stored_rows(_distinct_loads(versions.values())).select(
            "_load", F.sort_array(superseding_loads).alias("_later"), *measure_cols
        )
        sum_exprs = [F.sum(column(name)).alias(name) for name in measures]

        version_loads = (
            (version_no, [load.name for load in loads])
            for version_no, loads in versions.items()
        )
        version_loads_df = create_local_df(
            self.spark, version_loads, "version_no int, _loads array<string>"
        )
        return (
            df.groupBy("_load", "_later")
            .agg(*sum_exprs)
            .join(version_loads_df.withColumn("_load", F.explode("_loads")), "_load")
            .filter(~F.arrays_overlap("_later", "_loads"))
            .groupBy("version_no")
            .agg(*sum_exprs)
        )

    def with_version_no(self, df: DataFrame, loads: Sequence[Load]) -> DataFrame:
        """Add ``_version_no``, the version that wrote each row's load."""
        load_versions = ((load.name, load.version_no) for load in loads)
        return df.join(
            create_local_df(self.spark, load_versions, "_load string, _version_no int"),
            "_load",
        )

    def with_origin(self, df: DataFrame, loads: Sequence[Load]) -> DataFrame:
        """Populate ``_origin``, the version that originally inserted each row, regardless of later rewrites."""
        return self.with_version_no(df, loads).withColumn(
            ORIGIN, F.coalesce(ORIGIN, "_version_no")
        )


def _first_bucket_field(layout: Sequence[PartitionField]) -> PartitionField | None:
    return next((level for level in layout if level.buckets), None)


def _apply_filters(df: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
    for name, value in filters.items():
        df = df.filter(column(name).eqNullSafe(value))
    return df
