"""The main API for reading, writing and altering a table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tickmere import storage
from tickmere.functions.clock import timestamp_ntz_literal, utc_now
from tickmere.functions.names import column, identifier
from tickmere.operators import keyed
from tickmere.session import apply_performance_defaults
from tickmere.tables import naming, writing
from tickmere.tables.definition import TableDefinition, Field, PartitionField, Retention
from tickmere.tables.errors import (
    ConflictError,
    DefinitionError,
    NoSuchTable,
    NoSuchVersion,
)
from tickmere.tables.ledger import Batch, Ledger, LedgerFolder, Load, Rewrite, Version
from tickmere.tables.reading import LoadReader

_MAX_SAVE_ATTEMPTS = 20

log = logging.getLogger(__name__)


def _alias_stored_columns(fields: Sequence[Field]) -> list[Column]:
    return [
        F.expr(f"{identifier(field.stored_name)} AS {identifier(field.name)}")
        for field in fields
    ]


def _typed_literal(value: object, type_ddl: str) -> Column:
    is_timestamp_ntz = isinstance(value, datetime) and type_ddl == "timestamp_ntz"
    return (
        timestamp_ntz_literal(value)
        if is_timestamp_ntz
        else F.lit(value).cast(type_ddl)
    )


class Table:
    """A versioned table of Parquet loads, with all data and metadata stored in one directory.

    A table without a key keeps every inserted row. In a keyed table, inserts are upserts across all
    partitions, so a row whose partition value changes moves to the new partition.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = apply_performance_defaults(spark)
        self.path = storage.qualify_path(spark, path)
        self._documents = LedgerFolder(spark, self.path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open the table at ``path``, or raise :class:`NoSuchTable` if it does not exist."""
        table = cls(spark, path)
        table._documents.latest()
        return table

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        layout: Sequence[PartitionField] = (),
        key: Sequence[str] = (),
        retention: Retention | None = None,
        exist_ok: bool = False,
    ) -> Table:
        """Create an empty table. With ``exist_ok``, an existing table at ``path`` is opened unchanged."""
        try:
            table = cls.open(spark, path)
        except NoSuchTable:
            table = cls(spark, path)
            parsed_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            if table._documents.save(
                0, Ledger(TableDefinition.new(parsed_schema, layout, key, retention))
            ):
                return table
        if not exist_ok:
            raise ConflictError(f"{table.path} already holds a table")
        if len(table.definition.key) != len(key):
            raise ConflictError(
                f"the table in {table.path} has the key {table.definition.key_names}, not {key}"
            )
        return table

    @property
    def head(self) -> Ledger:
        """The latest ledger committed by any writer, including only recent versions."""
        return self._documents.latest()[1]

    @property
    def ledger(self) -> Ledger:
        """The latest committed ledger, including all retained versions."""
        return self._documents.whole(self.head)

    def _ledger_with(self, *versions: int | None) -> Ledger:
        head = self.head
        return head if head.knows(*versions) else self._documents.whole(head)

    @property
    def definition(self) -> TableDefinition:
        return self.head.definition

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.definition.fields]

    @property
    def current_version(self) -> int | None:
        return self.head.current

    def reader(self, ledger: Ledger) -> LoadReader:
        """Create a reader for the stored loads, using the given ledger's table definition."""
        return LoadReader(self.spark, self.path, ledger.definition)

    def amend(
        self, update_fn: Callable[[Ledger], Ledger], every_version: bool = False
    ) -> tuple[Ledger, Ledger]:
        """Update the latest ledger, retrying on write conflicts. Return the ledger before and after the update."""
        for _ in range(_MAX_SAVE_ATTEMPTS):
            revision, head = self._documents.latest()
            before = self._documents.whole(head) if every_version else head
            after = update_fn(before)
            if after is before:
                return before, after
            if self._documents.save(revision + 1, after):
                for name in after.names:
                    naming.refresh(self.spark, name, self.path, lambda: self.head)
                return before, after
        raise ConflictError(f"other writers kept changing {self.path}")

    def read(
        self,
        version: int | None = None,
        where: Mapping[str, object] | None = None,
        schema_no: int | None = None,
        provenance: Sequence[str] = (),
    ) -> DataFrame:
        """Read a snapshot of a version, by default the current one. Later commits do not affect the result.

        ``where`` maps columns to values for equality filters, with partition and bucket pruning.
        ``schema_no`` selects an earlier schema. ``provenance`` adds any of the metadata columns
        ``version_no`` (the version that added the row), ``layout_no``, ``bucket_no`` and ``file_path``.
        """
        ledger = self._ledger_with(version)
        reader = self.reader(ledger)
        loads = ledger.loads_of(ledger.current if version is None else version)
        filters = {}
        for name, value in (where or {}).items():
            field = ledger.definition.field(name, schema_no)
            filters[field.stored_name] = _typed_literal(value, field.type)
        df = reader.merged_rows(loads, filters)
        if "version_no" in provenance:
            df = reader.with_origin(df, loads).withColumn(
                "_version_no", F.col(writing.ORIGIN)
            )
        provenance_cols = (F.col(f"_{name}").alias(name) for name in provenance)
        return df.select(
            *_alias_stored_columns(ledger.definition.schema(schema_no)),
            *provenance_cols,
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Look up the current rows for the keys in ``keys_df``. Small key sets avoid a full scan."""
        head = self.head
        definition = head.definition
        if not definition.key:
            raise DefinitionError("the table has no key")
        lookup_df = keys_df.select(*map(identifier, definition.key_names)).toDF(
            *definition.key
        )
        matching_df = self.reader(head).rows_with_keys(
            head.loads_of(head.current), lookup_df
        )
        return keyed.get_latest_per_key(
            matching_df, definition.key, writing.SEQUENCE_COLUMNS
        ).select(*_alias_stored_columns(definition.fields))

    def read_stored(self) -> DataFrame:
        """Read every row in the current version's files, including superseded rows, with its ``_file_path``,
        ``_file_size``, ``_bucket_no`` and ``_load``."""
        ledger = self.head
        stored_df = self.reader(ledger).stored_rows(ledger.loads_of(ledger.current))
        return stored_df.select(
            *_alias_stored_columns(ledger.definition.fields),
            "_file_path",
            "_file_size",
            "_bucket_no",
            "_load",
        )

    def read_versions(self, columns: Sequence[str]) -> DataFrame:
        """Read ``columns`` from all retained versions, tagging each row with ``version_no``. Each file is read once."""
        ledger = self.ledger
        row_struct = F.struct(
            *_alias_stored_columns([ledger.definition.field(name) for name in columns])
        )
        loads_by_version = {
            version.number: ledger.loads_of(version.number)
            for version in ledger.versions
        }
        return (
            self.reader(ledger)
            .rows_by_version(loads_by_version, row_struct)
            .select("version_no", "row.*")
        )

    def version_totals(
        self, count_alias: str, sums: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return ``version_no``, the row count and column sums for each non-empty retained version.

        ``sums`` maps output names to columns. Each stored row is read and aggregated once, even if versions share it.
        """
        ledger = self.ledger
        sum_cols = {
            name: column(ledger.definition.field(source).stored_name)
            for name, source in (sums or {}).items()
        }
        loads_by_version = {
            version.number: ledger.loads_of(version.number)
            for version in ledger.versions
        }
        return self.reader(ledger).sums_by_version(
            loads_by_version, {count_alias: F.lit(1), **sum_cols}
        )

    def changes(
        self, start: int | None, end: int | None, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the net changelog from version ``start`` to ``end``, in either direction, with ``row_kind``.

        ``None`` represents the empty table. A table without a key produces only inserts and deletes.
        With ``columns``, only those columns are read, and updates that leave them unchanged are omitted.
        """
        ledger = self._ledger_with(start, end)
        fields = (
            ledger.definition.fields
            if columns is None
            else [ledger.definition.field(name) for name in columns]
        )
        reader = self.reader(ledger)
        projection = _alias_stored_columns(fields)
        start_loads = ledger.loads_on_top_of(start, end)
        end_loads = ledger.loads_on_top_of(end, start)
        if ledger.definition.key and start_loads and end_loads:
            pairs_df = reader.rows_per_state(
                {"_old": start_loads, "_new": end_loads},
                F.struct(*projection),
                only_disputed=True,
            )
            return keyed.build_changelog(pairs_df, F.col("_old"), F.col("_new"))
        removed_loads = set(start_loads) - set(end_loads)
        added_loads = set(end_loads) - set(start_loads)
        removed_df, added_df = (
            reader.merged_rows(list(loads)).select(*projection)
            for loads in (removed_loads, added_loads)
        )
        if removed_loads and added_loads:
            removed_df, added_df = removed_df.exceptAll(added_df), added_df.exceptAll(
                removed_df
            )
        deletes_df = removed_df.select(F.lit(keyed.DELETE).alias("row_kind"), "*")
        return deletes_df.union(added_df.select(F.lit(keyed.INSERT), "*"))

    def stage(
        self,
        rows: DataFrame,
        order_by: Sequence[str] = (),
        load_no: Column | None = None,
        load_count: int = 1,
        log_writer: str | None = None,
        epochs: Sequence[int] | None = None,
    ) -> list[Load]:
        """Stage rows in the table directory. They are not visible to readers until :meth:`commit`.

        ``load_no`` splits the rows into ``load_count`` loads in a single pass; commit them in order.
        Each load is deduplicated by key, keeping the row with the greatest ``order_by``, or an arbitrary
        row without it. For a ``log_writer``, ``order_by`` is (offset, partition) and also orders rows across
        that writer's consecutive loads. Its first two integers likewise order rows across all loads that
        ``epochs`` assigns to one epoch. The order of concurrent writes by different writers is undefined.
        """
        head = self.head
        write_args = (
            self.path,
            head.definition,
            rows,
            F.lit(0) if load_no is None else load_no,
        )
        if not head.definition.key:
            return writing.write_appends(*write_args, load_count)
        first_epoch = head.next_epoch(log_writer)
        default_epochs = (
            [first_epoch] * load_count
            if log_writer
            else range(first_epoch, first_epoch + load_count)
        )
        loads = writing.write_upserts(
            *write_args,
            order_by,
            epochs or default_epochs,
            positioned=bool(log_writer or epochs),
        )
        return [replace(load, log_writer=log_writer) for load in loads]

    def commit(
        self,
        load: Load,
        at: datetime | None = None,
        batch: Batch | None = None,
        rewrite: Rewrite | None = None,
    ) -> Version | None:
        """Atomically commit a staged load as the next version. Return ``None`` for a duplicate batch or delivery."""
        before, after = self.amend(
            lambda ledger: ledger.with_commit(load, at or utc_now(), rewrite, batch)
        )
        if after is before:
            return None
        log.info(
            "%s: version %d has %d new rows; %d were skipped for lack of a key",
            self.path,
            after.current,
            load.rows,
            load.skipped_rows,
        )
        return after.versions[-1]

    def insert(
        self,
        rows: DataFrame,
        order_by: Sequence[str] = (),
        at: datetime | None = None,
        batch: Batch | None = None,
    ) -> Version | None:
        """Append or upsert rows as one version. The input must contain every table column, matched by name."""
        if self.head.has_batch(batch):
            return None
        return self.commit(self.stage(rows, order_by)[0], at, batch)

    def merge(self, rows: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
        """Upsert rows as one version and return the full table with each row's ``outcome``.

        Only the incoming rows are written. Existing rows are read only when the result is evaluated.
        """
        if not self.definition.key:
            raise DefinitionError("only a table with a key can merge")
        version = self.insert(rows, order_by)
        ledger = self._ledger_with(version.parent)
        added_loads = [ledger.added_by(version)]
        reader = self.reader(ledger)
        projection = _alias_stored_columns(ledger.definition.fields)
        existing_df = reader.merged_rows(ledger.loads_of(version.parent))
        incoming_df = reader.stored_rows(added_loads)
        return keyed.compute_upsert_outcomes(
            existing_df.select(*projection),
            incoming_df.select(*projection),
            ledger.definition.key_names,
        )

    def version_at(self, timestamp: datetime) -> int:
        """Return the latest version in the current lineage that was committed at or before ``timestamp``."""
        ledger = self.ledger
        candidates = [
            version
            for version in ledger.ancestors(ledger.current)
            if version.committed_at <= timestamp
        ]
        if not candidates:
            raise NoSuchVersion(f"no version is as old as {timestamp}")
        return max(
            candidates, key=lambda version: (version.committed_at, version.number)
        ).number

    def rollback(self, version: int, at: datetime | None = None) -> None:
        """Roll back to a retained version. This is metadata-only and keeps the current schema and layout."""
        self.amend(
            lambda ledger: ledger.with_current(version, at or utc_now()),
            not self.head.knows(version),
        )

    def _redefine(
        self, update_fn: Callable[[TableDefinition], TableDefinition]
    ) -> None:
        self.amend(
            lambda ledger: replace(ledger, definition=update_fn(ledger.definition))
        )

    def add_column(self, name: str, data_type: DataType | str) -> None:
        """Append a column to the schema. It is null for existing rows, even if a dropped column had the same name."""
        parsed_type = (
            DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type
        )
        self._redefine(lambda definition: definition.with_column(name, parsed_type))

    def rename_column(self, name: str, new_name: str) -> None:
        """Rename a column, preserving its values and its role in the key or partition layout."""
        self._redefine(
            lambda definition: definition.with_column_renamed(name, new_name)
        )

    def drop_column(self, name: str) -> None:
        """Drop a column from the schema. Its values stay in existing files and can be read with an earlier schema."""
        self._redefine(lambda definition: definition.without_column(name))

    def set_layout(self, layout: Sequence[PartitionField]) -> None:
        """Set the partition layout for future loads. Existing loads keep their layout and use it for pruning."""
        self._redefine(lambda definition: definition.with_layout(layout))

    def add_partition_field(self, partition_field: PartitionField) -> None:
        """Add an innermost partition field for future loads."""
        self._redefine(
            lambda definition: definition.with_layout(
                [*definition.layout, partition_field]
            )
        )

    def drop_partition_field(self, partition_field: PartitionField) -> None:
        """Remove a partition field from the layout for future loads."""
        layout = self.definition.layout
        if partition_field not in layout:
            raise DefinitionError(f"the layout has no {partition_field}")
        self.set_layout([field for field in layout if field != partition_field])

    def set_retention(self, retention: Retention | None) -> None:
        """Set the retention policy used by maintenance. With ``None``, versions are kept until expired by time."""
        self._redefine(lambda definition: replace(definition, retention=retention))
