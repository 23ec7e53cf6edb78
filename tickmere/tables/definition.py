"""Table schema, key, partition layout and retention policy, with the rules for schema and partition evolution."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql.types import DataType, StructType

from tickmere.tables.errors import DefinitionError

_PARTITION_VALUE_TYPES = (
    "string",
    "boolean",
    "date",
    "tinyint",
    "smallint",
    "int",
    "bigint",
)


@dataclass(frozen=True)
class Field:
    """A column. ``stored_name`` is its physical name in the data files: it survives renames and is never reused."""

    name: str
    stored_name: str
    type: str


@dataclass(frozen=True)
class PartitionField:
    """One partitioning level: by column value, or by hash bucket if ``buckets`` is given."""

    column: str
    buckets: int | None = None


@dataclass(frozen=True)
class Retention:
    """Age-based version retention policy, bounded by a minimum and a maximum version count."""

    max_age_seconds: int = 3600
    min_versions: int = 5
    max_versions: int = 20

    def __post_init__(self) -> None:
        if not 1 <= self.min_versions <= self.max_versions:
            raise DefinitionError("retention needs 1 <= min_versions <= max_versions")


def _type_to_ddl(data_type: DataType) -> str:
    """Return the type's simple string, or DDL with properly quoted field names if it contains a struct."""
    type_name = data_type.simpleString()
    return (
        StructType().add("c", data_type).toNullable().toDDL().removeprefix("c ")
        if "struct<" in type_name
        else type_name
    )


def _create_field(
    name: str, data_type: DataType, existing_fields: Iterable[Field]
) -> Field:
    used_names = {field.stored_name.lower() for field in existing_fields}
    base_name = re.sub(r"\W", "_", name, flags=re.ASCII)
    base_name = base_name if base_name[:1].isalpha() else f"c{base_name}"
    candidates = itertools.chain(
        [base_name], (f"{base_name}_{suffix}" for suffix in itertools.count(2))
    )
    stored_name = next(
        candidate for candidate in candidates if candidate.lower() not in used_names
    )
    return Field(name, stored_name, _type_to_ddl(data_type))


@dataclass(frozen=True)
class TableDefinition:
    """A table's full history of schemas and partition layouts, oldest first, each numbered from 1.

    ``key`` and the layouts refer to columns by stored name.
    """

    schemas: tuple[tuple[Field, ...], ...]
    layouts: tuple[tuple[PartitionField, ...], ...]
    key: tuple[str, ...] = ()
    retention: Retention | None = None

    @classmethod
    def new(
        cls,
        schema: StructType,
        layout: Sequence[PartitionField],
        key: Sequence[str],
        retention: Retention | None,
    ) -> TableDefinition:
        fields: list[Field] = []
        for struct_field in schema:
            fields.append(
                _create_field(struct_field.name, struct_field.dataType, fields)
            )
        definition = (
            cls((), (), retention=retention)._with_fields(fields).with_layout(layout)
        )
        return replace(
            definition, key=tuple(definition.field(name).stored_name for name in key)
        )

    @property
    def fields(self) -> tuple[Field, ...]:
        return self.schemas[-1]

    @property
    def original_fields(self) -> dict[str, Field]:
        """The original declaration of every column, including dropped ones, keyed by stored name."""
        originals: dict[str, Field] = {}
        for field in itertools.chain.from_iterable(self.schemas):
            originals.setdefault(field.stored_name, field)
        return originals

    @property
    def key_names(self) -> list[str]:
        return [self.name_of(stored_name) for stored_name in self.key]

    @property
    def layout(self) -> list[PartitionField]:
        """The current partition layout, using current column names."""
        return [
            replace(level, column=self.name_of(level.column))
            for level in self.layouts[-1]
        ]

    def schema(self, schema_no: int | None) -> tuple[Field, ...]:
        """Return the fields of a schema version, or of the current schema if ``schema_no`` is None."""
        if schema_no is None:
            return self.fields
        if not 1 <= schema_no <= len(self.schemas):
            raise DefinitionError(f"there is no schema {schema_no}")
        return self.schemas[schema_no - 1]

    def field(self, name: str, schema_no: int | None = None) -> Field:
        for field in self.schema(schema_no):
            if field.name == name:
                return field
        raise DefinitionError(f"there is no column {name!r}")

    def name_of(self, stored_name: str) -> str:
        """Return the current name of a column. The column must not have been dropped."""
        return next(
            field.name for field in self.fields if field.stored_name == stored_name
        )

    def with_column(self, name: str, data_type: DataType) -> TableDefinition:
        return self._with_fields(
            [
                *self.fields,
                _create_field(name, data_type, self.original_fields.values()),
            ]
        )

    def with_column_renamed(self, name: str, new_name: str) -> TableDefinition:
        field_to_rename = self.field(name)
        return self._with_fields(
            [
                replace(f, name=new_name) if f == field_to_rename else f
                for f in self.fields
            ]
        )

    def without_column(self, name: str) -> TableDefinition:
        field_to_drop = self.field(name)
        if field_to_drop.stored_name in self.key:
            raise DefinitionError(f"{name!r} is part of the key")
        if any(level.column == name for level in self.layout):
            raise DefinitionError(
                f"the table is partitioned by {name!r}; drop that partition field first"
            )
        return self._with_fields(
            [field for field in self.fields if field != field_to_drop]
        )

    def with_layout(self, layout: Sequence[PartitionField]) -> TableDefinition:
        if len({(level.column, level.buckets is None) for level in layout}) < len(
            layout
        ):
            raise DefinitionError("a layout cannot use a column twice in the same way")
        for level in layout:
            if (
                level.buckets is None
                and self.field(level.column).type not in _PARTITION_VALUE_TYPES
            ):
                raise DefinitionError(
                    f"{level.column!r} has too many values for one folder each; use buckets"
                )
            if level.buckets is not None and level.buckets < 1:
                raise DefinitionError("there must be at least one bucket")
        stored_layout = tuple(
            replace(level, column=self.field(level.column).stored_name)
            for level in layout
        )
        return replace(self, layouts=(*self.layouts, stored_layout))

    def _with_fields(self, fields: Sequence[Field]) -> TableDefinition:
        names = [field.name.lower() for field in fields]
        if not names or len(set(names)) < len(names):
            raise DefinitionError(
                "a table needs at least one column, and no name twice"
            )
        if any(not name or name.startswith("_") for name in names):
            raise DefinitionError(
                "column names cannot be empty or start with an underscore"
            )
        return replace(self, schemas=(*self.schemas, tuple(fields)))
