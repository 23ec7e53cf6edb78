"""Table registration, backed by views in the Spark catalog (see :mod:`tickmere.tables.naming`).

A table records its registered names, so every commit is immediately visible through them, even if the table
was opened by path.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from tickmere.functions.names import identifier, string_literal
from tickmere.tables import naming
from tickmere.tables.errors import ConflictError, NoSuchTable
from tickmere.tables.table import Table


class Catalog:
    """Registers and opens tables by ``database.table``. New databases are created under ``warehouse`` if given."""

    def __init__(self, spark: SparkSession, warehouse: str | None = None) -> None:
        self.spark, self.warehouse = spark, warehouse

    def databases(self) -> list[str]:
        return sorted(
            row.namespace for row in self.spark.sql("SHOW DATABASES").collect()
        )

    def tables(self, database: str) -> list[str]:
        rows = self.spark.sql(f"SHOW TABLES IN {identifier(database)}").collect()
        return sorted(row.tableName for row in rows if not row.isTemporary)

    def location(self, name: str) -> str | None:
        """Return the table path registered under ``name``, or None if the name is unused."""
        view_sql = naming.view_text(self.spark, name)
        if view_sql is not None and naming.parse_table_path(view_sql) is None:
            raise ConflictError(f"{name} is taken by another kind of table")
        return naming.parse_table_path(view_sql)

    def open(self, name: str) -> Table:
        """Open the table registered under ``name``."""
        path = self.location(name)
        if path is None:
            raise NoSuchTable(f"no table is registered as {name}")
        return Table.open(self.spark, path)

    def open_all(self, database: str) -> dict[str, Table]:
        """Open a database's versioned tables, keyed by unqualified name. Other tables and views are skipped."""
        views = {
            name: naming.view_text(self.spark, f"{database}.{name}")
            for name in self.tables(database)
        }
        return {
            name: Table.open(self.spark, path)
            for name, view_sql in views.items()
            if (path := naming.parse_table_path(view_sql))
        }

    def register(self, name: str, path: str) -> Table:
        """Register the table at ``path`` under ``name``, creating the database if needed. Idempotent."""
        table = Table.open(self.spark, path)
        registered_path = self.location(name)
        if registered_path is None:
            database = name.partition(".")[0]
            location = (
                f" LOCATION {string_literal(f'{self.warehouse}/{database}.db')}"
                if self.warehouse
                else ""
            )
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {identifier(database)}{location}"
            )
            naming.define_view(self.spark, "CREATE", name, table.path, table.head)
        elif registered_path != table.path:
            raise ConflictError(f"{name} already stands for {registered_path}")
        return self._remembering(name, table)

    def unregister(self, name: str) -> None:
        """Remove a name from the catalog without deleting the table's files."""
        if self.location(name) is not None:
            self.spark.sql(f"DROP VIEW {naming.quote_table_name(name)}")

    def refresh(self, name: str) -> None:
        """Refresh the view so SQL clients see commits from writers that do not share this catalog."""
        self._remembering(name, self.open(name))

    def repoint(self, name: str, path: str) -> Table:
        """Atomically point an existing name to the table at another path."""
        table = Table.open(self.spark, path)
        naming.define_view(self.spark, "ALTER", name, table.path, table.head)
        return self._remembering(name, table)

    def _remembering(self, name: str, table: Table) -> Table:
        if name in table.head.names:
            naming.refresh(self.spark, name, table.path, lambda: table.head)
        else:
            table.amend(
                lambda ledger: replace(
                    ledger, names=tuple(dict.fromkeys([*ledger.names, name]))
                )
            )
        return table
