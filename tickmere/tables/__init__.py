"""Versioned tables on plain Parquet, using the load-id pattern.

Spark writes each load to its own directory, and a small transaction log (the ledger) records which loads
make up each version. Writing, merging, pruning and file listing are all delegated to Spark.
"""

from tickmere.tables.catalog import Catalog
from tickmere.tables.definition import PartitionField, Retention
from tickmere.tables.errors import (
    ConflictError,
    DefinitionError,
    NoSuchTable,
    NoSuchVersion,
    TableError,
)
from tickmere.tables.table import Table

__all__ = [
    "Catalog",
    "ConflictError",
    "DefinitionError",
    "NoSuchTable",
    "NoSuchVersion",
    "PartitionField",
    "Retention",
    "Table",
    "TableError",
]
