"""The trade schema and the two standard tables. The rest of the library is schema-agnostic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from tickmere.tables import PartitionField, Retention, Table

TRADE_TYPES = {
    "trade_id": "string",
    "symbol": "string",
    "price": "double",
    "volume": "int",
    "trade_time": "timestamp_ntz",
}
TRADE_COLUMNS = tuple(TRADE_TYPES)
TRADE_KEY = ("trade_id",)
# Columns that define the write order of rows in a daily load.
ARRIVAL_ORDER = ("load_date", "write_id")
TOPIC = "trades"
DATABASE = "market"

SYMBOL_PARTITION = PartitionField("symbol")
KEY_BUCKETS = PartitionField("trade_id", buckets=8)
LOOKUP_BUCKETS = PartitionField("trade_id", buckets=16)
APPEND_LAYOUT = (SYMBOL_PARTITION,)
KEYED_LAYOUT = (SYMBOL_PARTITION, KEY_BUCKETS)


def _schema(extra_columns: Mapping[str, str] | None) -> str:
    return ", ".join(
        f"`{name}` {type_ddl}"
        for name, type_ddl in {**TRADE_TYPES, **(extra_columns or {})}.items()
    )


def append_table(
    spark: SparkSession,
    path: str,
    layout: Sequence[PartitionField] = APPEND_LAYOUT,
    extra_columns: Mapping[str, str] | None = None,
) -> Table:
    """Create or open the table that appends trades without deduplication."""
    return Table.create(spark, path, _schema(extra_columns), layout, exist_ok=True)


def keyed_table(
    spark: SparkSession,
    path: str,
    layout: Sequence[PartitionField] = KEYED_LAYOUT,
    extra_columns: Mapping[str, str] | None = None,
) -> Table:
    """Create or open the table that upserts trades by ``trade_id``, with the default retention policy."""
    return Table.create(
        spark,
        path,
        _schema(extra_columns),
        layout,
        TRADE_KEY,
        Retention(),
        exist_ok=True,
    )
