"""Input datasets, each stored as a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmere.sources.logs import MESSAGE_SCHEMA, OFFSETS_SCHEMA
from tickmere.storage import escape_glob

_TRADE_DDL = (
    "trade_id string, symbol string, price double, volume int, trade_time timestamp_ntz"
)
SCHEMAS = {
    "trade_loads": f"write_id bigint, load_date date, {_TRADE_DDL}, exchange string",
    "trade_messages": MESSAGE_SCHEMA,
    "trade_corrections": f"correction_id bigint, {_TRADE_DDL}",
    "manual_entries": (
        "entry_id bigint, trade_id string, symbol string, price_text string, volume_text string, time_text string"
    ),
    "consumer_offsets": OFFSETS_SCHEMA,
    "lake_tables": "table_id bigint, table_name string, table_kind string, table_path string",
    "table_snapshots": (
        "snapshot_id bigint, table_id bigint, parent_id bigint, operation string, committed_at timestamp_ntz, "
        "manifest_list string"
    ),
    "table_history": "history_id bigint, table_id bigint, snapshot_id bigint, made_current_at timestamp_ntz",
    "manifest_entries": (
        "snapshot_id bigint, entry_status string, file_path string, symbol string, bucket_no int, "
        "record_count bigint, file_size_in_bytes bigint, lower_price double, upper_price double"
    ),
    "metadata_files": "file_path string, table_path string, version_no int, body string",
    "storage_objects": "object_path string, size_bytes bigint, modified_at timestamp_ntz",
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(dataset_path(data_dir, name))
    )
