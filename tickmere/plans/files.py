"""Jobs that read and write files directly, bypassing the catalog and table versioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmere.audit.definitions import summary_columns
from tickmere.plans.common import (
    MARCH_6,
    MARCH_7,
    filled,
    new_append_table,
    new_keyed_table,
    stage_batches,
    trade_loads,
)
from tickmere.plans.sql_parts import LOADS, TRADE_SELECT_LIST
from tickmere.sources import files
from tickmere.sources.datasets import read_dataset
from tickmere.storage import escape_glob, create_scratch_folder
from tickmere.tables.inspection import read_raw_files
from tickmere.tables.maintenance import compact
from tickmere.trades import SYMBOL_PARTITION, KEY_BUCKETS, TRADE_COLUMNS


def parquet_glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all Parquet files for the symbol OLMBRIX by glob. Rows rewritten by compaction appear twice."""
    table = new_append_table(spark)
    first_batch, second_batch = stage_batches(
        table, trade_loads(spark, data_dir), [MARCH_6]
    )
    table.commit(first_batch)
    compact(table, full=True)
    table.commit(second_batch)
    return read_raw_files(table, {SYMBOL_PARTITION: "OLMBRIX"}).select(*TRADE_COLUMNS)


PARQUET_GLOB_SCAN_SQL = f"""
    SELECT {TRADE_SELECT_LIST} FROM (FROM {LOADS} UNION ALL FROM {LOADS} WHERE batch_no = 1) WHERE symbol = 'OLMBRIX'
"""


def bucket_glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all Parquet files in bucket 0 of the keyed table by glob. IDs present in both upserts appear twice."""
    table = filled(new_keyed_table(spark), trade_loads(spark, data_dir), [MARCH_7])
    return read_raw_files(table, {KEY_BUCKETS: 0}).select(*TRADE_COLUMNS)


def json_glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each table definition to a JSON file, read the files back by glob and return a summary of each."""
    output_dir = f"{create_scratch_folder(spark, 'definitions')}/files"
    index_df = files.write_documents(
        read_dataset(spark, data_dir, "metadata_files"), "file_path", "body", output_dir
    )
    documents_df = files.read_json_documents(spark, f"{escape_glob(output_dir)}*")
    document_id = files.document_id(F.col("source_file")).alias("document_id")
    document = F.col("document")
    summary_df = documents_df.select(
        document_id, document.isNotNull().alias("readable"), *summary_columns(document)
    )
    return index_df.join(summary_df, "document_id").drop("document_id")


JSON_GLOB_SCAN_SQL = """
    WITH docs AS (
        SELECT file_path, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS doc FROM metadata_files
    )
    SELECT file_path, doc IS NOT NULL AS readable,
           CASE WHEN json_type(doc, '$.table_kind') = 'VARCHAR' THEN doc ->> 'table_kind' END AS table_kind,
           CASE WHEN json_type(doc, '$.updated_ms') LIKE '%BIGINT'
                THEN try_cast(doc ->> 'updated_ms' AS BIGINT) END AS updated_ms,
           CASE WHEN json_type(doc, '$.current_snapshot_id') LIKE '%BIGINT'
                THEN try_cast(doc ->> 'current_snapshot_id' AS BIGINT) END AS current_snapshot_id,
           CASE WHEN json_type(doc, '$.columns') = 'ARRAY'
                THEN [CASE WHEN json_type(item, '$.name') = 'VARCHAR' THEN item ->> 'name' END
                      FOR item IN json_extract(doc, '$.columns[*]')] END AS column_names,
           CASE WHEN json_type(doc, '$.properties.owner') = 'VARCHAR'
                THEN doc ->> '$.properties.owner' END AS owner
    FROM docs
"""


def avro_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manifest entries to Avro files and read them back using the embedded schema."""
    output_dir = f"{create_scratch_folder(spark, 'manifests')}/files"
    files.write_avro(read_dataset(spark, data_dir, "manifest_entries"), output_dir)
    return files.read_avro(spark, escape_glob(output_dir))


AVRO_SCAN_SQL = "SELECT * FROM manifest_entries"


def sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ID, ticker and price of all trades, newest first, and read them back with row numbers."""
    output_dir = f"{create_scratch_folder(spark, 'export')}/files"
    export_cols = [
        F.col("trade_id"),
        F.col("symbol").alias("ticker"),
        F.col("price").alias("trade_price"),
    ]
    files.write_sorted(
        trade_loads(spark, data_dir),
        [F.desc_nulls_last("trade_time"), "write_id"],
        export_cols,
        output_dir,
    )
    return files.read_in_name_order(spark, output_dir)


SORTED_EXPORT_SQL = """
    SELECT row_number() OVER (ORDER BY trade_time DESC NULLS LAST, write_id) AS row_no,
           trade_id, symbol AS ticker, price AS trade_price
    FROM trade_loads
"""
