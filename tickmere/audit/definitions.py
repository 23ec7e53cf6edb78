"""Audits of JSON table definitions. Malformed documents never cause an audit to fail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from tickmere.functions.json_text import (
    as_integer,
    as_array,
    as_string,
    get_field,
    parse_single_object,
)
from tickmere.operators.ordering import with_row_number
from tickmere.session import allow_duplicate_json_keys
from tickmere.storage import materialize

_VERSION_ORDER = ["version_no", "file_path"]


def summary_columns(document: Column) -> list[Column]:
    """Extract summary columns from a definition struct with any schema. Missing or wrongly typed fields are null."""
    variant = F.to_variant_object(document)
    column_names = F.transform(
        as_array(get_field(variant, "columns")),
        lambda item: as_string(get_field(item, "name")),
    )
    return [
        as_string(get_field(variant, "table_kind")).alias("table_kind"),
        as_integer(get_field(variant, "updated_ms")).alias("updated_ms"),
        as_integer(get_field(variant, "current_snapshot_id")).alias(
            "current_snapshot_id"
        ),
        column_names.alias("column_names"),
        as_string(get_field(get_field(variant, "properties"), "owner")).alias("owner"),
    ]


def _parse_valid_definitions(definitions_df: DataFrame, field: str) -> DataFrame:
    """Keep rows whose body is a single JSON object and extract the top-level ``field`` as a variant."""
    allow_duplicate_json_keys(definitions_df.sparkSession)
    document = F.explode(
        parse_single_object(F.col("body"), [field], VariantType())
    ).alias("document")
    parsed_df = definitions_df.select("table_path", *_VERSION_ORDER, document)
    return parsed_df.select(
        "table_path", *_VERSION_ORDER, F.col("document")[field].alias(field)
    )


def find_recovery_points(definitions_df: DataFrame, tables_df: DataFrame) -> DataFrame:
    """Return the latest valid definition for each table path, the number of newer malformed definitions,
    and whether the path is still ``registered`` in the catalog."""
    latest_version = F.max(
        F.struct(
            *_VERSION_ORDER,
            as_integer(F.col("current_snapshot_id")).alias("current_snapshot_id"),
        )
    )
    latest_valid_df = (
        _parse_valid_definitions(definitions_df, "current_snapshot_id")
        .groupBy("table_path")
        .agg(latest_version.alias("chosen"))
    )
    is_skipped = F.col("chosen").isNull() | (
        F.struct(*_VERSION_ORDER) > F.struct("chosen.version_no", "chosen.file_path")
    )
    registered_df = tables_df.select(
        "table_path", F.lit(True).alias("registered")
    ).distinct()
    return (
        definitions_df.join(materialize(latest_valid_df), "table_path", "left")
        .groupBy("table_path", "chosen")
        .agg(F.count_if(is_skipped).alias("skipped_files"))
        .join(registered_df, "table_path", "left")
        .fillna({"registered": False})
        .select(
            "table_path",
            "registered",
            "chosen.file_path",
            "chosen.version_no",
            "chosen.current_snapshot_id",
            "skipped_files",
        )
    )


def _get_schema_versions(definitions_df: DataFrame) -> DataFrame:
    """Return definitions that have a ``columns`` array, with a sequential ``save_no`` per table path."""

    def has_id_and_name(item: Column) -> Column:
        return item["column_id"].isNotNull() & item["name"].isNotNull()

    def extract_id_and_name(item: Column) -> Column:
        return F.struct(
            as_integer(get_field(item, "id")).alias("column_id"),
            as_string(get_field(item, "name")).alias("name"),
        )

    schemas_df = (
        _parse_valid_definitions(definitions_df, "columns")
        .withColumn("columns", as_array(F.col("columns")))
        .dropna(subset="columns")
    )
    schemas_df = schemas_df.withColumn(
        "columns",
        F.filter(F.transform("columns", extract_id_and_name), has_id_and_name),
    )
    return with_row_number(schemas_df, ["table_path"], _VERSION_ORDER, "save_no")


def _get_first_ids_per_name(columns_df: DataFrame) -> DataFrame:
    """Return the first two column IDs to use each name per table path.

    Two are enough to detect name reuse, because at least one of them differs from any given ID.
    """
    first_use_window = Window.partitionBy("table_path", "name").orderBy(
        "since", "column_id"
    )
    return (
        columns_df.groupBy("table_path", "name", "column_id")
        .agg(F.min("save_no").alias("since"))
        .withColumn("place", F.row_number().over(first_use_window))
        .filter("place <= 2")
        .groupBy("table_path", F.col("name").alias("new_name"))
        .agg(F.collect_list(F.struct("column_id", "since")).alias("bearers"))
    )


def detect_schema_changes(definitions_df: DataFrame) -> DataFrame:
    """Return the columns added, renamed or dropped between consecutive definitions, matched by column ID.

    ``reuses_name`` flags a new name that previously belonged to another column. Readers that resolve
    columns by name would confuse the two.
    """
    schemas_df = _get_schema_versions(definitions_df)
    join_keys = ["table_path", "save_no", "column_id"]
    columns_df = (
        schemas_df.select(
            "table_path", "save_no", F.posexplode("columns").alias("place", "item")
        )
        .groupBy("table_path", "save_no", F.col("item.column_id").alias("column_id"))
        .agg(F.min_by("item.name", "place").alias("name"))
    )
    previous_columns_df = columns_df.withColumn(
        "save_no", F.col("save_no") + 1
    ).withColumnRenamed("name", "old_name")
    change_kind = (
        F.when(F.col("old_name").isNull(), "added")
        .when(F.col("new_name").isNull(), "dropped")
        .otherwise("renamed")
    )
    reuses_name = F.exists(
        "bearers",
        lambda usage: (usage["column_id"] != F.col("column_id"))
        & (usage["since"] < F.col("save_no")),
    )
    return (
        previous_columns_df.join(
            columns_df.withColumnRenamed("name", "new_name"), join_keys, "full"
        )
        .filter("NOT old_name <=> new_name")
        .join(
            schemas_df.filter("save_no > 1").drop("columns"), ["table_path", "save_no"]
        )
        .join(
            materialize(_get_first_ids_per_name(columns_df)),
            ["table_path", "new_name"],
            "left",
        )
        .select(
            "table_path",
            "file_path",
            "version_no",
            "column_id",
            change_kind.alias("change_kind"),
            "old_name",
            "new_name",
            F.coalesce(reuses_name, F.lit(False)).alias("reuses_name"),
        )
    )
