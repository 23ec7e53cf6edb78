"""Data directory layout: ``data/write-id=<job>/load-no=<n>/by-<column>=<value>/bucket-<column>=<n>/``.

Spark's default partition naming conflates null with the empty string, infers numeric types from digits and
fails on long values. Values other than plain words are therefore URL-encoded and prefixed with ``~``, and
values too long for a directory name are replaced by ``~~`` and their digest. Each value gets its own
directory. Partition columns are also stored in the data files, so any Parquet reader sees complete rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickmere.functions.names import identifier, string_literal
from tickmere.session import create_local_df
from tickmere.storage import escape_glob
from tickmere.tables.definition import PartitionField

WRITE_ID, LOAD_NO = "write-id", "load-no"

_DIGEST_MARKER = "~~"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_VALUE_LENGTH = 100
_SAFE_VALUE_REGEX = (
    rf"\A(?!NaN|Infinity)[A-Za-z][A-Za-z0-9._-]{{0,{_MAX_VALUE_LENGTH - 1}}}(?<!\.)\z"
)


def data_folder(table_path: str) -> str:
    return f"{table_path}/data"


def load_glob(table_path: str, load_folder: str) -> str:
    return escape_glob(f"{data_folder(table_path)}/{load_folder}")


def load_globs(
    table_path: str, load_folders: Sequence[str], partitioned: bool = True
) -> list[str]:
    """Return globs covering entire loads. Matching subdirectories lets Spark list several loads in one job."""
    suffix = "/*" if partitioned and len(load_folders) > 1 else ""
    return [load_glob(table_path, folder) + suffix for folder in load_folders]


def level_name(level: PartitionField) -> str:
    """Return a partition level's directory key. The hyphen prevents collisions with stored column names."""
    return f"bucket-{level.column}" if level.buckets else f"by-{level.column}"


def encode_partition_value(level: PartitionField, value: Column) -> Column:
    """Encode a column value as its partition directory value or bucket number."""
    if level.buckets:
        return F.pmod(F.xxhash64(value), F.lit(level.buckets)).cast("int")
    text = value.cast("string")
    encoded = F.url_encode(text)
    return (
        F.when(text.rlike(_SAFE_VALUE_REGEX), text)
        .when(F.length(encoded) <= _MAX_VALUE_LENGTH, F.concat(F.lit("~"), encoded))
        .otherwise(F.concat(F.lit(_DIGEST_MARKER), F.sha2(text, 256)))
    )


def partition_glob(
    spark: SparkSession, layout: Sequence[PartitionField], filters: Mapping[str, Column]
) -> str:
    """Build a partition glob relative to a load. ``filters`` maps level names to the encoded values to match."""
    values_df = create_local_df(spark, [(0,)], "one int").select(
        *(value.cast("string") for value in filters.values())
    )
    # These are the only characters in an encoded partition value that Spark escapes.
    escaped = (
        (
            _NULL_PARTITION
            if text is None
            else text.replace("%", "%25").replace("*", "%2A")
        )
        for text in values_df.first()
    )
    values_by_level = dict(zip(filters, escaped))
    return "".join(
        f"/{level_name(level)}={values_by_level.get(level_name(level), '*')}"
        for level in layout
    )


def column_from_folder_sql(level: PartitionField, type_ddl: str) -> str:
    """Return SQL that decodes a column from its directory name, so any filter on it prunes partitions."""
    folder = identifier(level_name(level))
    return f"CAST(if(startswith({folder}, '~'), try_url_decode(substr({folder}, 2)), {folder}) AS {type_ddl})"


def has_digest_sql(layout: Sequence[PartitionField]) -> str:
    """Return a SQL predicate for partitions with a digest at any level, whose value must be read from the files."""
    identity_columns = (
        identifier(level_name(level)) for level in layout if not level.buckets
    )
    return (
        "("
        + (
            " OR ".join(
                f"startswith({folder}, '{_DIGEST_MARKER}') IS TRUE"
                for folder in identity_columns
            )
            or "false"
        )
        + ")"
    )


def partition_sql(layout: Sequence[PartitionField]) -> str:
    """Return SQL for a row's partition path relative to its load, with a slash before each level."""
    template = (
        "coalesce(replace(replace(string({}), '%', '%25'), '*', '%2A'), '"
        + _NULL_PARTITION
        + "')"
    )
    return (
        " || ".join(
            f"'/{name}=' || {template.format(identifier(name))}"
            for name in map(level_name, layout)
        )
        or "''"
    )


def get_scan_conditions(
    layout: Sequence[PartitionField], excluded: Sequence[str], has_long_values: bool
) -> list[tuple[bool, str]]:
    """Return a pair per required scan: whether values can be decoded from the path, and the partition predicate."""
    predicate = (
        f"({partition_sql(layout)}) NOT IN ({', '.join(map(string_literal, excluded))})"
        if excluded
        else "true"
    )
    if not has_long_values:
        return [(True, predicate)]
    return [
        (True, f"{predicate} AND NOT {has_digest_sql(layout)}"),
        (False, f"{predicate} AND {has_digest_sql(layout)}"),
    ]


def partition_from_path(path: Column) -> Column:
    """Extract the partition path from a file URL, in the same format as :func:`partition_sql`."""
    return F.replace(
        F.regexp_extract(path, rf"/{LOAD_NO}=\d+((?:/[^/]*)*)/[^/]*$", 1),
        F.lit("%25"),
        F.lit("%"),
    )


def load_folder_from_path(path: Column) -> Column:
    """Extract a file's load directory relative to the data directory, or an empty string if there is none."""
    return F.regexp_extract(path, rf"/({WRITE_ID}=[0-9a-f]+/{LOAD_NO}=\d+)/", 1)
