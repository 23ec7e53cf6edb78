"""Operators for keyed rows: deduplication, changelog generation, upserts and reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmere.functions.names import identifier

INSERT = "+I"
DELETE = "-D"
UPDATE_BEFORE = "-U"
UPDATE_AFTER = "+U"


def has_key(key_cols: Sequence[str]) -> str:
    """Return a SQL predicate that is true when at least one key column is non-null."""
    return (
        "(" + " OR ".join(f"{identifier(name)} IS NOT NULL" for name in key_cols) + ")"
    )


def rank_sql(key_cols: Sequence[str], order_by: Sequence[str]) -> str:
    """Return a SQL ``row_number`` expression that ranks each key's rows by ``order_by``, descending."""
    order_clause = ", ".join(f"{identifier(name)} DESC" for name in order_by)
    return f"row_number() OVER (PARTITION BY {', '.join(map(identifier, key_cols))} ORDER BY {order_clause})"


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by``.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles only one row per task.
    """
    return (
        df.selectExpr("*", f"{rank_sql(key_cols, order_by)} AS _rank")
        .filter("_rank = 1")
        .drop("_rank")
    )


def build_key_probe(
    df: DataFrame, key_cols: Sequence[str], *extra_cols: Column
) -> tuple[DataFrame, Column]:
    """Return the aliased key columns and a join condition that matches them to rows with the same key."""
    aliases = {
        identifier(name): f"_probe{index}" for index, name in enumerate(key_cols)
    }
    equality_op = "=" if len(key_cols) == 1 else "<=>"
    keys_df = df.select(
        *(F.expr(f"{name} AS {alias}") for name, alias in aliases.items()), *extra_cols
    )
    return keys_df, F.expr(
        " AND ".join(f"{name} {equality_op} {alias}" for name, alias in aliases.items())
    )


def build_changelog(pairs_df: DataFrame, before: Column, after: Column) -> DataFrame:
    """Build changelog rows, ``row_kind`` first, from each key's before and after images (nullable structs).

    Inserts emit ``+I``, deletes ``-D``, and updates ``-U`` and ``+U``. Unchanged rows emit nothing.
    """
    before_kind = F.when(after.isNull(), DELETE).otherwise(UPDATE_BEFORE)
    after_kind = F.when(before.isNull(), INSERT).otherwise(UPDATE_AFTER)
    change_records = F.array(
        F.struct(before_kind.alias("row_kind"), before.alias("row")),
        F.struct(after_kind.alias("row_kind"), after.alias("row")),
    )
    changed_df = pairs_df.filter(~before.eqNullSafe(after))
    return (
        changed_df.select(F.inline(change_records))
        .filter(F.col("row").isNotNull())
        .select("row_kind", "row.*")
    )


def compute_upsert_outcomes(
    target_df: DataFrame, source_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the upsert result with each row's ``outcome``: untouched, inserted, unchanged or updated.

    Both inputs must have the same columns and unique keys. ``target_df`` is only filtered by the source
    keys, so it is not shuffled as long as Spark can broadcast those keys.
    """
    source_keys, join_condition = build_key_probe(source_df, key_cols)
    untouched_df = target_df.join(source_keys, join_condition, "left_anti").withColumn(
        "outcome", F.lit("untouched")
    )
    row = F.struct(*map(identifier, target_df.columns))
    matched_df, join_condition = build_key_probe(
        target_df.join(source_keys, join_condition, "left_semi"),
        key_cols,
        row.alias("_before"),
    )
    before = F.col("_before")
    outcome = (
        F.when(before.isNull(), "inserted")
        .when(before.eqNullSafe(row), "unchanged")
        .otherwise("updated")
    )
    return untouched_df.union(
        source_df.join(matched_df, join_condition, "left").select(
            *map(identifier, target_df.columns), outcome
        )
    )


def reconcile(
    left_df: DataFrame,
    right_df: DataFrame,
    key_cols: Sequence[str],
    labels: tuple[str, str],
) -> DataFrame:
    """Compare two DataFrames with unique, non-null keys on their shared non-key columns.

    ``status`` is ``match``, ``differs`` or ``<label>_only``; ``differing`` lists the mismatched columns.
    """
    compare_cols = [
        name
        for name in left_df.columns
        if name in right_df.columns and name not in key_cols
    ]

    def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(
            *map(identifier, key_cols),
            F.struct(*map(identifier, compare_cols)).alias(struct_name),
        )

    left_row = F.col("_left")
    right_row = F.col("_right")
    status = (
        F.when(right_row.isNull(), f"{labels[0]}_only")
        .when(left_row.isNull(), f"{labels[1]}_only")
        .when(left_row.eqNullSafe(right_row), "match")
        .otherwise("differs")
    )
    mismatched_cols = F.concat_ws(
        ",",
        *(
            F.when(~left_row[name].eqNullSafe(right_row[name]), name)
            for name in compare_cols
        ),
    )
    joined_df = pack_values(left_df, "_left").join(
        pack_values(right_df, "_right"), list(key_cols), "full"
    )
    differing = F.when(status == "differs", mismatched_cols)
    return joined_df.select(
        *map(identifier, key_cols), status.alias("status"), differing.alias("differing")
    )
