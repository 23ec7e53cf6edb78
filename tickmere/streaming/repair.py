"""Backfill messages missing from a table, for example after a rollback during a running ingest."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickmere.operators.keyed import has_key, build_key_probe, get_latest_per_key
from tickmere.operators.messages import decode
from tickmere.sources.logs import LOG_ORDER, POSITION_COLUMNS
from tickmere.streaming.ingest import Feed, get_message_fields
from tickmere.streaming.sinks import ORDER, align_to_table_schema
from tickmere.tables import DefinitionError, Table, Version


def repair(source: Feed, table: Table) -> Version | None:
    """Commit the log messages missing from the table as one version. Return None if nothing is missing.

    Append tables are compared by partition and offset. Keyed tables get a key's latest message if their row is
    older or absent; rows without a log position, such as corrections, are preserved. Intentionally deleted
    rows also count as missing. Run this only after the table's stream has consumed the whole log, or the stream
    will append the unread messages a second time.
    """
    if not set(POSITION_COLUMNS) <= set(table.columns):
        raise DefinitionError(
            f"only a table that keeps {' and '.join(POSITION_COLUMNS)} can be checked against a log"
        )
    head = table.head
    log_df = align_to_table_schema(
        decode(
            source.log.read(table.spark, source.topic),
            get_message_fields(table),
            keep=POSITION_COLUMNS,
        ),
        table,
    )
    if key_cols := head.definition.key_names:
        existing_df, join_condition = build_key_probe(
            table.read(), key_cols, F.struct(*LOG_ORDER).alias("_held")
        )
        is_stale = F.col("_held.log_offset").isNotNull() & (
            F.col("_held") < F.struct(*LOG_ORDER)
        )
        latest_df = get_latest_per_key(
            log_df.filter(has_key(key_cols)), key_cols, ORDER
        )
        missing_df = latest_df.join(existing_df, join_condition, "left").filter(
            F.col("_held").isNull() | is_stale
        )
    else:
        missing_df = log_df.join(table.read(), list(POSITION_COLUMNS), "left_anti")
    # Stage as the stream's writer, so conflicts with its later batches are still resolved by log position.
    (staged_load,) = table.stage(missing_df, ORDER, log_writer=head.epoch_holder)
    return table.commit(staged_load) if staged_load.rows else None
