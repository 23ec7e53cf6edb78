"""Batch loading of daily deliveries and manually entered rows."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime, time, timedelta
from time import time_ns

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tickmere.functions.names import column, identifier
from tickmere.operators.quality import parse_manual_entries
from tickmere.session import run_concurrently
from tickmere.tables.errors import ConflictError
from tickmere.tables.ledger import Delivery, Load, Version
from tickmere.tables.table import Table

_DELIVERIES_PER_JOB = 31

log = logging.getLogger(__name__)


def stage_periods(
    table: Table,
    df: DataFrame,
    date_col: str,
    boundaries: Sequence[date],
    order_by: Sequence[str] = (),
) -> list[Load]:
    """Stage one load per period in a single pass: one before the first boundary and one starting at each boundary."""
    period_sql = " + ".join(
        [
            "0",
            *(
                f"int({identifier(date_col)} >= DATE '{boundary}')"
                for boundary in boundaries
            ),
        ]
    )
    return table.stage(df, order_by, F.expr(period_sql), len(boundaries) + 1)


def find_deliveries(
    df: DataFrame, date_col: str, part: Column | str = ""
) -> list[Delivery]:
    """Return the sorted deliveries in ``df``. ``part`` identifies which of a day's deliveries a row belongs to."""
    unhashable_cols = [
        name for name, dtype in df.dtypes if "map<" in dtype or "variant" in dtype
    ]
    hash_inputs = (
        F.to_json(column(name)) if name in unhashable_cols else column(name)
        for name in sorted(df.columns)
    )
    checksum = F.concat_ws(
        ":", F.count("*"), F.sum(F.xxhash64(*hash_inputs).cast("decimal(28,0)"))
    )
    delivery_rows = df.groupBy(column(date_col), F.lit(part)).agg(checksum).collect()
    if any(None in row for row in delivery_rows):
        raise ValueError(f"every row needs a {date_col} and a part")
    return sorted(Delivery(*row) for row in delivery_rows)


def _get_pending_deliveries(
    table: Table, deliveries: Sequence[Delivery]
) -> list[Delivery]:
    """Return the deliveries missing from the current version, each with its epoch assigned.

    A late-arriving delivery takes the epoch of the next loaded day. Rows within an epoch are ordered by day, so it
    gets the same precedence as if it had arrived in order, even relative to later commits by other writers.
    """
    head = table.head
    seen = {delivery: delivery for delivery in head.deliveries}
    last_epoch = head.epoch
    pending = []
    for incoming in deliveries:
        if incoming not in seen:
            epoch = min(
                (other.epoch for other in seen.values() if other.day >= incoming.day),
                default=last_epoch + 1,
            )
            seen[incoming], last_epoch = replace(incoming, epoch=epoch), max(
                last_epoch, epoch
            )
            pending.append(seen[incoming])
        elif seen[incoming].checksum != incoming.checksum:
            raise ConflictError(
                f"{table.path} holds other rows as part {incoming.part!r} of {incoming.day}; "
                "give further rows of a day a part name of their own, or roll the day back first"
            )
    return pending


def deliver(
    table: Table,
    df: DataFrame,
    deliveries: Sequence[Delivery],
    date_col: str,
    order_by: Sequence[str] = (),
    part: Column | str = "",
    backdated: bool = False,
) -> dict[Delivery, Version | None]:
    """Commit one version per new delivery, and map each delivery to its version (``None`` if already loaded).

    ``deliveries`` come from :func:`find_deliveries`, in any order, and each write job handles up to 31 of them.
    Raises :class:`ConflictError` before writing anything if a delivery is already loaded with different rows.

    In a keyed table, a later day always takes precedence. Within a day, the highest ``order_by`` value does. This
    also applies across parts if the first ordering column is an integer; otherwise the later part takes precedence.
    ``backdated`` sets each version's commit time to midnight at the end of its day, so that time travel works over
    backfilled history.
    """
    pending = _get_pending_deliveries(table, deliveries)
    results = dict.fromkeys(deliveries)
    intraday_order = [name for name in order_by if name != date_col]
    has_integer_order = intraday_order and isinstance(
        df.schema[intraday_order[0]].dataType, IntegralType
    )
    for batch in itertools.batched(pending, _DELIVERIES_PER_JOB):
        delivery_key = F.concat_ws(" ", column(date_col), F.lit(part))
        load_no = (
            F.array_position(
                F.lit([f"{delivery.day} {delivery.part}" for delivery in batch]),
                delivery_key,
            )
            - 1
        )
        batch_df = df.filter(
            column(date_col).between(
                min(batch).day.isoformat(), max(batch).day.isoformat()
            )
            & (load_no >= 0)
        )
        intraday_sequence = (
            column(intraday_order[0]) if has_integer_order else load_no + time_ns()
        )
        sequenced_df = batch_df.withColumns(
            {"_day": F.unix_date(column(date_col)), "_place": intraday_sequence}
        )
        epochs = [delivery.epoch for delivery in batch]
        loads = table.stage(
            sequenced_df,
            ["_day", "_place", *intraday_order],
            load_no,
            len(batch),
            epochs=epochs,
        )
        for delivery, load in zip(batch, loads):
            day_end = datetime.combine(delivery.day + timedelta(days=1), time())
            results[delivery] = table.commit(
                replace(load, deliveries=(delivery,)), day_end if backdated else None
            )
    for incoming, version in results.items():
        log.info(
            "%s: %s %s %s",
            table.path,
            incoming.day,
            incoming.part,
            "is committed" if version else "was already held",
        )
    return results


def load_daily(
    table: Table,
    df: DataFrame,
    date_col: str,
    order_by: Sequence[str] = (),
    part: Column | str = "",
    backdated: bool = False,
) -> list[Version]:
    """Load each day in ``df`` in ascending order with :func:`deliver`, and return the new versions.

    Reruns are idempotent: late-arriving and rolled-back days are loaded, and days already present are skipped.
    """
    results = deliver(
        table,
        df,
        find_deliveries(df, date_col, part),
        date_col,
        order_by,
        part,
        backdated,
    )
    return [version for version in results.values() if version]


def insert_manual_entries(
    table: Table,
    rejects_table: Table,
    entries_df: DataFrame,
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """Cast text entries to the table's types, insert the valid rows and quarantine the invalid ones.

    ``column_mapping`` maps table columns to string columns of ``entries_df``. ``rejects_table`` may contain any
    columns of ``entries_df``, plus ``bad_column``. For duplicate keys, the entry with the highest value in the first
    column is kept. Returns every entry with its converted values, ``bad_column`` and ``inserted``.
    """
    types = {field.name: field.type for field in table.definition.fields}
    parsed_df = parse_manual_entries(entries_df, column_mapping, types).withColumn(
        "inserted", F.col("bad_column").isNull()
    )
    accepted, rejected = run_concurrently(
        table.spark,
        lambda: table.insert(
            parsed_df.filter("inserted"), order_by=entries_df.columns[:1]
        ),
        lambda: rejects_table.insert(parsed_df.filter("NOT inserted")),
    )
    log.info(
        "inserted %d entries and set %d aside", accepted.added_rows, rejected.added_rows
    )
    return parsed_df
