"""Daily loads that arrive as a stream of files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickmere.streaming.batches import DEFAULT_TRIGGER, Pace, start_foreach_batch
from tickmere.tables import Batch
from tickmere.tables.derived import Changelog
from tickmere.tables.loading import load_daily


def start_daily_changelog(
    loads_df: DataFrame,
    day_col: str,
    order_by: Sequence[str],
    changelog: Changelog,
    checkpoint: str,
    trigger: Pace = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Upsert each daily load into the changelog's source table and publish the resulting changes.

    Each day in a batch becomes one version, with that day as its changes' ``delivery_day``. A day may arrive late
    or span several batches: its rows load as a part named after the batch, so only batch replays are skipped.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        load_daily(
            changelog.source,
            batch_df,
            day_col,
            order_by,
            part=f"{batch.writer}/{batch.number}",
        )
        changelog.refresh()

    return start_foreach_batch(loads_df, process_batch, checkpoint, trigger)
