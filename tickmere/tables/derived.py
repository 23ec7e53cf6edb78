"""Derived tables maintained incrementally from new rows and changes. Refreshes are idempotent."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmere.functions.names import identifier
from tickmere.operators import estimates, totals
from tickmere.tables.errors import NoSuchVersion
from tickmere.tables.ledger import APPEND, Batch, Delivery, Ledger, Rewrite
from tickmere.tables.loading import deliver, find_deliveries
from tickmere.tables.maintenance import tidy
from tickmere.tables.table import Table

# Derived tables commit under this writer name, using the source's history step as the batch number.
# Step numbers increase monotonically, so progress tracking also works across source rollbacks.
_SOURCE_STEP_KEY = "source-step"

log = logging.getLogger(__name__)


def _position(target: Table, source: Table) -> tuple[Ledger, int, int | None]:
    """Return a source ledger covering the history since the target's last processed step, that step's number
    (0 if there is none), and its version number (None if it has expired)."""
    step_no, ledger = target.head.progress.get(_SOURCE_STEP_KEY, 0), source.head
    recent_steps = [step.number for step in ledger.history if step.number >= step_no]
    if recent_steps != list(range(step_no, step_no + len(recent_steps))):
        ledger = source.ledger
    return (
        ledger,
        step_no,
        next(
            (step.version_no for step in ledger.history if step.number == step_no), None
        ),
    )


class Summary:
    """Materialized row counts and sums per group of a source table. Each refresh commits one version.

    ``sums`` maps each output column name to the source column to sum.
    """

    def __init__(
        self,
        source: Table,
        path: str,
        dimensions: Sequence[str],
        count_as: str,
        sums: Mapping[str, str],
    ) -> None:
        self.source = source
        self._dimensions = dimensions
        self._count_as = count_as
        self._sums = sums
        schema = self._fold(None, None, None).schema
        self.table = Table.create(
            source.spark,
            path,
            schema,
            retention=source.definition.retention,
            exist_ok=True,
        )

    def _fold(
        self, state_df: DataFrame | None, start: int | None, end: int | None
    ) -> DataFrame:
        sum_columns = list(dict.fromkeys(self._sums.values()))
        changes_df = self.source.changes(
            start, end, list(dict.fromkeys([*self._dimensions, *sum_columns]))
        )
        return totals.apply_changelog(
            state_df, changes_df, self._dimensions, sum_columns
        )

    def refresh(self) -> bool:
        """Apply pending source changes. Return False if the summary was already up to date."""
        head = self.table.head
        source_ledger, step_no, last_version_no = _position(self.table, self.source)
        if not source_ledger.history or source_ledger.history[-1].number == step_no:
            return False
        if step_no and last_version_no is None:
            log.warning(
                "the version that %s shows has expired; summarizing afresh",
                self.table.path,
            )
        state_df = None if last_version_no is None else self.table.read(head.current)
        (load,) = self.table.stage(
            self._fold(state_df, last_version_no, source_ledger.current)
        )
        batch = Batch(_SOURCE_STEP_KEY, source_ledger.history[-1].number)
        self.table.commit(
            load, batch=batch, rewrite=Rewrite(head.loads_of(head.current))
        )
        tidy(self.table)
        return True

    def read(self) -> DataFrame:
        """Return the summary as of its last refresh."""
        return totals.report(
            self.table.read(), self._dimensions, self._count_as, self._sums
        )

    def read_history(self) -> DataFrame:
        """Return every retained version of the summary, identified by ``version_no``."""
        versions_df = self.table.read_versions(self.table.columns)
        return totals.report(
            versions_df, ["version_no", *self._dimensions], self._count_as, self._sums
        )


class Changelog:
    """An append-only change data feed of a source table, for downstream consumers.

    Each row carries the ``step_no`` of the source history step it belongs to, and that commit's ``batch_no``
    or ``delivery_day``, if any. Replaying the rows in step order reconstructs the source. With
    ``at_compactions``, changes are published only on full compactions of the source. This adds latency but
    reduces volume and cost, because intermediate writes to a key collapse into one. In both modes, the
    changelog must be refreshed before the last source version it processed expires.
    """

    def __init__(self, source: Table, path: str, at_compactions: bool = False) -> None:
        self.source = source
        self._at_compactions = at_compactions
        self.table = Table.create(
            source.spark, path, self._rows(None, None, 0).schema, exist_ok=True
        )

    def _rows(
        self,
        start: int | None,
        end: int | None,
        step_no: int,
        batch: Batch | None = None,
        delivery: Delivery | None = None,
    ) -> DataFrame:
        batch_no = F.lit(batch and batch.number).cast("long").alias("batch_no")
        day = (
            F.lit(delivery and delivery.day.isoformat())
            .cast("date")
            .alias("delivery_day")
        )
        return self.source.changes(start, end).select(
            F.lit(step_no).alias("step_no"), batch_no, day, "*"
        )

    def _append(self, changes_df: DataFrame, step_no: int) -> None:
        """Append changes with schema evolution: add new source columns and fill dropped ones with null."""
        existing_columns = self.table.columns
        for field in changes_df.schema:
            if field.name not in existing_columns:
                self.table.add_column(field.name, field.dataType)
        missing_columns = {
            name: F.lit(None)
            for name in existing_columns
            if name not in changes_df.columns
        }
        self.table.insert(
            changes_df.withColumns(missing_columns),
            batch=Batch(_SOURCE_STEP_KEY, step_no),
        )
        tidy(self.table)

    def refresh(self) -> int:
        """Publish each pending source step as one version and return the number of steps published."""
        ledger, step_no, last_version_no = _position(self.table, self.source)
        if step_no and last_version_no is None:
            raise NoSuchVersion(
                f"{self.table.path} fell behind: the version that it last showed has expired"
            )
        pending = [
            (step.number, ledger.version(step.version_no))
            for step in ledger.history
            if step.number > step_no
        ]
        if self._at_compactions:
            pending = [(number, version) for number, version in pending if version.full]
        for number, version in pending:
            is_direct_append = (
                version.operation == APPEND and version.parent == last_version_no
            )
            commit_metadata = (
                (version.batch, *ledger.added_by(version).deliveries)
                if is_direct_append
                else ()
            )
            self._append(
                self._rows(last_version_no, version.number, number, *commit_metadata),
                number,
            )
            last_version_no = version.number
        return len(pending)


class DistinctCounts:
    """Cumulative approximate distinct counts per group, backed by one stored HLL sketch per group and day."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group_by: Sequence[str],
        day: str,
        value: str,
    ) -> None:
        self._spark = spark
        self._path = path
        self._group_by = group_by
        self._day = day
        self._value = value

    def add(self, df: DataFrame, part: str = "") -> int:
        """Store sketches for new days, including late-arriving ones, and return the number of days added.

        Additional rows for an already stored day are rejected unless they have their own ``part`` name.
        """
        input_df = df.select(
            *map(identifier, dict.fromkeys([*self._group_by, self._day, self._value]))
        )
        sketches_df = estimates.build_hll_sketches(
            df, [*self._group_by, self._day], self._value
        )
        table = Table.create(self._spark, self._path, sketches_df.schema, exist_ok=True)
        results = deliver(
            table,
            sketches_df,
            find_deliveries(input_df, self._day, part),
            self._day,
            part=part,
        )
        return sum(version is not None for version in results.values())

    def read(self, output_column: str) -> DataFrame:
        """Return the exact ``row_count`` and the cumulative estimate (as ``output_column``) per group and day."""
        sketches_df = Table.open(self._spark, self._path).read()
        return estimates.estimate_cumulative_distinct(
            sketches_df, self._group_by, self._day, output_column
        )
