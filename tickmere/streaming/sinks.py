"""Streaming sinks that commit micro-batches to tables."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmere.functions.names import identifier
from tickmere.operators.ordering import with_row_number
from tickmere.sources.logs import LOG_ORDER
from tickmere.storage import temporary_steps
from tickmere.tables import Batch, Table
from tickmere.tables.ledger import Load
from tickmere.tables.maintenance import MAX_LOADS, tidy

# Log position columns, prefixed with an underscore so they cannot collide with table columns.
ORDER = tuple(f"_{name}" for name in LOG_ORDER)
_PARTS_PER_JOB = 32

log = logging.getLogger(__name__)


def align_to_table_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Map columns from their originally declared names to the table's current names, filling missing
    columns with null. Log position columns, if present, are kept as :data:`ORDER`."""
    definition = table.definition
    input_columns = set(rows.columns)
    sources = {
        field.name: definition.original_fields[field.stored_name].name
        for field in definition.fields
    }
    if input_columns.issuperset(LOG_ORDER):
        sources |= dict(zip(ORDER, LOG_ORDER))
    exprs = (
        identifier(source) if source in input_columns else "NULL"
        for source in sources.values()
    )
    return rows.selectExpr(
        *(f"{expr} AS {identifier(name)}" for name, expr in zip(sources, exprs))
    )


@dataclass(frozen=True)
class TableSink:
    """Idempotent sink that commits each micro-batch as one version and skips replayed batches.

    A batch of log rows larger than ``max_rows`` is committed in chunks of at most that size, in log order.
    The table records the committed row offset, so a restart resumes from it even if the limit has changed.

    Columns can be added and renamed while the stream runs (see :func:`align_to_table_schema`). Writes to the
    same key are resolved by log position. After each commit, maintenance enforces ``max_loads`` and the table's
    retention policy. ``after_commit`` runs after each chunk or batch, and again if a batch is replayed.
    """

    table: Table
    max_loads: int = MAX_LOADS
    max_rows: int | None = None
    after_commit: Callable[[Batch], object] | None = None

    def __call__(self, rows: DataFrame, batch: Batch) -> None:
        head = self.table.head
        if head.has_batch(batch):
            # Upstream stateful operators only save their state when the batch is fully evaluated.
            rows.write.format("noop").mode("append").save()
            log.info("batch %d is already in %s", batch.number, self.table.path)
            self._commit(None, batch)
        elif self.max_rows is None and not head.rows_taken(batch):
            self._commit_whole(align_to_table_schema(rows, self.table), batch)
        elif rows.is_cached:
            self._commit_bounded(
                align_to_table_schema(rows, self.table), batch, head.rows_taken(batch)
            )
        else:
            cached_df = align_to_table_schema(rows, self.table).persist()
            try:
                self._commit_bounded(cached_df, batch, head.rows_taken(batch))
            finally:
                cached_df.unpersist()

    def _commit_whole(self, rows: DataFrame, batch: Batch) -> None:
        order_by, writer = (
            (ORDER, batch.writer) if ORDER[0] in rows.columns else ((), None)
        )
        self._commit(self.table.stage(rows, order_by, log_writer=writer)[0], batch)

    def _commit_bounded(self, rows: DataFrame, batch: Batch, row_offset: int) -> None:
        row_count = rows.count()
        limit = self.max_rows or row_count
        if row_count <= limit and not row_offset:
            self._commit_whole(rows, batch)
            return
        with temporary_steps(rows.sparkSession):
            numbered_df = with_row_number(rows, [], ORDER, "_row_no")
            for starts in itertools.batched(
                range(row_offset, row_count, limit), _PARTS_PER_JOB
            ):
                chunks_df = numbered_df.filter(
                    F.col("_row_no").between(starts[0] + 1, starts[-1] + limit)
                )
                chunk_no = F.expr(f"(_row_no - {starts[0] + 1}) div {limit}")
                for start, load in zip(
                    starts,
                    self.table.stage(
                        chunks_df, ORDER, chunk_no, len(starts), batch.writer
                    ),
                ):
                    self._commit(
                        load,
                        (
                            replace(batch, through=start + limit)
                            if start + limit < row_count
                            else batch
                        ),
                    )

    def _commit(self, load: Load | None, batch: Batch) -> None:
        if load and (load.rows or load.skipped_rows):
            self.table.commit(load, batch=batch)
            tidy(self.table, self.max_loads)
        if self.after_commit:
            self.after_commit(batch)


@dataclass(frozen=True)
class FanOutSink:
    """Caches the selected columns of each micro-batch and writes them to several sinks sequentially.

    Each table tracks its own committed batches, so after a crash between two sinks only the later one
    writes the replayed batch.
    """

    sinks: Sequence[TableSink]
    columns: Sequence[str]

    def __call__(self, rows: DataFrame, batch: Batch) -> None:
        cached_df = rows.select(*map(identifier, self.columns)).persist()
        try:
            for sink in self.sinks:
                sink(cached_df, batch)
        finally:
            cached_df.unpersist()
