"""Streaming windowed aggregations, persisted to a table.

The streaming queries are stateless. Each micro-batch is aggregated independently and merged into the stored
aggregates under its batch number, so memory does not grow with the number of windows and a restart never
double-counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickmere.functions.clock import timestamp_ntz_literal, to_instant
from tickmere.functions.names import column, identifier
from tickmere.operators.charts import Metric, chart, build_time_series
from tickmere.operators.ordering import aggregate_preceding
from tickmere.storage import materialized
from tickmere.streaming.batches import DEFAULT_TRIGGER, Pace, start_foreach_batch
from tickmere.streaming.ingest import Feed
from tickmere.streaming.sinks import TableSink
from tickmere.tables import Batch, PartitionField, Retention, Table
from tickmere.tables.ledger import Rewrite
from tickmere.tables.maintenance import tidy

_DAY, _LATEST = "window_day", "latest_event"
_MICROSECONDS_PER_SLICE = 60_000_000


@dataclass(frozen=True)
class WindowMetrics:
    """Aggregates a feed's ``fields`` by dimension and tumbling event-time window (second, minute, hour or day)."""

    feed: Feed
    fields: Mapping[str, str]
    grain: str
    dimensions: Sequence[str]
    metrics: Sequence[Metric]

    @property
    def _window(self) -> list[str]:
        return [f"{self.grain}_start", *self.dimensions]

    @property
    def _totals(self) -> list[Metric]:
        """The aggregates stored per window. Averages are stored as sum and count so they can be merged."""
        aggregates = [Metric(_LATEST, "max", self.feed.event_time)]
        for metric in self.metrics:
            if metric.function == "avg":
                aggregates += [
                    Metric(f"{metric.name}_{func}", func, metric.source)
                    for func in ("sum", "count")
                ]
            else:
                aggregates.append(metric)
        return aggregates

    def _events(self, spark: SparkSession, trigger: Pace) -> DataFrame:
        required_columns = {
            self.feed.event_time,
            *self.dimensions,
            *(metric.source for metric in self.metrics),
        }
        fields = {
            name: type_name
            for name, type_name in self.fields.items()
            if name in required_columns
        }
        return self.feed.decoded(spark, fields, trigger, keep=["logged_at"])

    def _totalled(self, events_df: DataFrame, *keys: str) -> DataFrame:
        return build_time_series(
            events_df,
            self.feed.event_time,
            self.grain,
            [*self.dimensions, *keys],
            self._totals,
        )

    def _folded(self, partials_df: DataFrame, *keys: str) -> DataFrame:
        merge_metrics = [
            Metric(m.name, "sum" if m.function == "count" else m.function, m.name)
            for m in self._totals
        ]
        return chart(partials_df, [*keys, *self._window], merge_metrics)

    def read(self, table: Table) -> DataFrame:
        """Read per-window metrics from a table written by :meth:`start_corrected` or :meth:`start_final`."""

        def build_metric_column(metric: Metric) -> Column:
            if metric.function != "avg":
                return column(metric.name)
            return F.try_divide(
                column(f"{metric.name}_sum"), column(f"{metric.name}_count")
            ).alias(metric.name)

        return table.read().select(
            *map(identifier, self._window), *map(build_metric_column, self.metrics)
        )

    def start_corrected(
        self,
        spark: SparkSession,
        path: str,
        checkpoint: str,
        trigger: Pace = DEFAULT_TRIGGER,
    ) -> tuple[Table, StreamingQuery]:
        """Start a query that upserts every window a batch changes. Late events are always included.

        The table is partitioned by day, and each batch reads only the affected partitions.
        """

        def aggregate_with_day(events_df: DataFrame) -> DataFrame:
            return self._totalled(events_df).withColumn(
                _DAY, column(self._window[0]).cast("date")
            )

        stream_df = self._events(spark, trigger)
        layout = [PartitionField(_DAY)]
        key = [_DAY, *self._window]
        table = Table.create(
            spark,
            path,
            aggregate_with_day(stream_df).schema,
            layout,
            key,
            Retention(),
            exist_ok=True,
        )

        def process_batch(events_df: DataFrame, batch: Batch) -> None:
            if not table.head.has_batch(batch):
                with materialized(aggregate_with_day(events_df)) as partials_df:
                    TableSink(table)(
                        self._folded(
                            table.read_keys(partials_df).unionByName(partials_df), _DAY
                        ),
                        batch,
                    )

        return table, start_foreach_batch(stream_df, process_batch, checkpoint, trigger)

    def start_final(
        self,
        spark: SparkSession,
        path: str,
        checkpoint: str,
        trigger: Pace = DEFAULT_TRIGGER,
    ) -> tuple[Table, StreamingQuery]:
        """Start a query that appends each window once, when the watermark reaches the window's end.

        The watermark is the maximum event time minus the feed's delay. An event is dropped as late if an event
        logged earlier has already closed its window. This also applies within a batch, so results do not depend
        on batch boundaries as long as batches follow log time. Open windows are kept in a small state table in
        the checkpoint directory.
        """
        stream_df = self._events(spark, trigger)
        schema = self._totalled(stream_df).schema
        table = Table.create(spark, path, schema, exist_ok=True)
        state_table = Table.create(
            spark,
            f"{checkpoint}/windows",
            schema,
            retention=Retention(0, 1, 1),
            exist_ok=True,
        )
        closes_at = F.timestamp_add(
            self.grain, F.lit(1), column(self._window[0])
        ) + F.lit(self.feed.delay)

        def get_max_event_time(windows_df: DataFrame) -> Column:
            latest = windows_df.agg(F.max(_LATEST)).first()[0]
            return F.lit(None) if latest is None else timestamp_ntz_literal(latest)

        def is_closed_at(event_time: Column) -> Column:
            return (closes_at <= event_time).eqNullSafe(True)

        def update_state(events_df: DataFrame, batch: Batch) -> None:
            head = state_table.head
            state_df = state_table.read()
            max_event_time = get_max_event_time(state_df)
            arrivals_df = events_df.withColumn(
                "_arrival", F.unix_micros(to_instant(F.col("logged_at")))
            )
            with materialized(self._totalled(arrivals_df, "_arrival")) as partials_df:
                arrival_max_df = partials_df.groupBy("_arrival").agg(
                    F.max(_LATEST).alias(_LATEST)
                )
                prior_max_df = aggregate_preceding(
                    arrival_max_df,
                    [],
                    "_arrival",
                    F.max,
                    {"_seen": _LATEST},
                    _MICROSECONDS_PER_SLICE,
                )
                on_time_df = partials_df.join(
                    prior_max_df.drop(_LATEST), "_arrival"
                ).filter(~is_closed_at(F.col("_seen")))
                open_df = state_df.unionByName(
                    on_time_df.drop("_arrival", "_seen")
                ).filter(~is_closed_at(max_event_time))
                (load,) = state_table.stage(self._folded(open_df))
            state_table.commit(
                load, batch=batch, rewrite=Rewrite(head.loads_of(head.current))
            )
            tidy(state_table)

        def process_batch(events_df: DataFrame, batch: Batch) -> None:
            # Windows closed by this batch stay in the state table so that a replay can still emit them.
            if not state_table.head.has_batch(batch):
                update_state(events_df, batch)
            windows_df = state_table.read()
            TableSink(table)(
                windows_df.filter(is_closed_at(get_max_event_time(windows_df))), batch
            )

        return table, start_foreach_batch(stream_df, process_batch, checkpoint, trigger)
