"""Replay archived rows as a stream, segment by segment, in their original arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickmere import storage
from tickmere.sources.logs import BULK_ROWS_PER_FILE, FileLog, segment_writer
from tickmere.streaming.batches import running

_MIN_ROWS_PER_FILE = 2_000


class Replay:
    """Archived rows split into numbered segments and staged for delivery to ``folder``.

    All segments are written in one pass. A segment is delivered by renaming its folder, so a stream
    reading ``folder`` picks up the whole segment in one micro-batch.
    """

    def __init__(
        self,
        rows: DataFrame,
        segment_id: Column,
        rows_per_file: int = BULK_ROWS_PER_FILE,
    ) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self.rows_per_file = rows_per_file
        scratch_folder = storage.create_scratch_folder(self._spark, "replay")
        self._waiting = f"{scratch_folder}/waiting"
        self.folder = f"{scratch_folder}/delivered"
        segmented_df = rows.withColumn("segment", segment_id.cast("long"))
        segment_writer(segmented_df, self._waiting, rows_per_file).partitionBy(
            "segment"
        ).save()
        storage.make_folder(self._spark, self.folder)
        self.pending = sorted(
            int(name.partition("=")[2])
            for name in storage.list_names(self._spark, self._waiting)
        )

    @classmethod
    def in_order_of(
        cls, rows: DataFrame, order_col: Column, num_segments: int
    ) -> Replay:
        """Bucket rows into equal-width segments by a non-null numeric column, with enough files to use all cores."""
        order_col = order_col.cast("double")
        min_value, max_value, num_rows = rows.agg(
            F.min(order_col), F.max(order_col), F.count("*")
        ).first()
        bucket = F.width_bucket(
            order_col, F.lit(min_value), F.lit(max_value), F.lit(num_segments)
        )
        rows_per_task = -(
            -num_rows
            // (num_segments * rows.sparkSession.sparkContext.defaultParallelism)
        )
        rows_per_file = min(max(rows_per_task, _MIN_ROWS_PER_FILE), BULK_ROWS_PER_FILE)
        return cls(rows, F.least(bucket, F.lit(num_segments)), rows_per_file)

    @property
    def log(self) -> FileLog:
        """The delivered rows as a message log."""
        return FileLog(self.folder, self.rows_per_file)

    def stream(self) -> DataFrame:
        """Return the delivered rows as a streaming DataFrame."""
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(storage.escape_glob(self.folder))

    def deliver(self, count: int | None = None) -> None:
        """Deliver the next ``count`` pending segments, or all of them by default."""
        for segment_id in self.pending[:count]:
            storage.rename_if_absent(
                self._spark,
                f"{self._waiting}/segment={segment_id}",
                f"{self.folder}/segment{segment_id}",
            )
            self.pending.remove(segment_id)

    def play(self, *queries: StreamingQuery, count: int | None = None) -> None:
        """Deliver segments one at a time, waiting for the queries to process each, then stop the queries."""
        with running(*queries):
            for _ in self.pending[:count]:
                self.deliver(1)
                for query in queries:
                    query.processAllAvailable()
            for query in queries:
                query.processAllAvailable()
