"""Tests for streaming: exactly-once commits, restarts, write ordering, table maintenance and publishing."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.support import DEFAULT_SCHEMA, NOON, make_df, insert, make_table, messages
from tickmere import storage, trades
from tickmere.operators.charts import Metric
from tickmere.operators.messages import decode
from tickmere.operators.offsets import get_committed_offsets
from tickmere.plans.common import open_message_log, scratch_database
from tickmere.plans.ingest import publish_ingest_summarize
from tickmere.sources.logs import (
    OFFSETS_SCHEMA,
    POSITION_COLUMNS,
    FileLog,
    from_kafka_records,
)
from tickmere.streaming.batches import DRAIN_TRIGGER, Pace, wait_for
from tickmere.streaming.ingest import (
    INGEST_TRIGGER,
    Feed,
    start_ingest,
    start_ingest_from,
    start_trade_ingest,
)
from tickmere.streaming.loads import start_daily_changelog
from tickmere.streaming.publish import publish
from tickmere.streaming.repair import repair
from tickmere.streaming.replay import Replay
from tickmere.streaming.sinks import TableSink
from tickmere.streaming.windows import WindowMetrics
from tickmere.tables import Table, maintenance
from tickmere.tables.derived import Changelog


class CheckpointedFileLog:
    """Test helper that pairs a file log with a streaming checkpoint directory."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.checkpoint = str(folder / "checkpoint")
        self.feed = Feed(
            FileLog(str(folder / "log, [1]"), rows_per_file=1), event_time="at"
        )
        self.segments = 0

    def add(self, *entries):
        self.segments += 1
        self.feed.log.append(messages(self.spark, entries), str(self.segments))

    def drain(self, table, trigger=DRAIN_TRIGGER, **options):
        wait_for(
            query := start_ingest(self.feed, table, self.checkpoint, trigger, **options)
        )
        return query


@pytest.fixture
def log(spark, tmp_path):
    return CheckpointedFileLog(spark, tmp_path)


def _crash(*_args, **_kwargs):
    raise InterruptedError("made-up crash")


def test_default_trigger_configs():
    assert Pace() == Pace(timedelta(seconds=5), 5000)
    assert INGEST_TRIGGER.interval == timedelta(seconds=30)


@pytest.mark.parametrize("keyed", [False, True])
def test_ingest_is_exactly_once_on_crash_before_or_after_commit(
    spark, tmp_path, log, monkeypatch, keyed
):
    table = make_table(spark, tmp_path / "table", keyed)
    log.add((0, 0, {"id": "a"}), (0, 1, b"not json"), (0, 2, {"id": "b"}))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "commit", _crash)
        log.drain(table)
    assert table.current_version is None
    with pytest.raises(StreamingQueryException):
        log.drain(table, after_batch=_crash)
    maintenance.compact(table, full=True)
    maintenance.expire_versions(table)

    query = log.drain(table)
    log.drain(table)
    assert (table.current_version, table.ledger.progress) == (2, {query.id: 0})
    assert_rows_equal(table.read().select("id"), [("a",), ("b",)])


def test_upsert_keeps_highest_log_position_across_batches(spark, tmp_path, log):
    table = make_table(spark, tmp_path / "table", keyed=True)
    log.add(*((0, 50 + n, {"id": str(n), "part": "first"}) for n in range(12)))
    log.drain(table)
    maintenance.compact(table, full=True)
    log.add(
        (1, 3, {"id": "0", "part": "second"}), (1, 51, {"id": "1", "part": "second"})
    )
    log.drain(table)
    assert_rows_equal(
        table.read().filter("id IN ('0', '1')"),
        [("0", "first", None), ("1", "second", None)],
    )
    assert_rows_equal(table.read(where={"part": "second"}), [("1", "second", None)])
    assert_rows_equal(table.read(where={"id": "0"}), [("0", "first", None)])
    assert_rows_equal(
        table.changes(2, 3).select("row_kind", "id"), [("-U", "1"), ("+U", "1")]
    )


def test_max_rows_limits_commit_size(spark, tmp_path, log):
    table = make_table(spark, tmp_path / "table")
    log.add(*((0, offset, {"amount": offset}) for offset in range(5)))
    log.drain(table, Pace(max_rows=2, drain=True))
    commit_sizes = [version.added_rows for version in table.ledger.versions]
    assert max(commit_sizes) <= 2 and sum(commit_sizes) == 5


def test_default_max_rows_applies_to_single_large_file(
    spark, tmp_path, larger_sample_dir
):
    table = trades.append_table(spark, str(tmp_path / "table"), layout=[])
    log = open_message_log(larger_sample_dir)
    wait_for(
        start_ingest(Feed(log), table, str(tmp_path / "checkpoint"), Pace(drain=True))
    )
    commit_sizes = [version.added_rows for version in table.ledger.versions]
    assert (
        max(commit_sizes) == 5000
        and sum(commit_sizes)
        == decode(log.read(spark, "trades"), trades.TRADE_TYPES).count()
        > 50_000
    )


@pytest.mark.parametrize(("keyed", "new_limit"), [(False, 4), (False, None), (True, 3)])
def test_ingest_is_exactly_once_on_mid_file_crash(spark, tmp_path, keyed, new_limit):
    table = make_table(spark, tmp_path / "table", keyed)
    checkpoint = str(tmp_path / "checkpoint")
    source = Feed(FileLog(str(tmp_path / "log")))
    entries = [(n % 2, n // 2, {"id": str(n % 7), "amount": n}) for n in range(10)]
    source.log.append(messages(spark, entries).coalesce(1), "one-file")
    with pytest.raises(StreamingQueryException):
        wait_for(
            start_ingest(
                source,
                table,
                checkpoint,
                Pace(max_rows=3, drain=True),
                after_batch=_crash,
            )
        )
    assert table.read().count() == 3
    wait_for(
        start_ingest(source, table, checkpoint, Pace(max_rows=new_limit, drain=True))
    )
    assert_rows_equal(table.read().select("amount"), zip(range(3 if keyed else 0, 10)))


@pytest.mark.parametrize("keyed", [False, True])
def test_repair_is_idempotent_and_stream_resumes(spark, tmp_path, log, keyed):
    schema = "id string, log_partition bigint, log_offset bigint"
    table = Table.create(
        spark, str(tmp_path / "table"), schema, key=["id"] if keyed else []
    )
    for entries in [(0, 1, {"id": "a"}), (0, 9, {"id": "b"})], [
        (1, 2, {"id": "a"}),
        (1, 3, {"id": "b"}),
    ]:
        log.add(*entries)
        log.drain(table)
    table.rollback(1)
    assert repair(log.feed, table).added_rows == (1 if keyed else 2)
    assert repair(log.feed, table) is None
    log.add((2, 0, {"id": "a"}))
    log.drain(table)
    superseded_rows = [] if keyed else [("a", 0, 1), ("b", 1, 3), ("a", 2, 0)]
    assert_rows_equal(table.read(), [("a", 1, 2), ("b", 0, 9), *superseded_rows])


def test_trade_ingest_reregisters_tables_missing_from_catalog(spark, tmp_path, log):
    paths = str(tmp_path / "append"), str(tmp_path / "keyed"), log.checkpoint
    for offset, price in enumerate([1500, 1550]):
        log.add((0, offset, {"trade_id": "a", "symbol": "S", "price": price}))
        with scratch_database(spark) as (catalog, database):
            wait_for(
                *start_trade_ingest(
                    catalog, Feed(log.feed.log), *paths, database, DRAIN_TRIGGER
                ).queries
            )
            assert spark.table(f"{database}.all_trades").count() == offset + 1
            assert_rows_equal(
                spark.sql(f"SELECT price FROM {database}.current_trades"),
                [(float(price),)],
            )


def test_end_to_end_pipeline_reads_each_message_once(spark, odd_dir, monkeypatch):
    input_row_counts = []

    def wait_and_count(*queries):
        wait_for(*queries)
        input_row_counts.extend(
            progress.numInputRows
            for query in queries
            for progress in query.recentProgress
        )

    monkeypatch.setattr("tickmere.plans.ingest.wait_for", wait_and_count)
    summary = publish_ingest_summarize(spark, odd_dir).collect()
    assert (
        sum(input_row_counts)
        == sum(row.trades for row in summary if row.table_kind == "append")
        > 0
    )


@pytest.mark.parametrize("max_rows", [None, 4])
def test_shared_stream_recovers_from_crash_between_table_commits(
    spark, tmp_path, max_rows
):
    append_table, keyed_table = tables = [
        make_table(spark, tmp_path / "append"),
        make_table(spark, tmp_path / "keyed", keyed=True),
    ]
    rows = [
        ("a", "p", 1),
        ("a", "p", 1),
        (None, "p", 2),
        ("", "", 3),
        ("a", None, None),
        (None, None, None),
    ]
    # The malformed and null messages are synthetic test data.
    payloads = [
        b"not json",
        None,
        *(dict(zip(append_table.columns, row)) for row in rows),
    ]
    source = Feed(FileLog(str(tmp_path / "log")))
    checkpoint = str(tmp_path / "checkpoint")
    source.log.append(
        messages(spark, [(0, *entry) for entry in enumerate(payloads)]).coalesce(1),
        "one-file",
    )
    trigger = Pace(max_rows=max_rows, drain=True)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())

    with pytest.raises(StreamingQueryException):
        wait_for(start_ingest(source, tables, checkpoint, trigger, after_batch=_crash))
    assert (append_table.current_version, keyed_table.current_version) == (1, None)
    wait_for(start_ingest(source, tables, checkpoint, trigger))
    assert_rows_equal(append_table.read(), rows)
    assert_rows_equal(keyed_table.read(), [("", "", 3), ("a", None, None)])
    assert (
        append_table.current_version
        == keyed_table.current_version
        == (2 if max_rows else 1)
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids

    keyed_table.add_column("note", "string")
    with pytest.raises(ValueError, match="same message fields"):
        start_ingest(source, tables, checkpoint, trigger)


@pytest.mark.parametrize("one_stream", [False, True])
def test_restart_from_checkpoint_rejects_changed_stream_count(
    spark, tmp_path, log, one_stream
):
    paths = str(tmp_path / "append"), str(tmp_path / "keyed"), log.checkpoint
    with scratch_database(spark) as (catalog, database):
        ingest = start_trade_ingest(
            catalog, log.feed, *paths, database, DRAIN_TRIGGER, one_stream
        )
        wait_for(*ingest.queries)
        assert ingest.append.current_version is ingest.keyed.current_version is None
        with pytest.raises(ValueError, match="store the log twice"):
            start_trade_ingest(
                catalog, log.feed, *paths, database, DRAIN_TRIGGER, not one_stream
            )


def test_consumer_group_offsets_apply_only_on_first_start(spark, tmp_path, log):
    table = make_table(spark, tmp_path / "table")
    offsets_table = Table.create(spark, str(tmp_path / "offsets"), OFFSETS_SCHEMA)

    def ingest_from_offset(next_offset):
        offsets_df = make_df(
            spark,
            (1, "readers", "trades", 0, next_offset, NOON),
            columns=OFFSETS_SCHEMA,
        )
        wait_for(
            start_ingest_from(
                log.feed,
                offsets_df,
                table,
                offsets_table,
                "readers",
                log.checkpoint,
                DRAIN_TRIGGER,
            )
        )

    log.add(
        (0, 4, {"id": "read before"}),
        (0, 5, {"id": "a"}),
        (1, 0, {"id": "b"}),
        (1, 7, b"broken"),
    )
    ingest_from_offset(5)
    log.add((0, 6, {"id": "c"}))
    ingest_from_offset(1000)
    assert_rows_equal(table.read().select("id"), [("a",), ("b",), ("c",)])
    assert_rows_equal(
        get_committed_offsets(offsets_table.read()),
        [("readers", "trades", 0, 7), ("readers", "trades", 1, 8)],
    )


def test_changelog_stream_emits_each_change_once_after_restart(
    spark, tmp_path, monkeypatch
):
    rows = [
        ("a", "p", 1, date(2025, 3, 3)),
        ("a", "p", 2, date(2025, 3, 4)),
        ("a", "p", 3, date(2025, 3, 4)),
    ]
    replay = Replay(
        make_df(spark, *rows, columns=f"{DEFAULT_SCHEMA}, day date"), F.unix_date("day")
    )
    replay.deliver()
    changelog = Changelog(
        make_table(spark, tmp_path / "table", keyed=True), str(tmp_path / "changes")
    )

    def run_stream():
        wait_for(
            start_daily_changelog(
                replay.stream(),
                "day",
                ["amount"],
                changelog,
                str(tmp_path / "run"),
                DRAIN_TRIGGER,
            )
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("tickmere.tables.derived.tidy", _crash)
        run_stream()
    run_stream()
    assert_rows_equal(
        changelog.table.read().select("row_kind", "amount"),
        [("+I", 1), ("-U", 1), ("+U", 3)],
    )


@pytest.mark.parametrize(
    ("mode", "counts"),
    [("start_corrected", [(0, 3), (1, 2)]), ("start_final", [(0, 2)])],
)
def test_late_events_update_window_until_finalized(spark, tmp_path, log, mode, counts):
    fields = {"at": "timestamp_ntz", "part": "string"}
    windows = WindowMetrics(
        log.feed, fields, "minute", ["part"], [Metric("n", "count")]
    )
    start = datetime(2025, 3, 9, 2, 30)
    for offset, seconds in enumerate([10, 64, 20, 66, 30]):
        log.add((0, offset, {"at": (start + timedelta(seconds=seconds)).isoformat()}))
        table, query = getattr(windows, mode)(
            spark, str(tmp_path / "minutes"), log.checkpoint, DRAIN_TRIGGER
        )
        wait_for(query)
        assert not query.lastProgress.stateOperators
    assert_rows_equal(
        windows.read(table),
        [(start + timedelta(minutes=minute), None, count) for minute, count in counts],
    )


def test_window_closed_before_crash_is_emitted_on_restart(
    spark, tmp_path, log, monkeypatch
):
    windows = WindowMetrics(
        log.feed, {"at": "timestamp_ntz"}, "minute", [], [Metric("n", "count")]
    )
    log.add(
        *(
            (0, minute, {"at": (NOON + timedelta(minutes=minute)).isoformat()})
            for minute in (0, 2)
        )
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableSink, "__call__", _crash)
        wait_for(
            windows.start_final(
                spark, str(tmp_path / "minutes"), log.checkpoint, DRAIN_TRIGGER
            )[1]
        )
    table, query = windows.start_final(
        spark, str(tmp_path / "minutes"), log.checkpoint, DRAIN_TRIGGER
    )
    wait_for(query)
    assert_rows_equal(windows.read(table), [(NOON, 1)])


def test_publish_continues_offsets_preserves_key_order_and_is_idempotent(
    spark, tmp_path
):
    target_log = FileLog(str(tmp_path / "log"))

    def publish_rows(batch_id, *rows):
        return publish(
            make_df(spark, *rows),
            target_log,
            "events",
            batch_id,
            "id",
            ["amount"],
            ["amount"],
            partitions=3,
        )

    scratch_root = storage.create_scratch_folder(spark, "probe").rpartition("/")[0]
    entries_before = storage.list_names(spark, scratch_root)
    assert publish_rows("first", ("k", "p", 2), ("k", "p", 1))
    assert storage.list_names(spark, scratch_root) == entries_before
    assert not publish_rows("first", ("k", "p", 2), ("k", "p", 1))
    assert publish_rows("second", ("k", "p", 0))
    published_df = decode(
        target_log.read(spark, "events"), {"amount": "int"}, keep=POSITION_COLUMNS
    )
    assert_rows_equal(
        published_df.select("log_offset", "amount"), [(0, 1), (1, 2), (2, 0)]
    )
    with pytest.raises(ValueError, match="cannot name a segment"):
        publish_rows("../outside")


def test_converts_kafka_records_to_messages(spark):
    kafka_df = spark.sql(
        "SELECT binary(NULL) AS key, X'7B7D' AS value, 'trades' AS topic, 3 AS partition, 9L AS offset, "
        "TIMESTAMP '2025-03-03 12:00:00Z' AS timestamp, 0 AS timestampType"
    )
    expected_df = messages(spark, [(3, 9, {})])
    assert from_kafka_records(kafka_df).dtypes == expected_df.dtypes
    assert_rows_equal(
        from_kafka_records(kafka_df), [("trades", 3, 9, NOON, None, b"{}")]
    )
