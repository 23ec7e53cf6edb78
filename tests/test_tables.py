"""Tests for writes, reads, time travel and rollback on append and keyed tables."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.support import (
    BY_ID,
    BY_PART,
    DEFAULT_SCHEMA,
    NOON,
    data_files,
    files_read,
    make_df,
    insert,
    make_table,
    count_scanned_rows,
    count_shuffled_rows,
)
from tickmere.session import run_concurrently, create_isolated_session
from tickmere.tables import (
    ConflictError,
    NoSuchVersion,
    PartitionField,
    Table,
    inspection,
    maintenance,
)
from tickmere.tables.loading import insert_manual_entries, load_daily
from tickmere.tables.naming import view_sql
from tickmere.tables.rewriting import delete

EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "007",
    "7",
    "1e3",
    "NaN",
    "2025-03-03",
    "a/b",
    "..",
    "x=y",
    "*",
]
EDGE_CASE_VALUES += [
    "null",
    "%41",
    "+",
    "~",
    "~~",
    "Ö",
    "Ö",
    "\n",
    "\x00",
    "__HIVE_DEFAULT_PARTITION__",
]


@pytest.mark.parametrize(
    "values",
    [EDGE_CASE_VALUES, ["007", "8"], [None], ["a", "L" * 300, "L" * 301, "Ö" * 50]],
)
def test_partition_values_round_trip(spark, tmp_path, values):
    table = make_table(spark, tmp_path / "a [b] c%20")
    rows = [("id", value, index) for index, value in enumerate(values)]
    insert(table, *rows)
    assert_rows_equal(table.read(), rows)
    assert_rows_equal(spark.sql(view_sql(table.path, table.ledger)), rows)
    for row in rows:
        assert_rows_equal(table.read(where={"part": row[1]}), [row])


def test_long_partition_values_use_separate_files_and_allow_pruning(spark, tmp_path):
    table = make_table(spark, tmp_path)
    long_values = ["東" * 12, "京" * 12]
    insert(table, *(("id", value, 0) for value in [*long_values, "a", "b", "c", None]))
    assert_rows_equal(inspection.files(table).select("record_count"), [(1,)] * 6)
    assert files_read(table.read(where={"part": long_values[0]})) == 1
    view_df = spark.sql(view_sql(table.path, table.head))
    assert files_read(view_df.filter("part = 'a'")) == 1 + len(long_values)
    assert count_scanned_rows(view_df.filter("part = 'a'")) == 1


def test_upsert_supports_complex_types_and_special_column_names(spark, tmp_path):
    schema = "`the.id` bigint, day date, tags array<string>, `a b` map<string,int>, s struct<`x y`:decimal(9,2)>"
    table = Table.create(
        spark, str(tmp_path), schema, [PartitionField("day")], ["the.id"]
    )
    old_row = (1, None, [], {}, None)
    new_row = (1, date(2025, 3, 3), ["a", None], {"k": 1}, (Decimal("1.50"),))
    for row in (old_row, new_row):
        table.insert(spark.createDataFrame([row], schema))
    assert_rows_equal(
        table.read(where={"the.id": 1, "day": date(2025, 3, 3)}), [new_row]
    )


def test_filters_prune_partitions_and_buckets(spark, tmp_path):
    table = make_table(spark, tmp_path, keyed=True)
    insert(
        table, *((f"id{number}", "ab/"[number % 3], number) for number in range(120))
    )
    assert files_read(table.read()) == 12
    assert files_read(table.read().filter("part = '/'")) == 4
    assert files_read(table.read(where={"id": "id5"})) == 3
    assert len(table.read(where={"id": "id5", "part": "/"}).inputFiles()) == 1
    assert table.read(where={"part": "absent"}).isEmpty()
    assert inspection.read_raw_files(table, {BY_PART: "/"}).count() == 40


def test_upsert_replaces_entire_row_across_partitions(spark, tmp_path):
    table = make_table(spark, tmp_path, keyed=True)
    insert(table, ("k", "a", 1), ("", "a", 2), ("other", "a", 3))
    version = insert(
        table,
        ("k", "c", 5),
        ("k", "b", 9),
        (None, "a", 1),
        (None, "b", 2),
        order_by=["amount"],
    )
    assert (version.added_rows, version.skipped_rows) == (1, 2)
    insert(table, ("other", None, None))
    assert_rows_equal(
        table.read(), [("k", "b", 9), ("", "a", 2), ("other", None, None)]
    )
    assert_rows_equal(table.read(where={"part": "a"}), [("", "a", 2)])
    assert_rows_equal(table.read(where={"id": "k", "part": "a"}), [])


def test_small_upsert_merges_without_shuffling_table(spark, tmp_path):
    table = make_table(spark, tmp_path, keyed=True)
    table.insert(
        spark.range(5000).selectExpr("string(id) AS id", "'a' AS part", "0 AS amount")
    )
    merged_df = table.merge(
        make_df(spark, ("1", "a", 0), ("2", "b", 0), ("new", "a", 1))
    )
    assert count_shuffled_rows(merged_df) == count_shuffled_rows(table.read()) == 0
    assert count_shuffled_rows(table.changes(1, 2)) <= 5
    expected_counts = [
        ("untouched", 4998),
        ("unchanged", 1),
        ("updated", 1),
        ("inserted", 1),
    ]
    assert_rows_equal(merged_df.groupBy("outcome").count(), expected_counts)


def test_small_changeset_scans_fraction_of_large_table(spark, tmp_path):
    table = make_table(spark, tmp_path, keyed=True)
    table.insert(
        spark.range(600_000).selectExpr(
            "string(id) AS id", "'a' AS part", "0 AS amount"
        )
    )
    keys = [str(key) for key in range(7, 600_000, 60_001)]
    insert(table, *((key, "b", 1) for key in keys))
    changes_df = table.changes(1, 2)
    assert count_scanned_rows(changes_df) < 30_000
    assert_rows_equal(
        changes_df,
        [row for key in keys for row in [("-U", key, "a", 0), ("+U", key, "b", 1)]],
    )


def test_changeset_above_broadcast_threshold_scans_and_shuffles_each_row_once(
    spark, tmp_path
):
    table = make_table(spark, tmp_path, keyed=True)
    table.insert(
        spark.range(5000).selectExpr("string(id) AS id", "'a' AS part", "0 AS amount")
    )
    table.insert(
        spark.range(4800, 5300).selectExpr(
            "string(id) AS id", "'a' AS part", "id % 2 AS amount"
        )
    )
    no_broadcast_table = Table(
        create_isolated_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}),
        table.path,
    )
    assert (
        count_scanned_rows(no_broadcast_table.changes(1, 2))
        == count_shuffled_rows(no_broadcast_table.changes(1, 2))
        == 5500
    )
    assert count_shuffled_rows(table.changes(1, 2)) <= 700
    assert_rows_equal(no_broadcast_table.changes(1, 2), table.changes(1, 2).collect())


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_large_changeset_handles_nulls_duplicates_and_empty_loads(
    spark, tmp_path, broadcast_limit
):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    )
    table = make_table(session, tmp_path, key=["id", "part"])
    filler_rows = [(str(number), "filler", 0) for number in range(2000)]
    insert(table, *filler_rows, ("a", None, 1), (None, "p", None), ("", "", 1))
    insert(table, ("a", None, 2))
    insert(table)
    new_rows = [
        ("a", None, None),
        (None, "p", None),
        (None, None, 9),
        ("", None, 1),
        ("", None, 1),
    ]
    insert(table, *filler_rows[:300], *new_rows)
    assert_rows_equal(table.changes(2, 3), [])
    assert_rows_equal(
        table.changes(3, 4),
        [("-U", "a", None, 2), ("+U", "a", None, None), ("+I", "", None, 1)],
    )
    assert_rows_equal(
        table.changes(4, 1),
        [("-U", "a", None, None), ("+U", "a", None, 1), ("-D", "", None, 1)],
    )


def test_readers_see_only_committed_loads(spark, tmp_path):
    table = make_table(spark, tmp_path)
    assert_rows_equal(table.read(), [])
    insert(table, ("a", "p", 1))
    files_before = data_files(table)
    snapshot_df = table.read()
    (staged_load,) = table.stage(make_df(spark, ("b", "p", 2)))
    # Simulate a truncated file left by a crashed writer.
    (tmp_path / "data" / "cut-off.parquet").write_bytes(b"PAR1")
    assert_rows_equal(Table.open(spark, str(tmp_path)).read(), [("a", "p", 1)])
    table.commit(staged_load)
    assert_rows_equal(snapshot_df, [("a", "p", 1)])
    assert table.read().count() == 2
    assert files_before.items() <= data_files(table).items()
    with pytest.raises(ConflictError):
        table.commit(staged_load)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = make_table(spark, tmp_path)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        table.insert(
            spark.range(9).selectExpr(
                "'a' AS id", "'p' AS part", "if(id = 8, 'x', '1') AS amount"
            )
        )
    with pytest.raises(ValueError, match="load number"):
        table.stage(
            make_df(spark, ("a", "p", 1), ("b", "p", None)),
            load_no=F.col("amount"),
            load_count=2,
        )
    assert table.current_version is None


def test_rollback_is_metadata_only_and_never_reuses_version_numbers(spark, tmp_path):
    table = make_table(spark, tmp_path)
    for hour in range(3):
        insert(table, ("a", "p", hour), at=NOON + timedelta(hours=hour))
    files_before = data_files(table)
    table.rollback(table.version_at(NOON + timedelta(minutes=59)))
    assert data_files(table) == files_before
    assert insert(table, ("a", "p", 9), at=NOON + timedelta(hours=5)).number == 4
    assert [entry.version_no for entry in table.ledger.history] == [1, 2, 3, 1, 4]
    assert_rows_equal(table.read().select("amount"), [(0,), (9,)])
    assert table.read(version=3).count() == 3
    assert table.version_at(NOON + timedelta(hours=4)) == table.version_at(NOON) == 1
    for invalid_call in (
        partial(table.rollback, 5),
        partial(table.read, 0),
        partial(table.version_at, datetime.min),
    ):
        with pytest.raises(NoSuchVersion):
            invalid_call()


def test_concurrent_writers_all_commit(spark, tmp_path):
    make_table(spark, tmp_path)
    rows = [("a", "p", number) for number in range(5)]
    run_concurrently(
        spark, *(partial(insert, Table.open(spark, str(tmp_path)), row) for row in rows)
    )
    assert_rows_equal(Table.open(spark, str(tmp_path)).read(), rows)


def test_load_daily_is_idempotent(spark, tmp_path):
    table = make_table(spark, tmp_path)
    daily_df = make_df(
        spark,
        *(("a", "p", day, date(2025, 3, day)) for day in (5, 3, 8)),
        columns=f"{DEFAULT_SCHEMA}, day date",
    )
    assert len(load_daily(table, daily_df.filter("amount < 8"), "day")) == 2
    assert [
        v.committed_at for v in load_daily(table, daily_df, "day", backdated=True)
    ] == [datetime(2025, 3, 9)]
    assert load_daily(table, daily_df, "day") == []
    assert_rows_equal(
        table.read(provenance=["version_no"]).select("amount", "version_no"),
        [(3, 1), (5, 2), (8, 3)],
    )


def test_manual_entries_are_inserted_or_rejected(spark, tmp_path):
    table = make_table(spark, tmp_path / "table")
    rejects_table = Table.create(
        spark, str(tmp_path / "rejects"), "no int, typed string, bad_column string"
    )
    raw_rows = [
        (index, "a", "p", text) for index, text in enumerate([" +5 ", None, "5.0", ""])
    ]
    entries_df = make_df(
        spark, *raw_rows, columns="no int, id string, part string, typed string"
    )
    insert_manual_entries(table, rejects_table, entries_df, {"amount": "typed"})
    assert table.current_version == 1
    assert_rows_equal(table.read(), [("a", "p", 5), ("a", "p", None)])
    assert_rows_equal(rejects_table.read(), [(2, "5.0", "amount"), (3, "", "amount")])


def _net_changes(before: dict, after: dict) -> list[tuple]:
    retractions = [
        ("-U" if key in after else "-D", *row)
        for key, row in before.items()
        if after.get(key) != row
    ]
    return retractions + [
        ("+U" if key in before else "+I", *row)
        for key, row in after.items()
        if before.get(key) != row
    ]


@pytest.mark.parametrize("seed", range(3))
def test_keyed_table_matches_reference_model_under_random_operations(
    spark, tmp_path, seed
):
    rng = random.Random(seed)
    table = make_table(spark, tmp_path, keyed=True, layout=[BY_ID])
    state_by_version: dict[int | None, dict] = {None: {}}
    for operation in [
        "upsert",
        *rng.choices(
            ["upsert", "compact", "merge", "rollback", "expire"], [6, 1, 2, 2, 1], k=11
        ),
    ]:
        state = dict(state_by_version[table.current_version])
        if operation == "upsert":
            keys = rng.sample(range(30), rng.choice([0, 2, 25]))
            rows = [
                (str(key), rng.choice(["a", "b", None]), rng.choice([1, None]))
                for key in keys
            ]
            insert(table, *rows)
            state |= {row[0]: row for row in rows}
        elif operation == "compact":
            maintenance.compact(table, full=True)
        elif operation == "merge":
            maintenance.merge_small_loads(table, max_loads=2)
        elif operation == "rollback":
            table.rollback(rng.choice(table.ledger.versions).number)
        else:
            maintenance.expire_versions(
                table, rng.choice(table.ledger.versions).committed_at
            )
        state = state_by_version.setdefault(table.current_version, state)

        assert_rows_equal(table.read(), state.values())
        assert_rows_equal(
            table.read(where={"part": "a"}),
            [row for row in state.values() if row[1] == "a"],
        )
        start, end = (rng.choice(table.ledger.versions).number for _ in range(2))
        assert_rows_equal(
            table.changes(start, end),
            _net_changes(state_by_version[start], state_by_version[end]),
        )
    retained_rows = [
        (v.number, *row)
        for v in table.ledger.versions
        for row in state_by_version[v.number].values()
    ]
    assert_rows_equal(table.read_versions(table.columns), retained_rows)
    amounts = {
        v.number: [row[2] or 0 for row in state_by_version[v.number].values()]
        for v in table.ledger.versions
    }
    expected_totals = [
        (version, len(values), sum(values) or None)
        for version, values in amounts.items()
        if values
    ]
    assert_rows_equal(
        table.version_totals("rows", {"total": "amount"}), expected_totals
    )


@pytest.mark.parametrize("keyed", [False, True])
def test_version_totals_match_per_version_aggregates(spark, tmp_path, keyed):
    table = make_table(spark, tmp_path, keyed)
    assert table.version_totals("rows").collect() == []
    insert(table, ("a", "p", 1), ("b", "q", 2), ("c", None, 4))
    insert(table, ("a", "q", 8), ("d", "q", 16))
    delete(table, "id = 'b'")
    maintenance.compact(table, full=True)
    table.rollback(1)
    insert(table, ("c", "p", None), ("e", "p", 2**31 - 1))
    table.rename_column("amount", "size")
    expected_totals = [
        (version, *table.read(version).selectExpr("count(*)", "sum(size)").first())
        for version in range(1, 6)
    ]
    assert_rows_equal(table.version_totals("rows", {"total": "size"}), expected_totals)
