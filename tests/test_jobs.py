"""Test every built-in job against its reference SQL, and check invariants for columns that SQL cannot compute."""

from __future__ import annotations

import functools
import json
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from tests import odd_datasets
from tests.compare import assert_matches_sql, assert_rows_equal, connect
from tests.support import files_read, get_formatted_plan
from tickmere import plans
from tickmere.plans.sql_parts import TRADE_SELECT_LIST, latest_writes_sql
from tickmere.trades import TRADE_COLUMNS

JOBS = plans.discover_jobs()
JOBS_WITH_SQL = sorted(
    name for name, job in JOBS.items() if plans.get_reference_sql(job)
)
# Columns that depend on hashing or file layout. Separate tests below check their invariants.
COLUMNS_NOT_IN_SQL = {
    "bucket_stats": ["record_count", "file_count"],
    "bucketed_write": ["bucket_no"],
    "commit_file_stats": ["added_files", "added_bytes"],
    "compact_files": ["file_count"],
    "keyed_table_report": ["stored_rows", "file_count"],
    "microbatch_commits": ["commits"],
    "partition_stats": ["file_count", "total_bytes"],
    "publish_keyed_json": ["log_partition", "log_offset", "msg_value"],
    "repartition_and_swap": ["bucket_no"],
    "version_report": ["added_files"],
}


@pytest.fixture(scope="module")
def result(spark, sample_dir, odd_dir, request):
    """Yield a function that returns a job's result on the sample or edge-case dataset.

    Results are cached. Small jobs mostly wait, so those needed by the selected tests run four at a time.
    """
    data_dirs = {"sample_dir": sample_dir, "odd_dir": odd_dir}
    pool = ThreadPoolExecutor(4)
    submit_job = functools.cache(
        lambda name, data: pool.submit(JOBS[name], spark, data_dirs[data])
    )
    for test in request.session.items:
        if getattr(test, "function", None) is test_job_matches_its_sql:
            submit_job(test.callspec.params["name"], test.callspec.params["data"])
    yield lambda name, data="sample_dir": submit_job(name, data).result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_sql(result, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(
        result(name, data),
        plans.get_reference_sql(JOBS[name]),
        data_dir,
        COLUMNS_NOT_IN_SQL.get(name, ()),
    )


@pytest.mark.parametrize(
    "name",
    [
        "catalog_expired_files",
        "catch_up_loads",
        "dashboard_refresh",
        "delete_trades",
        "expire_versions",
        "incremental_symbol_summary",
        "json_glob_scan",
        "keyed_table_report",
        "lineage_report",
        "publish_ingest_summarize",
        "repair_from_log",
        "stream_with_maintenance",
        "table_row_counts",
    ],
)
def test_job_matches_its_sql_on_empty_data(spark, tmp_path, name):
    odd_datasets.write(tmp_path, empty=True)
    assert_matches_sql(
        JOBS[name](spark, str(tmp_path)),
        plans.get_reference_sql(JOBS[name]),
        tmp_path,
        COLUMNS_NOT_IN_SQL.get(name, ()),
    )


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_cross_join_or_row_wise_python_udf(result, name):
    plan = get_formatted_plan(result(name))
    assert not any(
        operator in plan
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("filter_range", "GreaterThan(price,1000.0)"),
        ("filter_conjunction", "GreaterThan(price,1000.0)"),
        ("filter_like_prefix", "StringStartsWith(trade_id,drill-)"),
        ("decode_json", "EqualTo(topic,trades)"),
    ],
)
def test_filters_are_pushed_down(result, name, pushed):
    assert pushed in get_formatted_plan(result(name))


def test_symbol_filters_read_one_partition(result):
    assert files_read(result("filter_partition")) == 1
    assert files_read(result("filter_partition_keyed")) == 1


def test_reports_are_sorted(result):
    trade_counts = [row.trades for row in result("symbol_summary").collect()]
    assert trade_counts == sorted(trade_counts, reverse=True)
    versions = result("version_report").collect()
    assert [row.version_no for row in versions] == list(range(len(versions), 0, -1))
    assert all(row.added_files >= 1 for row in versions)


@pytest.mark.parametrize("name", ["bucketed_write", "repartition_and_swap"])
def test_buckets_are_keyed_by_trade_id_and_balanced(result, name):
    assignments = (
        result(name)
        .filter("trade_id IS NOT NULL")
        .select("trade_id", "bucket_no")
        .distinct()
        .collect()
    )
    assert len({row.trade_id for row in assignments}) == len(assignments)
    bucket_sizes = Counter(row.bucket_no for row in assignments)
    assert sorted(bucket_sizes) == list(range(16))
    assert all(
        0.03 <= size / len(assignments) <= 0.10 for size in bucket_sizes.values()
    )


def test_compaction_leaves_one_file_per_symbol(result):
    file_counts = {
        (row.stage, row.symbol): row.file_count
        for row in result("compact_files").collect()
    }
    assert {count for (stage, _), count in file_counts.items() if stage == "after"} == {
        1
    }
    assert file_counts["before", "VEXQUOR"] == 7


def test_file_counts_and_sizes_are_plausible(result):
    assert (
        result("partition_stats")
        .filter("file_count NOT IN (1, 2) OR total_bytes < 1")
        .isEmpty()
    )
    assert (
        result("commit_file_stats")
        .filter("added_files != partition_count OR added_bytes < 1")
        .isEmpty()
    )
    bucket_stats_df = result("bucket_stats")
    assert bucket_stats_df.filter("(record_count > 0) != (file_count > 0)").isEmpty()
    totals_df = bucket_stats_df.groupBy("symbol", "partition_rows").agg(
        F.sum("record_count").alias("rows")
    )
    assert totals_df.filter("rows != partition_rows").isEmpty()


def test_file_stats_match_parquet_files(result):
    rows_per_kind = Counter()
    with connect(".") as conn:
        for row in result("file_stats").collect():
            path = unquote(urlparse(row.file_path).path)
            assert Path(path).stat().st_size == row.file_size_in_bytes
            assert conn.execute(
                "SELECT count(*) FROM read_parquet(?)", [path]
            ).fetchone() == (row.record_count,)
            rows_per_kind[row.table_kind] += row.record_count
    assert rows_per_kind == {
        row.table_kind: row.row_count for row in result("table_row_counts").collect()
    }


def test_bucket_glob_returns_bucket_zero_rows_from_each_upsert(
    spark, result, sample_dir
):
    upsert_queries = (
        latest_writes_sql(f"load_date {operator} DATE '2025-03-07'")
        for operator in ("<", ">=")
    )
    with connect(sample_dir) as conn:
        written_rows = conn.sql(
            " UNION ALL ".join(
                f"SELECT {TRADE_SELECT_LIST} FROM {query}" for query in upsert_queries
            )
        ).fetchall()
    actual_df = result("bucket_glob_scan")
    assert_rows_equal(
        actual_df,
        spark.createDataFrame(written_rows, actual_df.schema)
        .filter("pmod(xxhash64(trade_id), 8) = 0")
        .collect(),
    )


def test_published_messages_are_plain_json_without_offset_gaps(result):
    offsets_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for row in result("publish_keyed_json").collect():
        trade_values = (row.trade_id, row.symbol, row.price, row.volume, row.time_text)
        assert json.loads(row.msg_value) == dict(zip(TRADE_COLUMNS, trade_values))
        offsets_by_partition[row.log_partition].append(row.log_offset)
        partitions_by_key[row.msg_key].add(row.log_partition)
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert all(
        len(partitions) == 1
        for key, partitions in partitions_by_key.items()
        if key is not None
    )


def test_batch_limit_increases_commit_count(result):
    commits = dict(
        result("microbatch_commits").select("run_name", "commits").distinct().collect()
    )
    assert commits["limited"] > commits["unlimited"] == 1


def test_keyed_report_distinguishes_stored_and_current_rows(result):
    rows = result("keyed_table_report").filter("report != 'schema'").collect()
    assert all(row.stored_rows >= row.row_count and row.file_count >= 1 for row in rows)
    has_superseded_rows = {
        row.version_no: row.stored_rows > row.row_count
        for row in rows
        if row.report == "version"
    }
    assert has_superseded_rows == {1: False, 2: True, 3: False, 4: True}


def test_closed_windows_are_independent_of_segment_count(spark, result, sample_dir):
    assert_rows_equal(
        JOBS["stream_closed_windows"](spark, sample_dir, 30),
        result("stream_closed_windows").collect(),
    )
