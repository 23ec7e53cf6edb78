"""Test ordering, offset, chart and timestamp helpers, mostly against simple single-task equivalents."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.support import make_df, make_table, count_shuffled_rows
from tickmere.functions import clock
from tickmere.operators.charts import Metric, build_dashboard
from tickmere.operators.keyed import get_latest_per_key
from tickmere.operators.offsets import compute_consumer_lag
from tickmere.operators.ordering import (
    aggregate_preceding,
    with_row_number,
    sort_with_salting,
)
from tickmere.plans.messages import CONSUMER_LAG_SQL
from tickmere.sources.datasets import read_dataset


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows on one hot key and some null keys. Positions have gaps and both signs."""
    group_expr = (
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 50) END AS g"
    )
    return spark.range(0, 30_000, 1, 8).selectExpr(
        group_expr, "id * 3 - 500 AS position", "nullif(hash(id) % 9, 0) AS v"
    )


def test_with_row_number_matches_window_function(skewed):
    order_by = [F.desc("v"), "position"]
    expected_df = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy("g").orderBy(*order_by))
    )
    assert_rows_equal(
        with_row_number(skewed, ["g"], order_by, "n"), expected_df.collect()
    )


@pytest.mark.parametrize("aggregate", [F.sum, F.max])
def test_running_aggregates_match_window_function(skewed, aggregate):
    preceding_window = (
        Window.partitionBy("g")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = aggregate_preceding(
        skewed, ["g"], "position", aggregate, {"before": "v"}, positions_per_piece=256
    )
    assert_rows_equal(
        actual_df,
        skewed.withColumn("before", aggregate("v").over(preceding_window)).collect(),
    )


def test_salted_sort_spreads_equal_keys_across_partitions(spark):
    single_key_df = spark.range(0, 80_000, 1, 8).selectExpr(
        "'same' AS k", "md5(string(id)) AS filler"
    )
    partition_stats_df = (
        sort_with_salting(single_key_df, ["k"])
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("filler"))
    )
    assert max(row[1] for row in partition_stats_df.collect()) <= 30_000


def test_hot_key_deduplication_shuffles_one_row_per_task(skewed):
    assert (
        count_shuffled_rows(
            get_latest_per_key(skewed.filter("g = 'hot'"), ["g"], ["position"])
        )
        == 8
    )


def test_task_retries_do_not_affect_rows_or_counts(spark, tmp_path, skewed):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    flaky_df = skewed.mapInArrow(fail_once, skewed.schema)
    numbered_df = with_row_number(flaky_df, [], ["position"], "n")
    assert numbered_df.filter("position = (n - 1) * 3 - 500").count() == 30_000
    version = make_table(spark, tmp_path, keyed=True).insert(
        flaky_df.selectExpr("g AS id", "'p' AS part", "v AS amount")
    )
    assert (version.added_rows, version.skipped_rows) == (
        26,
        skewed.filter("g IS NULL").count(),
    )


def test_consumer_lag_matches_reference_sql_across_offset_blocks(spark, odd_dir):
    messages_df, offsets_df = (
        read_dataset(spark, odd_dir, name)
        for name in ("trade_messages", "consumer_offsets")
    )
    assert_matches_sql(
        compute_consumer_lag(messages_df, offsets_df, offsets_per_block=8),
        CONSUMER_LAG_SQL,
        odd_dir,
    )


def test_dashboard_supports_any_combination_of_charts(spark):
    df = make_df(spark, ("a", None, 1), ("a", "p", 2))
    metrics = [Metric("total", "sum", "amount")]
    assert_rows_equal(build_dashboard(df, {"all": []}, metrics), [("all", 3)])
    assert_rows_equal(
        build_dashboard(
            df, {"ids": ["id"], "again": ["id"], "both": ["part", "id"]}, metrics
        ),
        [
            ("ids", "a", None, 3),
            ("again", "a", None, 3),
            ("both", "a", None, 1),
            ("both", "a", "p", 2),
        ],
    )
    with pytest.raises(ValueError, match="unknown function"):
        Metric("middle", "median", "amount")


def test_timestamp_helpers_preserve_wall_clock_time_in_dst_gap(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 15, 250)
    timestamp_col = clock.timestamp_ntz_literal(dst_gap_time)
    truncated_cols = [
        clock.truncate(timestamp_col, grain)
        for grain in ("second", "minute", "hour", "day", "week", "month")
    ]
    expected_starts = [(9, 2, 30, 15), (9, 2, 30), (9, 2), (9,), (3,), (1,)]
    actual = (
        spark.range(1)
        .select(clock.from_instant(clock.to_instant(timestamp_col)), *truncated_cols)
        .first()
    )
    assert tuple(actual) == (
        dst_gap_time,
        *(datetime(2025, 3, *start) for start in expected_starts),
    )
