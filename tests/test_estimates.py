"""Test approximate aggregates against exact results, and the forecast against a held-out day."""

from __future__ import annotations

import bisect
import math
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal
from tickmere.operators.forecast import forecast_hourly_counts
from tickmere.plans import estimates
from tickmere.plans.common import trade_loads

MONDAY = datetime(2025, 3, 3)
SUNDAY = datetime(2025, 3, 9)


@pytest.fixture(scope="module", params=["odd_dir", "larger_sample_dir"])
def data(request):
    """Return a data directory and its trade_loads rows."""
    data_dir = request.getfixturevalue(request.param)
    return data_dir, pq.read_table(f"{data_dir}/trade_loads.parquet").to_pylist()


def test_distinct_counts_are_within_five_percent(spark, data):
    data_dir, loads = data
    ids_by_symbol = defaultdict(lambda: defaultdict(list))
    for row in loads:
        ids_by_symbol[row["symbol"]][row["load_date"]].append(row["trade_id"])
    results = estimates.approx_distinct_trades(spark, data_dir).collect()
    assert len(results) == sum(map(len, ids_by_symbol.values()))
    for row in results:
        cumulative_ids = [
            trade_id
            for day, ids in ids_by_symbol[row.symbol].items()
            if day <= row.load_date
            for trade_id in ids
        ]
        exact_count = len(set(cumulative_ids) - {None})
        assert row.row_count == len(cumulative_ids)
        assert abs(row.distinct_trades - exact_count) <= 0.05 * exact_count


def test_quantiles_are_observed_prices_within_one_percent_rank_error(spark, data):
    data_dir, loads = data
    prices_by_symbol = defaultdict(list)
    for row in loads:
        if row["price"] is not None and math.isfinite(row["price"]):
            bisect.insort(prices_by_symbol[row["symbol"]], row["price"])
    results = estimates.approx_price_quantiles(spark, data_dir).collect()
    assert len(results) == 5 * len(prices_by_symbol)
    for row in results:
        prices = prices_by_symbol[row.symbol]
        assert row.priced_rows == len(prices) and row.price in prices
        assert (
            bisect.bisect_left(prices, row.price) <= len(prices) * (row.pct + 1) / 100
        )
        assert (
            bisect.bisect_right(prices, row.price) >= len(prices) * (row.pct - 1) / 100
        )


def test_hot_trade_ids_include_all_heavy_hitters_and_no_rare_ids(spark, data):
    data_dir, loads = data
    exact_counts = Counter(
        row["trade_id"] for row in loads if row["trade_id"] is not None
    )
    approx_counts = dict(estimates.approx_hot_trade_ids(spark, data_dir).collect())
    tolerance = exact_counts.total() / 2000
    assert {
        trade_id for trade_id, count in exact_counts.items() if count >= 2 * tolerance
    } <= set(approx_counts)
    assert approx_counts and all(
        exact_counts[key] >= tolerance >= abs(count - exact_counts[key])
        for key, count in approx_counts.items()
    )


def test_forecast_halves_squared_error_of_mean_baseline(spark, larger_sample_dir):
    loads = pq.read_table(f"{larger_sample_dir}/trade_loads.parquet").to_pylist()
    trades = [
        (row["symbol"], row["trade_time"])
        for row in loads
        if row["symbol"] is not None and row["trade_time"]
    ]
    training_counts = Counter(
        symbol for symbol, time in trades if MONDAY <= time < SUNDAY
    )
    hourly_counts = Counter(
        (symbol, time.replace(minute=0, second=0, microsecond=0))
        for symbol, time in trades
    )

    forecast = estimates.hourly_trades_forecast(spark, larger_sample_dir).collect()
    assert len(forecast) == 24 * len(training_counts)
    assert all(
        row.actual_trades == hourly_counts[row.symbol, row.hour_start]
        for row in forecast
    )
    squared_error = sum(
        (row.predicted_trades - row.actual_trades) ** 2 for row in forecast
    )
    assert (
        squared_error
        <= sum(
            (training_counts[row.symbol] / 144 - row.actual_trades) ** 2
            for row in forecast
        )
        / 2
    )


def test_forecast_ignores_data_outside_training_window(spark, odd_dir):
    loads_df = trade_loads(spark, odd_dir)
    training_df = loads_df.filter(
        "trade_time >= TIMESTAMP_NTZ '2025-03-03' AND trade_time < TIMESTAMP_NTZ '2025-03-09'"
    )
    forecast_df, expected_df = (
        forecast_hourly_counts(df, "symbol", "trade_time", MONDAY, SUNDAY)
        for df in (loads_df, training_df)
    )
    assert_rows_equal(forecast_df.drop("actual"), expected_df.drop("actual").collect())
    assert all(0 <= row.predicted < math.inf for row in forecast_df.collect())
