"""Tests for sequential per-series algorithms, checked against reference implementations."""

import math
import statistics

import numpy as np
import pandas as pd
import pytest

from tests.builders import closes, collect_sorted_rows
from tests.comparison import load_positive_closes
from tests.sessions import settings_changed
from troygram.measures.trends import (
    exponential_trend,
    downsample_closes,
    turning_points,
)
from troygram.quality.spikes import clip_spikes
from troygram.queries import quote_audits, trends


@pytest.fixture(autouse=True)
def series_span_several_batches(spark):
    with settings_changed(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        yield


@pytest.fixture(scope="module")
def expected_closes(odd_dir):
    return load_positive_closes(odd_dir)


def to_sorted_pandas(df):
    return df.toPandas().sort_values(["symbol", "price_date"], ignore_index=True)


def test_exponential_trend_handles_empty_input(spark):
    assert exponential_trend(closes(spark, {})).collect() == []


def test_exponential_trend_matches_pandas_ewm(spark, odd_dir, expected_closes):
    result = to_sorted_pandas(trends.exponential_trend(spark, odd_dir))
    pd.testing.assert_frame_equal(result[expected_closes.columns], expected_closes)
    for column, alpha in (("fast_trend", 0.2), ("slow_trend", 0.02)):
        smoothed = expected_closes.groupby("symbol").close_usd.ewm(
            alpha=alpha, adjust=False
        )
        np.testing.assert_allclose(result[column], smoothed.mean(), rtol=1e-11)


def test_turning_point_uses_first_tied_extreme_and_requires_confirmation(spark):
    series = closes(
        spark, {"AU": [90, 100, 100, 91, 90, 80, 87, 89, 120], "FLAT": [5, 5]}
    )
    assert collect_sorted_rows(turning_points(series)) == [
        ("AU", 1, "peak", "2024-01-02", 100, "2024-01-05"),
        ("AU", 2, "trough", "2024-01-06", 80, "2024-01-08"),
    ]


def brute_force_turning_points(prices):
    """Yield turning points, ending each leg at the first 10% reversal from its running extreme."""
    start, is_rising = 0, True
    for end in range(1, len(prices)):
        leg = prices[start:end]
        if (
            prices[end] <= 0.9 * max(leg)
            if is_rising
            else prices[end] >= 1.1 * min(leg)
        ):
            yield start + leg.index(max(leg) if is_rising else min(leg)), end, is_rising
            start, is_rising = end, not is_rising


def test_turning_points_match_brute_force(spark, odd_dir, expected_closes):
    expected = []
    for symbol, series in expected_closes.groupby("symbol"):
        dates = list(map(str, series.price_date))
        prices = list(series.close_usd)
        for turn_no, (turn_idx, end_idx, is_rising) in enumerate(
            brute_force_turning_points(prices), start=1
        ):
            kind = "peak" if is_rising else "trough"
            expected.append(
                (
                    symbol,
                    turn_no,
                    kind,
                    dates[turn_idx],
                    prices[turn_idx],
                    dates[end_idx],
                )
            )
    assert collect_sorted_rows(trends.trend_turning_points(spark, odd_dir)) == expected


def test_downsampling_linear_series_keeps_only_endpoints(spark):
    result = downsample_closes(closes(spark, {"AU": [10, 20, None, None, 50, 60]}))
    assert collect_sorted_rows(result.where("is_kept"), "close_usd") == [(10,), (60,)]


def test_downsampling_stays_within_tolerance_without_redundant_points(
    spark, odd_dir, expected_closes
):
    result = to_sorted_pandas(trends.simplify_trend_chart(spark, odd_dir))
    pd.testing.assert_frame_equal(result[expected_closes.columns], expected_closes)

    def max_relative_error(x, y, kept_indices):
        return np.max(np.abs(np.interp(x, x[kept_indices], y[kept_indices]) - y) / y)

    for _, series in result.groupby("symbol"):
        x = np.array([price_date.toordinal() for price_date in series.price_date])
        y, kept_indices = series.close_usd.to_numpy(), np.flatnonzero(series.is_kept)
        assert (kept_indices[0], kept_indices[-1]) == (0, len(x) - 1)
        assert max_relative_error(x, y, kept_indices) <= 0.02 + 1e-12
        for drop_idx in range(1, len(kept_indices) - 1):
            assert max_relative_error(x, y, np.delete(kept_indices, drop_idx)) > 0.02


def test_large_jump_does_not_mask_smaller_jump(spark):
    prices = [100, 101] * 20 + [150, 151] * 20 + [90_000, 90_900] * 20
    clipped_df = clip_spikes(
        closes(spark, {"AU": prices, "STEADY": [1.01**n for n in range(99)]})
    )
    assert collect_sorted_rows(clipped_df, "round_no", "close_usd") == [
        (1, 90_000),
        (2, 150),
    ]


def test_sigma_clipping_matches_reference_implementation(
    spark, odd_dir, expected_closes
):
    expected = []
    for symbol, series in expected_closes.groupby("symbol"):
        steps = zip(series.price_date[1:], series.close_usd[1:], series.close_usd)
        log_returns = {
            str(date): math.log(close / prev_close) for date, close, prev_close in steps
        }
        for round_no in range(1, len(log_returns) + 1):
            mean, stddev = statistics.fmean(log_returns.values()), statistics.pstdev(
                log_returns.values()
            )
            outlier_dates = [
                date
                for date in log_returns
                if abs(log_returns[date] - mean) > 4 * stddev + 1e-9
            ]
            if not outlier_dates:
                break
            expected += [(symbol, date, round_no) for date in outlier_dates]
            log_returns = {
                date: value
                for date, value in log_returns.items()
                if date not in outlier_dates
            }
    result = quote_audits.iterative_spike_clipping(spark, odd_dir)
    assert collect_sorted_rows(result, "symbol", "price_date", "round_no") == sorted(
        expected
    )
