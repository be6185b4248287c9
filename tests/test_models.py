"""Tests for the models: holdout accuracy, look-ahead leakage and detection of injected patterns."""

import math
import statistics
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.builders import Quote, closes, day, quotes, collect_sorted_rows, table
from tests.comparison import assert_matches_sql
from troygram import schemas
from troygram.models.anomalies import score_quotes
from troygram.models.clusters import cluster_series
from troygram.models.forecast import backtest_forecast
from troygram.models.gap_fill import backtest_gap_fill
from troygram.models.market_level import with_market_level
from troygram.models.regimes import regime_calendar, segment_by_regime
from troygram.models.regression import fit_weights
from troygram.queries import models, sql
from troygram.queries.inputs import REPORT_DATE, read_closes


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample_dir(request, data_root):
    return str(data_root / request.param)


def simulate_market(daily_volatilities, n_series=6, seed=0):
    """Generate price series from a shared random walk, each with its own premium and small noise."""
    rng = np.random.default_rng(seed)
    level = 2000 * np.exp(np.cumsum(rng.normal(0, daily_volatilities)))
    return {
        f"S{i}": list(level * (1 + i / 100) * rng.lognormal(0, 0.001, len(level)))
        for i in range(n_series)
    }


def median_error(predictions_pdf, column):
    return np.median(
        np.abs(np.log(predictions_pdf[column] / predictions_pdf.actual_usd))
    )


def is_positive_and_finite(values):
    return bool(np.all(np.isfinite(values) & (values > 0)))


def test_least_squares_recovers_weights_and_ignores_all_zero_feature(spark):
    rows = [(a, b, 0, 2 * a - 3 * b) for a in range(5) for b in range(5)]
    train_df = table(spark, "a double, b double, idle double, y double", rows)
    expected = {"a": 2, "b": -3, "idle": 0}
    assert fit_weights(train_df, list(expected), "y") == pytest.approx(expected)
    with_outlier_df = train_df.union(table(spark, train_df.schema, [(1, 1, 0, 5000)]))
    assert fit_weights(with_outlier_df, list(expected), "y", 20) == pytest.approx(
        expected
    )
    assert fit_weights(train_df.limit(0), ["a"], "y") == {"a": 0}


def test_market_level_is_leave_one_out_median(spark):
    prices = {"A": 100, "B": 100, "C": 110, "D": 120, "E": 500, "F": 90}
    series = {symbol: [price] for symbol, price in prices.items()} | {"LONE": [None, 7]}
    levels = dict(
        collect_sorted_rows(
            with_market_level(closes(spark, series)), "symbol", "market_level"
        )
    )
    assert levels.pop("LONE") is None
    for symbol, level in levels.items():
        other_prices = [
            price for other_symbol, price in prices.items() if other_symbol != symbol
        ]
        assert math.exp(level) == pytest.approx(
            statistics.median_low(other_prices), rel=1e-4
        )


def test_forecast_outperforms_previous_month_baseline(spark, sample_dir):
    predictions_pdf = models.forecast_monthly_price(spark, sample_dir).toPandas()
    assert median_error(predictions_pdf, "forecast_usd") < 0.9 * median_error(
        predictions_pdf, "baseline_usd"
    )


def test_forecast_covers_every_month_with_prior_month_prices(spark, odd_dir):
    expected_sql = f"""
        WITH {sql.POSITIVE_CLOSES_CTE}, levels AS (
            SELECT symbol, last_day(price_date) AS month_end, median(close_usd) AS level
            FROM closes GROUP BY ALL)
        SELECT a.symbol, a.month_end, a.level AS actual_usd, b.level AS baseline_usd
        FROM levels a JOIN levels b
            ON a.symbol = b.symbol AND a.month_end = last_day(b.month_end + 1)
        WHERE year(a.month_end) BETWEEN 2022 AND 2025"""
    result_df = models.forecast_monthly_price(spark, odd_dir)
    assert_matches_sql(result_df.drop("forecast_usd"), expected_sql, odd_dir)
    assert is_positive_and_finite(result_df.toPandas().forecast_usd)


def test_forecast_does_not_use_target_month_or_future_data(spark):
    def get_forecasts(series):
        backtest = backtest_forecast(
            closes(spark, series), day("2025-01-01"), day("2025-02-28")
        )
        return [forecast for *_, forecast in collect_sorted_rows(backtest.predictions)]

    series = simulate_market([0.01] * 460)
    february_start = 366 + 31
    perturbed = {
        symbol: p[:february_start] + [1.1 * x for x in p[february_start:]]
        for symbol, p in series.items()
    }
    assert get_forecasts(perturbed) == pytest.approx(get_forecasts(series), rel=1e-9)


def test_gap_fill_outperforms_forward_fill(spark, sample_dir):
    predictions_pdf = models.learned_gap_fill(spark, sample_dir).toPandas()
    assert median_error(predictions_pdf, "estimate_usd") < 0.7 * median_error(
        predictions_pdf, "carried_usd"
    )


def test_gap_fill_estimates_every_recent_close_with_prior_close(spark, odd_dir):
    expected_sql = f"""
        WITH {sql.POSITIVE_CLOSES_CTE}, {sql.LAGGED_CLOSES_CTE}
        SELECT symbol, price_date, close_usd AS actual_usd, prev_close AS carried_usd
        FROM steps WHERE prev_close NOTNULL AND price_date >= DATE '2025-07-01'"""
    result_df = models.learned_gap_fill(spark, odd_dir)
    assert_matches_sql(result_df.drop("estimate_usd"), expected_sql, odd_dir)
    assert is_positive_and_finite(result_df.toPandas().estimate_usd)


def test_gap_fill_does_not_use_target_close_or_future_data(spark):
    def get_estimate(series):
        predictions_df = backtest_gap_fill(
            closes(spark, series), day("2024-02-01")
        ).predictions
        return (
            predictions_df.where("symbol = 'S2' AND price_date = '2024-02-10'")
            .first()
            .estimate_usd
        )

    series = simulate_market([0.01] * 60)
    target_index = 40
    perturbed = {
        symbol: prices[: target_index + 1] + [5.0] * 19
        for symbol, prices in series.items()
    }
    perturbed["S2"][target_index] *= 1.08
    assert get_estimate(perturbed) == pytest.approx(get_estimate(series), rel=1e-9)


def test_clusters_are_compact_and_nonempty(spark, sample_dir):
    clusters_pdf = models.cluster_series(spark, sample_dir).toPandas()
    features = clusters_pdf[["coverage", "typical_move"]]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(clusters_pdf.cluster_no).mean()
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.mean(squared_distances.argmin(axis=1) == clusters_pdf.cluster_no) > 0.99
    assert (
        squared_distances[clusters_pdf.index, clusters_pdf.cluster_no].sum()
        < 0.35 * (standardized**2).to_numpy().sum()
    )


def test_series_are_clustered_by_coverage_and_median_absolute_return(spark, odd_dir):
    expected_sql = f"""
        WITH {sql.POSITIVE_CLOSES_CTE}, {sql.LAGGED_CLOSES_CTE}
        SELECT symbol, count(*) / (max(price_date) - min(price_date) + 1) AS coverage,
               median(abs(close_usd / prev_close - 1)) AS typical_move
        FROM steps GROUP BY symbol HAVING count(*) >= 30"""
    assert_matches_sql(
        models.cluster_series(spark, odd_dir).drop("cluster_no"), expected_sql, odd_dir
    )


@pytest.mark.parametrize(
    ("series", "clusters"),
    [
        ({"SHORT": [1]}, []),
        ({"A": [1, 1], "B": [2, 2]}, [("A", 0), ("B", 0)]),
        ({"DENSE": [1, 1], "THIN": [1, None, 1]}, [("DENSE", 1), ("THIN", 0)]),
    ],
)
def test_clustering_handles_fewer_distinct_series_than_clusters(
    spark, series, clusters
):
    result_df = cluster_series(closes(spark, series), min_closes=2)
    assert collect_sorted_rows(result_df, "symbol", "cluster_no") == clusters


def test_detects_injected_turbulent_regime(spark):
    closes_df = closes(
        spark, simulate_market([0.004] * 300 + [0.016] * 200 + [0.004] * 300)
    )
    segments_df = segment_by_regime(closes_df, regime_calendar(closes_df)).where(
        "symbol = 'S0'"
    )
    segments = segments_df.orderBy("stretch_no").collect()
    assert [segment.regime for segment in segments] == ["calm", "turbulent", "calm"]
    assert [segment.n_closes for segment in segments] == pytest.approx(
        [300, 200, 300], abs=20
    )
    assert sum(segment.n_closes for segment in segments) == 800


def test_regimes_are_consistent_across_disjoint_symbol_subsets(spark, data_root):
    closes_df = read_closes(spark, str(data_root / "sf0.1"), REPORT_DATE, positive=True)
    first_df, second_df = (
        regime_calendar(closes_df.where(f"crc32(symbol) % 2 = {bucket}"))
        for bucket in (0, 1)
    )
    well_covered_df = closes_df.groupBy("price_date").count().where("count >= 20")
    joined_df = well_covered_df.join(first_df, "price_date").join(
        second_df, "price_date"
    )
    labels = joined_df.select(first_df.regime, second_df.regime).collect()
    assert 0.1 < np.mean([first == "turbulent" for first, _ in labels]) < 0.6
    assert np.mean([first == second for first, second in labels]) >= 0.85


def test_regime_segment_starts_on_first_day_only_if_confirmed_by_clear_day(spark):
    daily_labels = [("calm", True), ("turbulent", False), ("calm", False)]
    daily_labels += [("turbulent", False), ("turbulent", True)]
    rows = [
        (f"2024-01-0{day_of_month}", 0.1, *labels)
        for day_of_month, labels in enumerate(daily_labels, start=2)
    ]
    schema = "price_date date, volatility double, regime string, is_clear boolean"
    segments_df = segment_by_regime(
        closes(spark, {"AU": range(1, 8)}), table(spark, schema, rows)
    )
    assert collect_sorted_rows(
        segments_df, "stretch_no", "regime", "start_close", "end_close"
    ) == [
        (1, "unknown", 1, 1),
        (2, "calm", 2, 4),
        (3, "turbulent", 5, 7),
    ]


def test_injected_anomalies_are_flagged_with_expected_signal(spark):
    timestamps = [
        datetime(2024, 1, 1, 16) + timedelta(days=offset) for offset in range(150)
    ]
    rows = [
        Quote(ts, close, symbol, landed=ts + timedelta(hours=1), volume=100 + ts.day)
        for symbol, prices in simulate_market([0.005] * len(timestamps)).items()
        for ts, close in zip(timestamps, prices)
    ]
    rows[50] = rows[50]._replace(close=rows[50].close * 10)
    rows[250] = rows[250]._replace(volume=90_000)
    rows[400] = rows[400]._replace(landed="2025-06-01")
    rows[550] = rows[550]._replace(close=math.nan)
    scores_df = score_quotes(quotes(spark, rows), table(spark, schemas.INSTRUMENTS, []))
    assert collect_sorted_rows(
        scores_df.where("needs_review"), "seq", "main_signal"
    ) == [
        (51, "market_gap"),
        (251, "volume"),
        (401, "lateness"),
        (551, "no_price"),
    ]


def test_extreme_delay_is_flagged_in_feed_with_many_late_quotes(spark):
    timestamps = [
        datetime(2023, 1, 1) + timedelta(days=offset) for offset in range(300)
    ]
    delays = [timedelta(days=1), timedelta(days=365)] * 9 + [
        timedelta(minutes=30)
    ] * 282
    rows = [Quote(ts, 2000, landed=ts + delay) for ts, delay in zip(timestamps, delays)]
    scores_df = score_quotes(quotes(spark, rows), table(spark, schemas.INSTRUMENTS, []))
    day_late, year_late = scores_df.orderBy("seq").take(2)
    assert year_late.anomaly_score > 2 * day_late.anomaly_score
    assert (day_late.needs_review, year_late.needs_review) == (False, True)


def test_every_quote_gets_one_finite_score_on_edge_case_data(spark, odd_dir):
    scores_df = models.score_quote_anomalies(spark, odd_dir)
    assert_matches_sql(
        scores_df.select("seq"), "SELECT DISTINCT seq FROM quotes", odd_dir
    )
    assert np.isfinite(scores_df.select("anomaly_score").toPandas()).all(axis=None)


def test_every_close_belongs_to_one_regime_segment(spark, odd_dir):
    segments_df = models.detect_market_regimes(spark, odd_dir)
    close_counts_df = segments_df.groupBy("symbol").sum("n_closes").toDF("symbol", "n")
    expected_sql = f"WITH {sql.POSITIVE_CLOSES_CTE} SELECT symbol, count(*) AS n FROM closes GROUP BY ALL"
    assert_matches_sql(close_counts_df, expected_sql, odd_dir)
