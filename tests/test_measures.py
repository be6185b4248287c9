"""Tests for the dashboard measures, using inputs small enough to verify by hand."""

import math
from datetime import timedelta

import pytest

from tests.builders import (
    closes,
    day,
    make_history_df,
    quotes,
    collect_sorted_rows,
    table,
)
from troygram import schemas
from troygram.measures import growth, market, retail, time_intelligence, trends
from troygram.operators.closes import filter_valid_quotes


def test_kpis_skip_null_prices_and_use_earliest_high_and_low_dates(spark):
    prices = [None, 200, 100, 300, 100, 300, 250, None]
    history_df = make_history_df(
        spark,
        [
            (f"2024-01-0{day_of_month}", price)
            for day_of_month, price in enumerate(prices, start=1)
        ],
    )
    kpis_df = growth.price_kpis(history_df)
    assert collect_sorted_rows(
        kpis_df, "karat", "n_days", "mean_price", "growth_pct"
    ) == [(24, 6, 208.33, 25)]
    assert collect_sorted_rows(
        kpis_df, "first_date", "low_date", "high_date", "latest_date"
    ) == [("2024-01-02", "2024-01-03", "2024-01-04", "2024-01-07")]


def test_period_change_requires_consecutive_periods_and_nonzero_base_for_pct(spark):
    monthly_df = make_history_df(
        spark, [("2024-01-31", 0), ("2024-02-29", 5), ("2024-04-30", 9)]
    )
    changes_df = growth.period_change(monthly_df, "sar_24k", "month")
    assert collect_sorted_rows(changes_df, "sar_24k", "change_sar", "change_pct") == [
        (0, None, None),
        (5, 5, None),
        (9, None, None),
    ]


def test_top_yoy_growth_years_breaks_ties_by_earlier_year(spark):
    yearly_df = make_history_df(
        spark, [(f"202{n}-12-31", price) for n, price in enumerate([1, 2, 1, 2, 8])]
    )
    top_years_df = growth.top_yoy_leaps(yearly_df, k=2)
    assert collect_sorted_rows(top_years_df, "leap_rank", "year_end") == [
        (1, "2024-12-31"),
        (2, "2021-12-31"),
    ]


def test_growth_trend_fits_exponential_and_flat_series(spark):
    series = {"FLAT": [7, 7, 7], "GROWING": [1, 2, None, 8], "SHORT": [1, 2]}
    flat, growing = collect_sorted_rows(growth.fit_growth_trend(closes(spark, series)))
    assert flat == ("FLAT", 3, 0, pytest.approx(7), None)
    assert growing[2:] == pytest.approx((math.log(2) * 365.25, 8, 1))


def test_rolling_means_use_calendar_day_window_and_exclude_older_outlier(spark):
    history_df = make_history_df(
        spark, [("2024-01-01", 1e200), ("2024-01-04", 0.01), ("2024-01-06", 0.04)]
    )
    result_df = time_intelligence.rolling_trend(history_df, spans=[3]).where(
        "sar_24k < 1"
    )
    assert collect_sorted_rows(result_df, "n_days_3", "mean_3d") == [
        (1, 0.01),
        (2, 0.02),
    ]


@pytest.mark.parametrize(
    ("absurd", "price"), [(1e307, 240.1), (1e30, 500_000_000), (1e30, 3e9)]
)
def test_rolling_means_are_unaffected_by_prices_outside_window(spark, absurd, price):
    history_df = make_history_df(
        spark, [("2020-01-01", absurd), ("2020-01-02", None), ("2024-01-01", price)]
    )
    result_df = time_intelligence.rolling_trend(history_df)
    assert (
        collect_sorted_rows(result_df, "mean_7d", "mean_365d")
        == [(price, price)] + [(absurd, absurd)] * 2
    )


def test_period_to_date_and_full_period_means_reset_each_month_and_year(spark):
    rows = [
        ("2023-12-31", 100),
        ("2024-01-30", 1),
        ("2024-01-31", 2),
        ("2024-02-01", 6),
    ]
    to_date_df = time_intelligence.period_to_date(make_history_df(spark, rows))
    assert collect_sorted_rows(to_date_df, "mtd_mean", "ytd_mean") == [
        (1, 1),
        (1.5, 1.5),
        (6, 3),
        (100, 100),
    ]
    period_means_df = time_intelligence.with_period_means(make_history_df(spark, rows))
    assert collect_sorted_rows(period_means_df, "month_mean", "year_mean") == [
        (1.5, 3),
        (1.5, 3),
        (6, 3),
        (100, 100),
    ]


def test_same_day_last_year_maps_leap_day_to_february_28(spark):
    rows = [("2023-02-28", 1), ("2024-02-28", 2), ("2024-02-29", 3), ("2025-02-28", 4)]
    result_df = time_intelligence.same_day_last_year(make_history_df(spark, rows))
    assert collect_sorted_rows(result_df, "sar_24k", "prior_price") == [
        (1, None),
        (2, 1),
        (3, 1),
        (4, 2),
    ]


def test_max_drawdown_starts_at_first_peak_and_allows_null_recovery(spark):
    series = {"BACK": [8, 8, 4, 6, 8], "DOWN": [8, 2], "UP": [1, 2]}
    drawdowns_df = trends.max_drawdown(closes(spark, series))
    assert collect_sorted_rows(
        drawdowns_df, "symbol", "peak_date", "drawdown_pct", "recovery_date"
    ) == [
        ("BACK", "2024-01-01", 50, "2024-01-05"),
        ("DOWN", "2024-01-01", 75, None),
        ("UP", "2024-01-01", 0, None),
    ]


def test_streaks_share_reversal_date_and_end_at_unchanged_close(spark):
    streaks_df = trends.price_streaks(
        closes(spark, {"AU": [1, 2, None, 3, 9, 8, 7, 6, 6, 5, 4]})
    )
    assert collect_sorted_rows(streaks_df.drop("symbol")) == [
        ("2024-01-01", "2024-01-05", "up", 3, 1, 9),
        ("2024-01-05", "2024-01-08", "down", 3, 9, 6),
    ]


def test_benchmark_quote_applies_across_year_boundary_until_stale(spark):
    rows = [
        ("2023-12-31 12:00:00", 50, "WORLD"),
        ("2023-12-31 12:00:00", 100, "WORLD"),
        ("2023-12-31 11:59:59", 110),
        ("2024-01-01 12:00:00", 125),
        ("2024-01-01 12:00:01", 130),
    ]
    valid_df = filter_valid_quotes(quotes(spark, rows), day("2024-01-31"))
    assert collect_sorted_rows(
        market.benchmark_premium(valid_df, "WORLD", timedelta(days=1))
    ) == [
        ("AU", "2023-12-31", 1, 0, None),
        ("AU", "2024-01-31", 2, 1, 1.25),
    ]


def test_retail_prices_round_at_each_step_and_exclude_unlisted_symbols(spark):
    quotes_df = quotes(spark, [("2024-01-02", 2009), ("2024-01-02", 2009, "UNLISTED")])
    retail_prices_df = retail.latest_retail_prices(
        filter_valid_quotes(quotes_df, day("2024-01-31")),
        table(spark, schemas.INSTRUMENTS, [("AU",)]),
        table(spark, schemas.KARAT_GRADES, [(22,)]),
        table(spark, schemas.TAX_RATES, [("taxed", 0.15), ("unknown", math.nan)]),
        table(spark, schemas.CURRENCY_PEGS, [("CENT", 0.01), ("VOID", 0)]),
    )
    assert collect_sorted_rows(retail_prices_df) == [
        ("AU", 22, "taxed", "CENT", "2024-01-02", 222.03, 255.33, 25533)
    ]


def test_venue_rollup_counts_distinct_symbols_and_weights_mean_by_days(spark):
    history_df = make_history_df(
        spark, [("2024-01-31", 1), ("2024-02-01", 2), ("2024-02-02", 0)]
    ).union(make_history_df(spark, [("2024-01-05", 9)], "UNLISTED"))
    rollup_df = market.venue_rollup(
        history_df, table(spark, schemas.INSTRUMENTS, [("AU", "Gold", "VNA")])
    )
    quarter_df = rollup_df.where("period_label = '2024-Q1'")
    assert collect_sorted_rows(
        quarter_df, "venue", "n_rows", "n_symbols", "mean_price"
    ) == [
        ("VNA", 2, 1, 1.5),
        ("all", 3, 2, 4),
        ("unknown", 1, 1, 9),
    ]


def test_weekly_ohlc_covers_monday_to_sunday(spark):
    ounce_prices = [
        31.1034768 * usd_per_gram for usd_per_gram in (8, 12, 4, 4, 4, 4, 6, 20)
    ]
    weekly_df = trends.period_ohlc(closes(spark, {"AU": ounce_prices}), ["week"])
    assert collect_sorted_rows(weekly_df.drop("grain", "symbol")) == [
        ("2024-01-07", 7, 30, 45, 15, 22.5),
        ("2024-01-14", 1, 75, 75, 75, 75),
    ]


def test_yearly_volatility_assigns_returns_to_year_of_end_date(spark):
    volatility_df = trends.yearly_volatility(
        closes(spark, {"AU": [1, 2, 1]}, first="2023-12-31")
    )
    assert collect_sorted_rows(volatility_df) == [
        ("AU", 2024, 2, 2, 0.5, pytest.approx(math.log(2) * 504**0.5))
    ]


def test_seasonality_uses_only_complete_years(spark):
    prices = [13] * 31 + [1] * 334 + [500] * 31
    seasonality_df = trends.month_seasonality(
        closes(spark, {"AU": prices}, first="2023-01-01")
    )
    assert collect_sorted_rows(seasonality_df, "n_years", "season_index") == [
        (1, 0.5)
    ] * 11 + [(1, 6.5)]


def test_growth_leaders_require_prior_year_and_break_ties_by_symbol(spark):
    series = {"B": [1, 9, 2], "A": [3, 6], "SLOW": [4, 5], "NEW": [None, 1, 99]}
    leaders_df = growth.growth_leaders(
        closes(spark, series, first="2023-12-31"),
        table(spark, schemas.INSTRUMENTS, []),
        k=2,
    )
    assert collect_sorted_rows(
        leaders_df, "growth_rank", "symbol", "growth_factor"
    ) == [(1, "A", 2), (2, "B", 2)]


def test_compare_karats_returns_purity_and_spread_to_24k(spark):
    karats_df = retail.compare_karats(
        make_history_df(spark, [("2024-01-01", 240, None, 210, 180)])
    )
    assert collect_sorted_rows(karats_df, "karat", "purity", "spread_to_24k") == [
        (18, 0.75, 60),
        (21, 0.875, 30),
        (22, 11 / 12, None),
        (24, 1, 0),
    ]
