"""Tests that compare approximate query results with exact values."""

import numpy as np
import pytest

from tests.comparison import run_sql
from troygram.queries import market, sql


@pytest.fixture(params=["odd", "sf0.1"])
def data_dir(request, odd_dir, data_root):
    """Return the path to the edge-case dataset or one large enough to make the sketches lossy."""
    return odd_dir if request.param == "odd" else str(data_root / request.param)


def index_by_key(arrow_table, *keys):
    return {tuple(row[key] for key in keys): row for row in arrow_table.to_pylist()}


def assert_quantiles(estimates, exact, count_column, quantiles, rank_error):
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        values = np.sort(exact[key]["all_values"])
        assert row[count_column] == len(values)
        for column, quantile in quantiles.items():
            ranks = np.flatnonzero(values == row[column]) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min()
                <= rank_error * len(values) + 1
            )


def test_price_bands_are_observed_prices_within_rank_error(spark, data_dir):
    statement = f"""
        WITH {sql.POSITIVE_QUOTES_CTE}
        SELECT symbol IS NULL AS whole_market, coalesce(symbol, 'all') AS symbol,
               year(ts) AS price_year, list(close_usd) AS all_values
        FROM counted GROUP BY GROUPING SETS ((counted.symbol, price_year), (price_year))"""
    keys = ("whole_market", "symbol", "price_year")
    bands = index_by_key(market.approx_price_bands(spark, data_dir).toArrow(), *keys)
    exact = index_by_key(run_sql(statement, data_dir), *keys)
    assert_quantiles(
        bands, exact, "n_quotes", {"p05": 0.05, "p50": 0.5, "p95": 0.95}, 0.004
    )


def test_jump_thresholds_are_observed_returns_within_rank_error(spark, data_dir):
    statement = f"""
        WITH {sql.POSITIVE_CLOSES_CTE}, {sql.LAGGED_CLOSES_CTE}
        SELECT coalesce(kind, 'unknown') AS kind, year(price_date) AS price_year,
               list(abs(close_usd / prev_close - 1)) AS all_values
        FROM steps LEFT JOIN instruments USING (symbol) WHERE prev_close NOTNULL GROUP BY 1, 2"""
    thresholds = index_by_key(
        market.approx_jump_thresholds(spark, data_dir).toArrow(), "kind", "price_year"
    )
    exact = index_by_key(run_sql(statement, data_dir), "kind", "price_year")
    assert_quantiles(
        thresholds, exact, "n_moves", {"p50": 0.5, "p99": 0.99, "p999": 0.999}, 0.0002
    )


def test_series_counts_are_within_four_percent(spark, data_dir):
    statement = f"""
        WITH {sql.VALID_QUOTES_CTE}
        SELECT period_label, min(price_date) AS first_date, max(price_date) AS last_date,
               count(DISTINCT symbol) AS n_symbols,
               count(DISTINCT (symbol, price_date)) AS n_symbol_days
        FROM (SELECT *, unnest([strftime(ts, '%Y-%m'), strftime(ts, '%Y'), 'all']) AS period_label
              FROM counted)
        GROUP BY period_label"""
    counts = index_by_key(
        market.approx_series_counts(spark, data_dir).toArrow(), "period_label"
    )
    exact = index_by_key(run_sql(statement, data_dir), "period_label")
    for row in exact.values():
        for column in ("n_symbols", "n_symbol_days"):
            row[column] = pytest.approx(row[column], rel=0.04, abs=1)
    assert counts == exact
