"""Forecasting, imputation, clustering and scoring with models trained on all series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from troygram.models import clusters
from troygram.models.anomalies import score_quotes
from troygram.models.forecast import backtest_forecast
from troygram.models.gap_fill import backtest_gap_fill
from troygram.models.regimes import regime_calendar, segment_by_regime
from troygram.queries.inputs import REPORT_DATE, read_closes
from troygram.sources.tables import read_table


def forecast_monthly_price(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Backtest month-ahead forecasts on the last four full years, training on earlier years.

    Logs the errors of the model and of a naive baseline that repeats the previous month.
    """
    closes_df = read_closes(spark, data_dir, as_of, positive=True)
    test_start = date(as_of.year - 4, 1, 1)
    test_end = date(as_of.year - 1, 12, 31)
    return backtest_forecast(closes_df, test_start, test_end).predictions


def learned_gap_fill(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Impute each close since July of last year from market data, as if it were missing.

    Logs the errors of the model and of a forward-fill baseline.
    """
    closes_df = read_closes(spark, data_dir, as_of, positive=True)
    return backtest_gap_fill(closes_df, date(as_of.year - 1, 7, 1)).predictions


def cluster_series(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Group the series into four clusters by quote frequency and volatility."""
    return clusters.cluster_series(read_closes(spark, data_dir, as_of, positive=True))


def score_quote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score quotes for review by price change, deviation from the market, volume and latency."""
    instruments_df = read_table(spark, data_dir, "instruments")
    return score_quotes(read_table(spark, data_dir, "quotes"), instruments_df)


def detect_market_regimes(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Segment each series by market volatility regime and compute its growth per segment."""
    closes_df = read_closes(spark, data_dir, as_of, positive=True)
    return segment_by_regime(closes_df, regime_calendar(closes_df))
