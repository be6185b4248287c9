"""One-month-ahead forecasting of each series' median price."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troygram.functions.dates import day_after, period_end
from troygram.models.regression import (
    Backtest,
    evaluate,
    fit_weights,
    predict,
    robust_weight,
)
from troygram.operators.calendar import date_window
from troygram.runtime import materialize

_FEATURES = ("constant", "own_drift", "market_drift", "unseen_drift")


def _monthly_features(closes: DataFrame, outlier_scale: float) -> DataFrame:
    """Compute the median close, drift and next month's median close per series and month.

    Drift is the log ratio of the last close to the median, with outliers down-weighted.
    ``staleness`` is the fraction of the month remaining after the last close.
    """
    series_window = date_window()
    next_month_end = period_end(day_after("price_date"), "month")
    next_median = F.when(
        F.lead("price_date").over(series_window) == next_month_end,
        F.lead("level").over(series_window),
    )
    drift = F.expr("ln(last_close) - ln(level)")
    return (
        closes.repartition("symbol")
        .groupBy("symbol", period_end("price_date", "month").alias("price_date"))
        .agg(
            F.median("close_usd").alias("level"),
            F.max_by("close_usd", "price_date").alias("last_close"),
            F.max(F.dayofmonth("price_date")).alias("last_day"),
        )
        .select(
            "symbol",
            next_month_end.alias("month_end"),
            next_median.alias("actual_usd"),
            F.col("level").alias("baseline_usd"),
            (drift * robust_weight(drift, outlier_scale)).alias("own_drift"),
            F.expr("1 - last_day / day(price_date) AS staleness"),
        )
    )


def _with_market_drift(monthly_features: DataFrame) -> DataFrame:
    """Add the mean drift across all series, weighted towards those quoted closest to month end."""
    recency_weight = F.exp(-20 * F.col("staleness"))
    market_drift = monthly_features.groupBy("month_end").agg(
        (F.sum(recency_weight * F.col("own_drift")) / F.sum(recency_weight)).alias(
            "market_drift"
        )
    )
    # Safe to broadcast: one row per calendar month, regardless of the number of series.
    return monthly_features.join(F.broadcast(market_drift), "month_end").withColumns(
        {"constant": F.lit(1.0), "unseen_drift": F.expr("staleness * market_drift")}
    )


def backtest_forecast(
    closes: DataFrame, test_from: date, test_through: date, outlier_scale: float = 0.2
) -> Backtest:
    """Backtest one-month-ahead forecasts of the median close for months ending in the test range.

    Gold is close to a random walk, so a month's *last* close predicts the next month better than
    its median does. Weights for the series' own drift and the market drift are fitted on the months
    before ``test_from``. Log returns beyond ``outlier_scale`` are probably bad prices, so they are
    down-weighted, and the forecast return is clipped to the same bound.
    """
    monthly_features = materialize(_monthly_features(closes, outlier_scale), "forecast")
    samples = _with_market_drift(monthly_features).where(F.isnotnull("actual_usd"))
    month_end = F.col("month_end")
    log_return = F.expr("ln(actual_usd) - ln(baseline_usd)")
    weights = fit_weights(
        samples.where(month_end < test_from), _FEATURES, log_return, outlier_scale
    )
    forecast = F.col("baseline_usd") * F.exp(predict(weights, outlier_scale))
    predictions = samples.where(month_end.between(test_from, test_through)).select(
        "symbol",
        "month_end",
        "actual_usd",
        "baseline_usd",
        forecast.alias("forecast_usd"),
    )
    return evaluate(predictions, weights, "forecast_usd", "baseline_usd")
