"""Imputation of missing closes from the rest of the market."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troygram.functions.columns import clip_symmetric
from troygram.models.market_level import with_premium
from troygram.models.regression import Backtest, evaluate, fit_weights, predict
from troygram.operators.calendar import date_window
from troygram.runtime import materialize
from troygram.settings import JUMP_THRESHOLD

_LONG_RUN_CLOSES = 20
_FEATURES = ("to_carried", "to_last_premium", "to_long_premium")


def _build_features(closes: DataFrame) -> DataFrame:
    """Build a robust initial estimate (``guess``) and clipped offsets to three alternatives.

    All estimates are log prices derived from the series' earlier closes and from other series'
    closes. The first close of each series is excluded.
    """
    series_window = date_window()
    inlier_premium = F.when(F.abs("premium") < JUMP_THRESHOLD, F.col("premium"))
    enriched_closes = with_premium(closes).withColumns(
        {
            "carried_usd": F.lag("close_usd").over(series_window),
            "last_premium": F.lag("premium").over(series_window),
            "long_premium": F.avg(inlier_premium).over(
                series_window.rowsBetween(-_LONG_RUN_CLOSES, -1)
            ),
        }
    )
    alt_estimates = (
        "ln(carried_usd)",
        "market_level + last_premium",
        "market_level + long_premium",
    )
    offsets = (
        clip_symmetric(F.expr(f"{estimate} - guess"), JUMP_THRESHOLD).alias(name)
        for name, estimate in zip(_FEATURES, alt_estimates)
    )
    return (
        enriched_closes.where(F.isnotnull("carried_usd"))
        .withColumn(
            "guess", F.expr("coalesce(market_level + usual_premium, ln(carried_usd))")
        )
        .withColumnRenamed("close_usd", "actual_usd")
        .select("symbol", "price_date", "actual_usd", "carried_usd", "guess", *offsets)
    )


def backtest_gap_fill(
    closes: DataFrame, test_from: date, outlier_scale: float = JUMP_THRESHOLD
) -> Backtest:
    """Backtest imputation by treating each positive close from ``test_from`` onwards as missing.

    The initial estimate is the day's market level plus the series' usual premium. Weights fitted
    on earlier closes adjust it towards the forward-filled price and other premium estimates.
    Closes with an initial residual beyond ``outlier_scale`` are probably bad and are down-weighted.
    """
    samples = materialize(_build_features(closes), "gap-fill")
    is_held_out = F.col("price_date") >= test_from
    residual = F.expr("ln(actual_usd) - guess")
    weights = fit_weights(
        samples.where(~is_held_out), _FEATURES, residual, outlier_scale
    )
    # Clip the log price so that `exp` cannot overflow or underflow a double.
    estimate = F.exp(
        clip_symmetric(F.col("guess") + predict(weights, outlier_scale), 700.0)
    )
    predictions = samples.where(is_held_out).select(
        "symbol",
        "price_date",
        "actual_usd",
        "carried_usd",
        estimate.alias("estimate_usd"),
    )
    return evaluate(predictions, weights, "estimate_usd", "carried_usd")
