"""Classify market volatility into calm and turbulent regimes."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troygram.functions.pricing import percent_change
from troygram.measures.trends import TRADING_DAYS_PER_YEAR
from troygram.models.clusters import Clusters
from troygram.models.regression import robust_weight
from troygram.operators.calendar import date_window, cumulative_window
from troygram.operators.closes import consecutive_close_pairs
from troygram.runtime import materialize

# Converts a mean absolute daily return to an annualised standard deviation, assuming normality.
_ANNUALISATION_FACTOR = math.sqrt(math.pi / 2 * TRADING_DAYS_PER_YEAR)


def market_volatility(
    closes: DataFrame, half_window_days: int = 30, outlier_threshold: float = 0.08
) -> DataFrame:
    """Estimate annualised market ``volatility`` over a window centred on each day.

    Log returns from all series are divided by the square root of the number of weekdays they span;
    weekend returns are assigned to Monday. The market return is the daily median, which suppresses
    idiosyncratic noise. Its absolute value is averaged over ``half_window_days`` on either side,
    weighted by a triangular kernel and the number of observations. Market returns larger than
    ``outlier_threshold`` are down-weighted because they likely come from a single bad price.
    """
    weekday = F.weekday("price_date")
    trading_day = F.date_add(
        "price_date", F.when(weekday < 5, 0).otherwise(7 - weekday)
    )
    elapsed_weekdays = F.greatest(
        _cumulative_weekdays("price_date") - _cumulative_weekdays("prev_date"), F.lit(1)
    )
    median_return = F.percentile_approx(
        F.expr("ln(close_usd) - ln(prev_close)") / F.sqrt(elapsed_weekdays), 0.5, 500
    )
    sample_weight = F.count("*") * robust_weight(median_return, outlier_threshold)
    weight = (half_window_days + 1 - F.abs("offset")) * F.col("support")
    return (
        consecutive_close_pairs(closes)
        .groupBy(trading_day.alias("price_date"))
        .agg(F.abs(median_return).alias("size"), sample_weight.alias("support"))
        .withColumn(
            "offset",
            F.explode(F.sequence(F.lit(-half_window_days), F.lit(half_window_days))),
        )
        .groupBy(F.date_add("price_date", "offset").alias("price_date"))
        .agg(
            (
                F.sum(weight * F.col("size")) / F.sum(weight) * _ANNUALISATION_FACTOR
            ).alias("volatility")
        )
    )


def _cumulative_weekdays(date_col: str) -> Column:
    """Return a running count of weekdays (Monday to Friday)."""
    weeks = F.floor((F.unix_date(date_col) - F.weekday(date_col)) / 7)
    return 5 * weeks + F.least(F.weekday(date_col), F.lit(4))


def regime_calendar(closes: DataFrame, half_window_days: int = 30) -> DataFrame:
    """Return each day's market ``volatility`` and ``regime`` by fitting two volatility clusters.

    ``is_clear`` is false when volatility falls in the middle half of the range between centroids.
    """
    daily_volatility = materialize(
        market_volatility(closes, half_window_days), "volatility"
    )
    centroids = [
        centroid
        for (centroid,) in Clusters.fit(daily_volatility, ["volatility"], k=2).centres
    ]
    calm_centroid = min(centroids)
    turbulent_centroid = max(centroids)
    midpoint_offset = F.col("volatility") - (calm_centroid + turbulent_centroid) / 2
    return daily_volatility.withColumns(
        {
            "regime": F.when(midpoint_offset > 0, "turbulent").otherwise("calm"),
            "is_clear": F.abs(midpoint_offset)
            >= (turbulent_centroid - calm_centroid) / 4,
        }
    )


def segment_by_regime(closes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Split each series at market regime changes and compute its growth per segment.

    A segment with no ``is_clear`` day is merged into the previous one to avoid rapid switching near
    the boundary. A series starts in the 'unknown' regime if the calendar lacks its first days.
    """
    # The calendar has one row per day, so it can be broadcast regardless of the number of series.
    daily_segments = closes.join(
        F.broadcast(calendar), "price_date", "left"
    ).selectExpr(
        "*",
        "price_date AS end_date",
        "1L AS n_closes",
        "close_usd AS start_close",
        "close_usd AS end_close",
    )
    last_clear_regime = F.last(
        F.when(F.col("is_clear"), F.col("regime")), ignorenulls=True
    )
    first_known_regime = F.first("regime", ignorenulls=True)
    smoothed_regime = F.coalesce(
        last_clear_regime.over(cumulative_window()),
        first_known_regime.over(cumulative_window()),
        F.lit("unknown"),
    )
    return (
        daily_segments.transform(_merge_adjacent_segments)
        .withColumn("regime", smoothed_regime)
        .transform(_merge_adjacent_segments)
        .drop("is_clear")
        .withColumnsRenamed(
            {"price_date": "start_date", "volatility": "market_volatility"}
        )
        .withColumn("growth_pct", percent_change("end_close", "start_close"))
    )


def _merge_adjacent_segments(stretches: DataFrame) -> DataFrame:
    """Merge consecutive same-regime segments per series. ``price_date`` is the segment start."""
    regime_changed = ~F.col("regime").eqNullSafe(F.lag("regime").over(date_window()))
    total_weight_sql = "sum(n_closes) FILTER (WHERE volatility IS NOT NULL)"
    return (
        stretches.withColumn("changes", regime_changed)
        .withColumn(
            "stretch_no", F.count_if("changes").over(cumulative_window()).cast("int")
        )
        .groupBy("symbol", "stretch_no", "regime")
        .agg(
            F.min("price_date").alias("price_date"),
            F.max("end_date").alias("end_date"),
            F.sum("n_closes").alias("n_closes"),
            F.expr(f"sum(volatility * n_closes) / {total_weight_sql} AS volatility"),
            F.min_by("start_close", "price_date").alias("start_close"),
            F.max_by("end_close", "price_date").alias("end_close"),
            F.bool_or("is_clear").alias("is_clear"),
        )
    )
