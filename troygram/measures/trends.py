"""Per-series trend measures: OHLC, moving averages, streaks, drawdowns and seasonality.

All functions expect positive daily closes.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from troygram.functions.dates import Grain, period_end
from troygram.functions.pricing import price_per_gram, round_price
from troygram.operators.calendar import date_window, cumulative_window
from troygram.operators.closes import consecutive_close_pairs
from troygram.operators.walks import find_turns, with_ewma, thin, apply_per_series

TRADING_DAYS_PER_YEAR = 252


def period_ohlc(
    closes: DataFrame, grains: Sequence[Grain] = ("week", "month", "year")
) -> DataFrame:
    """Compute the open, high, low and close 24K price for each series and period with data."""
    periods = (
        F.struct(
            F.lit(grain).alias("grain"),
            period_end("price_date", grain).alias("period_end"),
        )
        for grain in grains
    )
    price = round_price(price_per_gram("close_usd")).alias("price")
    return (
        closes.repartition("symbol")
        .select("symbol", "price_date", price, F.inline(F.array(*periods)))
        .groupBy("grain", "symbol", "period_end")
        .agg(
            F.count("*").alias("n_days"),
            F.min_by("price", "price_date").alias("first_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", "price_date").alias("last_price"),
        )
    )


def max_drawdown(closes: DataFrame) -> DataFrame:
    """Compute each series' maximum drawdown and its recovery date.

    Ties between peaks or between drawdowns are broken by earliest date.
    """
    peak_key = F.expr("struct(-close_usd AS negated, price_date, close_usd)")
    trough_key = F.expr(
        "struct(close_usd / peak.close_usd AS ratio, price_date, close_usd, peak)"
    )
    has_recovered = F.expr(
        "trough.ratio < 1 AND price_date > trough.price_date AND close_usd >= trough.peak.close_usd"
    )
    return (
        closes.withColumn("peak", F.min(peak_key).over(cumulative_window()))
        .withColumn("trough", F.min(trough_key).over(Window.partitionBy("symbol")))
        .groupBy(
            "symbol",
            F.col("trough.peak.price_date").alias("peak_date"),
            F.col("trough.peak.close_usd").alias("peak_close"),
            F.col("trough.price_date").alias("trough_date"),
            F.col("trough.close_usd").alias("trough_close"),
            F.expr("(1 - trough.ratio) * 100 AS drawdown_pct"),
        )
        .agg(F.min(F.when(has_recovered, F.col("price_date"))).alias("recovery_date"))
    )


def yearly_volatility(closes: DataFrame) -> DataFrame:
    """Compute annualised volatility and the max and min close-to-close ratio per series and year."""
    price_ratio = F.col("close_usd") / F.col("prev_close")
    return (
        consecutive_close_pairs(closes)
        .groupBy("symbol", F.year("price_date").alias("price_year"))
        .agg(
            F.count("*").alias("n_moves"),
            F.max(price_ratio).alias("best_move"),
            F.min(price_ratio).alias("worst_move"),
            (
                F.stddev_samp(F.log(price_ratio)) * math.sqrt(TRADING_DAYS_PER_YEAR)
            ).alias("volatility"),
        )
    )


def price_streaks(closes: DataFrame, min_steps: int = 3) -> DataFrame:
    """Find streaks of at least ``min_steps`` consecutive price increases or decreases.

    Each streak's start is forward-filled to its last row, so a task need not hold a table of all
    its streaks.
    """
    series_window, sign = date_window(), F.col("sign")
    streak_start = F.when(
        F.col("opens"), F.struct("step_no", "prev_date", "prev_close")
    )
    return (
        consecutive_close_pairs(closes)
        .withColumn("sign", F.expr("int(signum(close_usd - prev_close))"))
        .withColumns(
            {
                "step_no": F.row_number().over(series_window),
                "opens": ~sign.eqNullSafe(F.lag(sign).over(series_window)),
                "ends": ~sign.eqNullSafe(F.lead(sign).over(series_window)),
            }
        )
        .withColumn(
            "opening", F.last(streak_start, ignorenulls=True).over(cumulative_window())
        )
        .where("ends AND sign != 0")
        .selectExpr(
            "symbol",
            "opening.prev_date AS start_date",
            "price_date AS end_date",
            "IF(sign > 0, 'up', 'down') AS direction",
            "step_no - opening.step_no + 1 AS n_steps",
            "opening.prev_close AS start_close",
            "close_usd AS end_close",
        )
        .where(F.col("n_steps") >= min_steps)
    )


def month_seasonality(closes: DataFrame) -> DataFrame:
    """Compute each calendar month's seasonal index, using only years with all twelve months."""
    year_window = Window.partitionBy("symbol", "year")
    return (
        closes.repartition("symbol")
        .groupBy(
            "symbol",
            F.year("price_date").alias("year"),
            F.month("price_date").alias("month_no"),
        )
        .agg(F.avg("close_usd").alias("level"))
        .withColumns(
            {
                "n_months": F.count("*").over(year_window),
                "year_level": F.avg("level").over(year_window),
            }
        )
        .where("n_months = 12")
        .groupBy("symbol", "month_no")
        .agg(
            F.count("*").alias("n_years"),
            F.expr("avg(level / year_level) AS season_index"),
        )
    )


def exponential_trend(
    closes: DataFrame, fast_alpha: float = 0.2, slow_alpha: float = 0.02
) -> DataFrame:
    """Add fast and slow EWMA trend lines. Each alpha is the weight of the latest close."""
    return with_ewma(closes, {"fast_trend": fast_alpha, "slow_trend": slow_alpha})


def turning_points(closes: DataFrame, reversal: float = 0.1) -> DataFrame:
    """Find the peaks and troughs after which the price reversed by at least ``reversal``."""
    detect_turns = partial(find_turns, reversal=reversal)
    turns = apply_per_series(
        closes, detect_turns, "turn_no int, turn_kind string, confirmed_date date"
    )
    return turns.select(
        "symbol", "turn_no", "turn_kind", "price_date", "close_usd", "confirmed_date"
    )


def downsample_closes(closes: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Flag as ``is_kept`` the closes needed for a piecewise linear fit within ``tolerance``."""
    return apply_per_series(
        closes, partial(thin, tolerance=tolerance), "is_kept boolean"
    )
