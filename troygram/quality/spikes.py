"""Four outlier detection methods for closes. None of them modifies or drops a stored price."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troygram.functions.pricing import relative_difference
from troygram.functions.windows import sorted_array_median, sorted_values_at_offsets
from troygram.operators.calendar import date_window
from troygram.operators.closes import with_previous_close
from troygram.operators.medians import daily_medians
from troygram.operators.walks import clip_moves, apply_per_series
from troygram.settings import JUMP_THRESHOLD


def flag_jumps(closes: DataFrame, threshold: float = JUMP_THRESHOLD) -> DataFrame:
    """Flag jumps from the previous close. The reversal after a spike is also flagged."""
    is_jump = F.coalesce(
        relative_difference("close_usd", "prev_close") > threshold, F.lit(False)
    )
    ratio = F.try_divide("close_usd", "prev_close")
    return with_previous_close(closes).withColumns({"ratio": ratio, "is_jump": is_jump})


def local_median_spikes(
    closes: DataFrame, reach: int = 5, threshold: float = JUMP_THRESHOLD
) -> DataFrame:
    """Flag spikes against a centered rolling median, which tracks sustained level shifts."""
    is_spike = relative_difference("close_usd", "local_median") > threshold
    return (
        closes.withColumn(
            "around",
            sorted_values_at_offsets(
                "close_usd", date_window(), range(-reach, reach + 1)
            ),
        )
        .withColumn("local_median", sorted_array_median("around"))
        .withColumn("is_spike", is_spike)
        .withColumn("repaired_close", F.expr("IF(is_spike, local_median, close_usd)"))
        .drop("around")
    )


def consensus_outliers(
    closes: DataFrame, min_symbols: int = 3, threshold: float = JUMP_THRESHOLD
) -> DataFrame:
    """Return the closes that are outliers against the day's exact median across all series."""
    # One row per calendar day, so it is safe to broadcast regardless of the number of series.
    market_medians = daily_medians(closes, "close_usd").where(F.col("n") >= min_symbols)
    return (
        closes.join(F.broadcast(market_medians), "price_date")
        .where(relative_difference("close_usd", "median") > threshold)
        .selectExpr(*closes.columns, "median AS market_median", "n AS n_symbols")
    )


def clip_spikes(closes: DataFrame, deviations: float = 4.0) -> DataFrame:
    """Find each series' outlier log returns by sigma clipping, iterating until none remain.

    Iteration is needed because a large spike inflates the standard deviation and masks others.
    """
    clip_series = partial(clip_moves, deviations=deviations)
    return apply_per_series(closes, clip_series, "log_move double, round_no int")
