"""Audits of missing closes: why they are missing and how gap filling affects the means."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troygram.functions.dates import day_after, day_before, period_end
from troygram.functions.means import count_from_total, mean_from_total, price_total
from troygram.functions.pricing import round_price
from troygram.operators.calendar import (
    forward_fill_calendar,
    find_gaps,
    interpolate_gaps,
    is_forward_filled,
    merge_ranges,
)
from troygram.operators.market_days import market_days, with_venue


def missing_market_days(
    closes: DataFrame, instruments: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return the trading days within each series' date range that have no close."""
    gaps = find_gaps(closes).where("NOT weekend_only")
    bounds = gaps.select(
        "symbol",
        F.col("gap_start").alias("first_date"),
        F.col("gap_end").alias("last_date"),
        day_before("gap_start").alias("prev_date"),
        day_after("gap_end").alias("next_date"),
    )
    return market_days(with_venue(bounds, instruments), holidays).selectExpr(
        "symbol", "price_date AS missing_date", "venue", "prev_date", "next_date"
    )


def refetch_requests(missing_days: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Build vendor requests, as half-open date ranges, that cover :func:`missing_market_days`.

    Ranges separated by up to ``max_gap_days`` non-missing days are merged, because refetching
    those days is cheaper than making another request.
    """
    ranges = missing_days.withColumnRenamed("missing_date", "start_date")
    ranges = ranges.withColumn("end_date", day_after("start_date"))
    return merge_ranges(ranges, max_gap_days).withColumnRenamed("n_days", "n_missing")


def compare_fill_methods(closes: DataFrame, as_of: date) -> DataFrame:
    """Compute the monthly mean close with gaps skipped, forward-filled and interpolated."""
    observed_close = F.when(~is_forward_filled(), F.col("close_usd"))
    return (
        interpolate_gaps(closes, as_of)
        .groupBy("symbol", period_end("price_date", "month").alias("month_end"))
        .agg(
            F.count("*").alias("n_days"),
            F.count(observed_close).alias("n_observed"),
            F.avg(observed_close).alias("observed_mean"),
            F.avg("close_usd").alias("carried_mean"),
            F.avg("usd_ounce").alias("interpolated_mean"),
        )
    )


def skipped_day_bias(history: DataFrame, price_col: str = "sar_24k") -> DataFrame:
    """Compare the stored mean with the forward-filled mean for each month that has gaps.

    Daily runs never write the weekends between them, while a backfill does. ``bias_sar`` is the
    part of a published mean caused by the run schedule rather than by the market.
    """
    prices = history.select("symbol", "price_date", price_col).dropna(
        subset=[price_col]
    )
    monthly_totals = (
        forward_fill_calendar(prices, end=F.col("price_date"))
        .withColumn("stored", F.when(~is_forward_filled(), F.col(price_col)))
        .groupBy("symbol", period_end("price_date", "month").alias("month_end"))
        .agg(
            price_total("stored").alias("stored"),
            price_total(price_col).alias("filled"),
        )
    )
    monthly_means = monthly_totals.select(
        "symbol",
        "month_end",
        count_from_total("stored").alias("n_stored"),
        (count_from_total("filled") - count_from_total("stored")).alias("n_skipped"),
        mean_from_total("stored").alias("stored_mean"),
        mean_from_total("filled").alias("filled_mean"),
    )
    bias = round_price(F.col("stored_mean") - F.col("filled_mean"))
    return monthly_means.where("n_skipped > 0").withColumn("bias_sar", bias)
