"""Rolling, period-to-date, full-period and year-over-year measures on the daily price history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from troygram.functions.dates import period_end
from troygram.functions.means import (
    count_from_total,
    mean_from_total,
    price_total_over,
    with_trailing_totals,
)
from troygram.functions.pricing import percent_change
from troygram.operators.calendar import cumulative_window
from troygram.runtime import repartition_by_input_size


def _with_window_keys(history: DataFrame) -> DataFrame:
    """Repartition by symbol so the windows share one shuffle, then add their key columns."""
    return repartition_by_input_size(history, "symbol").withColumns(
        {
            "day_no": F.unix_date("price_date"),
            "month_end": period_end("price_date", "month"),
            "year_end": period_end("price_date", "year"),
        }
    )


def _day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-series range window bounded by calendar-day offsets from the current row."""
    return (
        Window.partitionBy("symbol")
        .orderBy("day_no")
        .rangeBetween(start_offset, end_offset)
    )


def rolling_trend(
    history: DataFrame, price_col: str = "sar_24k", spans: Sequence[int] = (7, 30, 365)
) -> DataFrame:
    """Compute the trailing mean and price count over each span of calendar days."""
    daily_prices = _with_window_keys(history).select(
        "symbol", "price_date", "day_no", price_col
    )
    return with_trailing_totals(
        daily_prices, price_col, "symbol", "day_no", spans
    ).select(
        "symbol",
        "price_date",
        price_col,
        *(mean_from_total(f"last_{days}").alias(f"mean_{days}d") for days in spans),
        *(count_from_total(f"last_{days}").alias(f"n_days_{days}") for days in spans),
    )


def period_to_date(history: DataFrame, price_col: str = "sar_24k") -> DataFrame:
    """Compute the month-to-date and year-to-date mean and price count for each day."""
    return (
        _with_window_keys(history)
        .withColumn(
            "ytd",
            price_total_over(price_col, cumulative_window(["symbol", "year_end"])),
        )
        .withColumn(
            "mtd",
            price_total_over(
                price_col, cumulative_window(["symbol", "year_end", "month_end"])
            ),
        )
        .select(
            "symbol",
            "price_date",
            price_col,
            count_from_total("mtd").alias("mtd_days"),
            mean_from_total("mtd").alias("mtd_mean"),
            count_from_total("ytd").alias("ytd_days"),
            mean_from_total("ytd").alias("ytd_mean"),
        )
    )


def with_period_means(history: DataFrame, price_col: str = "sar_24k") -> DataFrame:
    """Return each daily price with its full-month and full-year means."""
    year_window = Window.partitionBy("symbol", "year_end")
    month_window = Window.partitionBy("symbol", "year_end", "month_end")
    return (
        _with_window_keys(history)
        .withColumn("year_total", price_total_over(price_col, year_window))
        .withColumn("month_total", price_total_over(price_col, month_window))
        .select(
            "symbol",
            "price_date",
            price_col,
            "month_end",
            mean_from_total("month_total").alias("month_mean"),
            "year_end",
            mean_from_total("year_total").alias("year_mean"),
        )
    )


def same_day_last_year(history: DataFrame, price_col: str = "sar_24k") -> DataFrame:
    """Compare each price with the same date a year earlier. 29 February maps to the 28th."""
    # The prior date is 365 or 366 days back, so two single-day window frames avoid a self-join.
    lag_365d, lag_366d = (
        F.max(price_col).over(_day_range_window(-days, -days)) for days in (365, 366)
    )
    prior_price = F.when(
        F.datediff("price_date", "prior_date") == 365, lag_365d
    ).otherwise(lag_366d)
    return (
        _with_window_keys(history)
        .withColumn("prior_date", F.add_months("price_date", -12))
        .select(
            "symbol",
            "price_date",
            price_col,
            "prior_date",
            prior_price.alias("prior_price"),
        )
        .withColumn("change_pct", percent_change(price_col, "prior_price"))
    )
