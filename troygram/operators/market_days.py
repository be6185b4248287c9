"""Trading calendars: the days on which each series' venue is open."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troygram.functions.dates import is_weekday
from troygram.operators.calendar import align_to_calendar, calendar_spine, forward_fill
from troygram.runtime import materialize, get_shuffle_partitions


def with_venue(rows: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add the series' ``venue``, or null if the symbol is not in ``instruments``."""
    return rows.join(instruments.select("symbol", "venue"), "symbol", "left")


def market_days(bounds: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build a :func:`calendar_spine` that excludes weekends and the holidays of each ``venue``."""
    holiday_dates = holidays.selectExpr("venue", "holiday_date AS price_date")
    weekdays = calendar_spine(bounds).where(is_weekday("price_date"))
    return weekdays.join(holiday_dates, ["venue", "price_date"], "left_anti")


def align_to_market_days(
    closes: DataFrame, instruments: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Align each series to its venue's trading calendar, between its first and last dates.

    Closes on non-trading days are dropped. Days without a close are flagged ``is_filled`` and
    forward-filled from the previous trading day. They remain null until the first trading-day close.
    """
    # Materialize the closes: they are used twice and are much smaller than the source quotes.
    closes = materialize(closes, "closes")
    bounds = closes.groupBy("symbol").agg(
        F.min("price_date").alias("first_date"), F.max("price_date").alias("last_date")
    )
    # Spark sizes tasks by their input, so it would otherwise explode the dates in too few tasks.
    repartitioned = with_venue(bounds, instruments).repartition(
        get_shuffle_partitions(closes.sparkSession)
    )
    aligned = align_to_calendar(closes, market_days(repartitioned, holidays))
    return forward_fill(
        aligned.withColumn("is_filled", F.isnull("close_usd")), ["close_usd"]
    )
