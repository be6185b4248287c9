"""Monthly and yearly means of daily prices.

Each row is dated on the last calendar day of its period, even if that date is in the future.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troygram.functions.dates import period_end
from troygram.functions.means import sum_totals, mean_from_total, price_total
from troygram.operators.calendar import date_window
from troygram.settings import STANDARD_PRICING, Pricing

Period = Literal["month", "year"]

_MONTHS_PER_PERIOD = {"month": 1, "year": 12}


def _total_columns(pricing: Pricing) -> dict[str, str]:
    return {price: f"{price}_total" for price in pricing.columns}


def period_totals(
    daily: DataFrame,
    grain: Period,
    pricing: Pricing = STANDARD_PRICING,
    also: Sequence[Column] = (),
    *,
    rounded: bool = False,
) -> DataFrame:
    """Compute ``n_days``, ``last_date`` and exact price totals per series and non-empty period.

    ``also`` lists additional aggregates over the period's rows. Set ``rounded`` only if prices are
    already rounded to cents, as all prices built from quotes are.
    """
    total_columns = _total_columns(pricing).items()
    return daily.groupBy(
        "symbol", period_end("price_date", grain).alias("price_date")
    ).agg(
        F.count("*").alias("n_days"),
        F.max("price_date").alias("last_date"),
        *(
            price_total(price, pricing.decimals, rounded).alias(total)
            for price, total in total_columns
        ),
        *also,
    )


def roll_up(
    totals: DataFrame, grain: Period, pricing: Pricing = STANDARD_PRICING
) -> DataFrame:
    """Roll up period totals to ``grain``: months into years, or partial months into one month."""
    return totals.groupBy(
        "symbol", period_end("price_date", grain).alias("price_date")
    ).agg(
        F.sum("n_days").alias("n_days"),
        F.max("last_date").alias("last_date"),
        *(sum_totals(total).alias(total) for total in _total_columns(pricing).values()),
    )


def with_means(totals: DataFrame, pricing: Pricing = STANDARD_PRICING) -> DataFrame:
    """Add mean prices to period totals, using the original price column names."""
    total_columns = _total_columns(pricing).items()
    return totals.withColumns(
        {
            price: mean_from_total(total, pricing.decimals)
            for price, total in total_columns
        }
    )


def period_means(
    daily: DataFrame,
    grain: Period,
    pricing: Pricing = STANDARD_PRICING,
    also: Sequence[Column] = (),
    *,
    rounded: bool = False,
) -> DataFrame:
    """Compute ``n_days`` and mean prices per series and non-empty period."""
    means = with_means(
        period_totals(daily, grain, pricing, also, rounded=rounded), pricing
    )
    return means.drop("last_date", *_total_columns(pricing).values())


def complete_periods(periods: DataFrame, grain: Period) -> DataFrame:
    """Add a row with ``n_days = 0`` and null values for each missing period within a series."""
    step_months = _MONTHS_PER_PERIOD[grain]
    month_index = F.year("price_date") * 12 + F.month("price_date")
    empty_months = F.coalesce(
        F.lead(month_index).over(date_window()) - month_index - step_months, F.lit(0)
    )
    offsets = F.expr(f"explode(sequence(0, _empty_months, {step_months}))")
    exploded = periods.withColumn("_empty_months", empty_months).withColumn(
        "_offset", offsets
    )
    value_columns = [
        name
        for name in periods.columns
        if name not in ("symbol", "price_date", "n_days")
    ]
    return exploded.selectExpr(
        "symbol",
        "last_day(add_months(price_date, _offset)) AS price_date",
        "IF(_offset = 0, n_days, 0) AS n_days",
        *(f"IF(_offset = 0, `{name}`, NULL) AS `{name}`" for name in value_columns),
    )


def period_averages(
    daily: DataFrame, grain: Period, pricing: Pricing = STANDARD_PRICING
) -> DataFrame:
    """Compute mean prices for every period in a series' date range, including empty periods."""
    # Repartition by series so the aggregation and the gap-filling window share one shuffle.
    return complete_periods(
        period_means(daily.repartition("symbol"), grain, pricing), grain
    )


def monthly_averages(
    daily: DataFrame, pricing: Pricing = STANDARD_PRICING
) -> DataFrame:
    return period_averages(daily, "month", pricing)


def yearly_averages(daily: DataFrame, pricing: Pricing = STANDARD_PRICING) -> DataFrame:
    """Compute yearly means of daily prices, which differ from averages of the monthly means."""
    return period_averages(daily, "year", pricing)
