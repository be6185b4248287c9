"""Conversion of closes per ounce into daily prices per gram."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troygram.functions.columns import finite_or_null
from troygram.functions.dates import to_day
from troygram.functions.pricing import karat_prices
from troygram.operators.calendar import forward_fill_calendar, is_forward_filled
from troygram.runtime import repartition_by_input_size
from troygram.settings import KARATS, STANDARD_PRICING, Pricing, price_column


def with_prices(closes: DataFrame, pricing: Pricing = STANDARD_PRICING) -> DataFrame:
    """Add the price per gram for each karat, derived from ``close_usd``."""
    return closes.withColumns(karat_prices("close_usd", pricing))


def project_daily(rows: DataFrame, pricing: Pricing = STANDARD_PRICING) -> DataFrame:
    """Select the columns of a published price table: symbol, date and prices."""
    return rows.selectExpr("symbol", "price_date", *pricing.columns)


def unpivot_karats(rows: DataFrame, karats: Sequence[int] = KARATS) -> DataFrame:
    """Unpivot to one row per karat, adding ``karat`` and ``price``. Null prices are kept."""
    stack_args = ", ".join(f"{karat}, {price_column(karat)}" for karat in karats)
    return rows.selectExpr("*", f"stack({len(karats)}, {stack_args}) AS (karat, price)")


def convert_quotes(quotes: DataFrame, pricing: Pricing = STANDARD_PRICING) -> DataFrame:
    """Deduplicate quotes and convert them to prices per gram, or null if the close is not finite."""
    deduped = quotes.select(
        "seq",
        "symbol",
        to_day("ts").alias("price_date"),
        finite_or_null("close_usd").alias("close_usd"),
    ).distinct()
    return with_prices(deduped, pricing).drop("close_usd")


def build_daily_prices(
    closes: DataFrame,
    as_of: date,
    pricing: Pricing = STANDARD_PRICING,
    *,
    since: Column | None = None,
) -> DataFrame:
    """Build prices per gram for every day from each series' first close through ``as_of``.

    Days before ``since`` are excluded, but their closes can still forward-fill later days.
    """
    # Convert after repartitioning to avoid shuffling the price columns.
    return forward_fill_calendar(
        with_prices(repartition_by_input_size(closes, "symbol"), pricing),
        as_of,
        since=since,
    )


def project_clean(daily: DataFrame, pricing: Pricing = STANDARD_PRICING) -> DataFrame:
    """Select the clean layer's columns: daily prices, their source close and a forward-fill flag."""
    return daily.select(
        "symbol",
        "price_date",
        F.col("close_usd").alias("usd_ounce"),
        is_forward_filled().alias("is_filled"),
        *pricing.columns,
    )
