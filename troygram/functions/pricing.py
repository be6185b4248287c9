"""Conversion, rounding and comparison of prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from troygram.functions.columns import ColumnOrName, as_column
from troygram.settings import PURE_KARAT, STANDARD_PRICING, Pricing, price_column


def round_price(price: ColumnOrName, decimals: int = 2) -> Column:
    """Scale, round half to even and scale back, all in double precision.

    This matches NumPy's rounding, so prices agree to the cent with sheets generated by pandas.
    Spark's ``round`` and ``bround`` use decimals and give 1.02 for 1.015, whereas this gives 1.01.
    """
    scale = 10.0**decimals
    return F.rint(as_column(price) * scale) / scale


def price_per_gram(
    usd_per_ounce: ColumnOrName, pricing: Pricing = STANDARD_PRICING
) -> Column:
    """Convert USD per ounce to unrounded SAR per gram of pure gold."""
    return as_column(usd_per_ounce) / pricing.grams_per_ounce * pricing.sar_per_usd


def karat_price(pure_price: ColumnOrName, karat: Column | int) -> Column:
    """Return the unrounded price for a karat, given the price of pure gold."""
    return as_column(pure_price) * (karat / PURE_KARAT)


def karat_prices(
    usd_per_ounce: ColumnOrName, pricing: Pricing = STANDARD_PRICING
) -> dict[str, Column]:
    """Return karat prices by column name, each rounded once from the unrounded 24K price."""
    pure_price = price_per_gram(usd_per_ounce, pricing)
    return {
        price_column(karat): round_price(
            karat_price(pure_price, karat), pricing.decimals
        )
        for karat in pricing.karats
    }


def percent_change(price: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percent change from ``base``, or null if either is null or ``base`` is zero."""
    return (F.try_divide(price, base) - 1) * 100


def relative_difference(price: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the absolute difference relative to ``base``, or null if ``base`` is null or zero."""
    return F.abs(F.try_divide(price, base) - 1)
