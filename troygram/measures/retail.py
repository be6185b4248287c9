"""Retail prices by purity, tax scenario and currency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troygram.functions.columns import is_finite, is_positive
from troygram.functions.dates import to_day
from troygram.functions.pricing import karat_price, price_per_gram, round_price
from troygram.operators.closes import latest_quotes
from troygram.operators.lookups import for_each_option
from troygram.operators.prices import unpivot_karats
from troygram.settings import KARATS, PURE_KARAT, price_column


def _expand_by_currency(rows: DataFrame, pegs: DataFrame) -> DataFrame:
    valid_pegs = pegs.where(is_positive("sar_per_unit"))
    return for_each_option(rows, valid_pegs.select("currency", "sar_per_unit"))


def _expand_by_scenario(rows: DataFrame, rates: DataFrame) -> DataFrame:
    return for_each_option(
        rows, rates.where(is_finite("rate")).select("scenario", "rate")
    )


def _convert_currency(price_col: str) -> Column:
    return round_price(F.col(price_col) / F.col("sar_per_unit"))


def _with_tax(price_col: str) -> Column:
    return round_price(F.col(price_col) * (1 + F.col("rate")))


def convert_currencies(
    history: DataFrame, pegs: DataFrame, karats: Sequence[int] = KARATS
) -> DataFrame:
    """Convert daily prices per gram to each currency that has a positive peg."""
    prices = (
        _convert_currency(price_column(karat)).alias(f"price_{karat}k")
        for karat in karats
    )
    return _expand_by_currency(history, pegs).select(
        "symbol", "price_date", "currency", *prices
    )


def tax_scenarios(
    history: DataFrame, rates: DataFrame, karats: Sequence[int] = KARATS
) -> DataFrame:
    """Compute daily gross prices for each tax scenario that has a finite rate."""
    prices = (
        _with_tax(price_column(karat)).alias(f"gross_{karat}k") for karat in karats
    )
    return _expand_by_scenario(history, rates).select(
        "symbol", "price_date", "scenario", "rate", *prices
    )


def compare_karats(history: DataFrame, karats: Sequence[int] = KARATS) -> DataFrame:
    """Return the purity, price and spread to 24K for each series, day and karat."""
    return unpivot_karats(history, karats).select(
        "symbol",
        "price_date",
        "karat",
        (F.col("karat") / PURE_KARAT).alias("purity"),
        "price",
        (F.col("sar_24k") - F.col("price")).alias("spread_to_24k"),
    )


def latest_retail_prices(
    valid_quotes: DataFrame,
    instruments: DataFrame,
    grades: DataFrame,
    rates: DataFrame,
    pegs: DataFrame,
) -> DataFrame:
    """Return each listed instrument's latest price for every karat, tax scenario and currency.

    As on a receipt, the net and gross prices are each rounded before the next step uses them.
    """
    net_price = round_price(karat_price(price_per_gram("close_usd"), F.col("karat")))
    return (
        latest_quotes(valid_quotes)
        .join(instruments, "symbol", "left_semi")
        .transform(for_each_option, grades.select("karat"))
        .withColumn("net_sar", net_price)
        .transform(_expand_by_scenario, rates)
        .withColumn("gross_sar", _with_tax("net_sar"))
        .transform(_expand_by_currency, pegs)
        .select(
            "symbol",
            "karat",
            "scenario",
            "currency",
            to_day("ts").alias("quote_date"),
            "net_sar",
            "gross_sar",
            _convert_currency("gross_sar").alias("price"),
        )
    )
