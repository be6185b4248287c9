"""Retail price queries by karat, tax scenario and currency."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from troygram.measures import retail
from troygram.queries import sql
from troygram.queries.inputs import REPORT_DATE, read_history, read_valid_quotes
from troygram.sources.tables import read_table

_PEGS = "(SELECT list(p) FROM currency_pegs p WHERE isfinite(sar_per_unit) AND sar_per_unit > 0)"
_TAXES = "(SELECT list(t) FROM tax_rates t WHERE isfinite(rate))"


def currency_view(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Convert the stored daily prices per gram to each display currency."""
    pegs = read_table(spark, data_dir, "currency_pegs")
    return retail.convert_currencies(read_history(spark, data_dir, as_of), pegs)


def _converted_price_sql(karat: int) -> str:
    return f"{sql.round_to_cents(f'sar_{karat}k / peg.sar_per_unit')} AS price_{karat}k"


CURRENCY_VIEW_SQL = f"""
    WITH {sql.HISTORY_CTE}
    SELECT symbol, price_date, peg.currency, {sql.per_karat(_converted_price_sql)}
    FROM (SELECT *, unnest({_PEGS}) AS peg FROM history)"""


def tax_scenarios(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Apply each tax scenario to the stored daily prices per gram."""
    rates = read_table(spark, data_dir, "tax_rates")
    return retail.tax_scenarios(read_history(spark, data_dir, as_of), rates)


def _gross_price_sql(karat: int) -> str:
    return f"{sql.round_to_cents(f'sar_{karat}k * (1 + tax.rate)')} AS gross_{karat}k"


TAX_SCENARIOS_SQL = f"""
    WITH {sql.HISTORY_CTE}
    SELECT symbol, price_date, tax.scenario, tax.rate, {sql.per_karat(_gross_price_sql)}
    FROM (SELECT *, unnest({_TAXES}) AS tax FROM history)"""


def compare_karats(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each karat's price, purity and spread to 24K."""
    return retail.compare_karats(read_history(spark, data_dir, as_of))


COMPARE_KARATS_SQL = f"""
    WITH {sql.HISTORY_CTE}
    SELECT symbol, price_date, karat, karat / 24 AS purity, price, sar_24k - price AS spread_to_24k
    FROM ({sql.unpivot_karats("history")})"""


def retail_price_board(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the latest retail price for each instrument, karat, tax scenario and currency."""
    return retail.latest_retail_prices(
        read_valid_quotes(spark, data_dir, as_of, positive=True),
        read_table(spark, data_dir, "instruments"),
        read_table(spark, data_dir, "karat_grades"),
        read_table(spark, data_dir, "tax_rates"),
        read_table(spark, data_dir, "currency_pegs"),
    )


RETAIL_PRICE_BOARD_SQL = f"""
    WITH {sql.POSITIVE_QUOTES_CTE},
    latest AS (SELECT * FROM counted SEMI JOIN instruments USING (symbol)
               QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, seq DESC) = 1),
    net AS (SELECT *, {sql.gram_price("close_usd", "karat")} AS net_sar
            FROM (SELECT *, unnest((SELECT list(karat) FROM karat_grades)) AS karat FROM latest)),
    gross AS (SELECT *, {sql.round_to_cents("net_sar * (1 + tax.rate)")} AS gross_sar
              FROM (SELECT *, unnest({_TAXES}) AS tax FROM net))
    SELECT symbol, karat, tax.scenario, peg.currency, price_date AS quote_date, net_sar, gross_sar,
           {sql.round_to_cents("gross_sar / peg.sar_per_unit")} AS price
    FROM (SELECT *, unnest({_PEGS}) AS peg FROM gross)"""
