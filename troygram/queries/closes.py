"""Queries that transform raw quotes into daily series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from troygram.operators import calendar
from troygram.operators.closes import closes_with_counts
from troygram.operators.market_days import align_to_market_days
from troygram.operators.prices import convert_quotes
from troygram.queries import sql
from troygram.queries.inputs import REPORT_DATE, read_closes, read_valid_quotes
from troygram.sources.tables import read_table


def convert_quotes_per_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every raw quote to SAR per gram for each karat."""
    return convert_quotes(read_table(spark, data_dir, "quotes"))


CONVERT_QUOTES_PER_GRAM_SQL = f"""
    SELECT seq, symbol, ts::DATE AS price_date, {sql.gram_prices("real_close")}
    FROM (SELECT DISTINCT *, if(isfinite(close_usd), close_usd, NULL) AS real_close FROM quotes)"""


def daily_closes(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the closing quote and quote count for each series and day."""
    return closes_with_counts(read_valid_quotes(spark, data_dir, as_of))


DAILY_CLOSES_SQL = f"""
    WITH {sql.VALID_QUOTES_CTE}, {sql.CLOSES_CTE}
    SELECT symbol, price_date, seq, ts, close_usd, n_quotes FROM closes
    JOIN (SELECT symbol, price_date, count(*) AS n_quotes FROM counted GROUP BY ALL)
        USING (symbol, price_date)"""


def fill_calendar(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Expand each series to a full calendar, forward-filling missing closes."""
    return calendar.forward_fill_calendar(
        read_closes(spark, data_dir, as_of), as_of
    ).selectExpr(
        "symbol",
        "price_date",
        "IF(price_date = close_date, close_usd, NULL) AS own_close",
        "close_usd AS filled_close",
        "close_date",
        "datediff(price_date, close_date) AS age_days",
    )


FILL_CALENDAR_SQL = f"""
    WITH {sql.CLOSES_CTE}
    SELECT symbol, price_date, own.close_usd AS own_close, d.close_usd AS filled_close, close_date,
           (price_date - close_date)::INT AS age_days
    FROM ({sql.forward_fill()}) d LEFT JOIN closes own USING (symbol, price_date)"""


def interpolate_gaps(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Expand each series to a full calendar, linearly interpolating gaps for smoother charts."""
    interpolated = calendar.interpolate_gaps(read_closes(spark, data_dir, as_of), as_of)
    return interpolated.select("symbol", "price_date", "usd_ounce", "fill_kind")


INTERPOLATE_GAPS_SQL = f"""
    WITH {sql.CLOSES_CTE} SELECT symbol, price_date, usd_ounce, fill_kind FROM ({sql.interpolate()})"""


def market_day_closes(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Align each series to its venue's trading calendar, for metrics that weekends would dilute."""
    return align_to_market_days(
        read_closes(spark, data_dir, as_of),
        read_table(spark, data_dir, "instruments"),
        read_table(spark, data_dir, "market_holidays"),
    )


MARKET_DAY_CLOSES_SQL = f"""
    WITH {sql.CLOSES_CTE}
    SELECT symbol, price_date, venue,
           last(c.close_usd IGNORE NULLS) OVER ({sql.SERIES_WINDOW}) AS close_usd,
           c.close_usd IS NULL AS is_filled
    FROM (SELECT symbol, {sql.date_range("min(price_date)", "max(price_date)")} AS price_date
          FROM closes GROUP BY symbol) d
    LEFT JOIN instruments i USING (symbol) LEFT JOIN closes c USING (symbol, price_date)
    WHERE isodow(price_date) <= 5
      AND NOT EXISTS (SELECT 1 FROM market_holidays h
                      WHERE h.venue = i.venue AND h.holiday_date = d.price_date)"""
