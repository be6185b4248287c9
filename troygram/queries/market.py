"""Cross-series comparisons and market-wide statistics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from troygram.measures import market
from troygram.measures.growth import growth_leaders
from troygram.queries import sql
from troygram.queries.inputs import REPORT_DATE, read_closes, read_valid_quotes
from troygram.sources.tables import read_table

# Symbol used as the benchmark for the global gold price.
BENCHMARK = "AUBENCH"


def benchmark_premium(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Compute each series' monthly mean price ratio to the benchmark using an as-of join."""
    return market.benchmark_premium(
        read_valid_quotes(spark, data_dir, as_of, positive=True), benchmark
    )


BENCHMARK_PREMIUM_SQL = f"""
    WITH {sql.POSITIVE_QUOTES_CTE},
    standards AS (SELECT ts, arg_max(close_usd, seq) AS close_usd FROM counted
                  WHERE symbol = '{BENCHMARK}' GROUP BY ts),
    paired AS (SELECT symbol, last_day(price_date) AS month_end,
                      if(q.ts <= b.ts + INTERVAL 96 HOURS, q.close_usd / b.close_usd, NULL) AS ratio
               FROM counted q ASOF LEFT JOIN standards b ON q.ts >= b.ts
               WHERE symbol <> '{BENCHMARK}')
    SELECT symbol, month_end, count(*) AS n_quotes, count(ratio) AS n_paired,
           avg(ratio) AS mean_ratio
    FROM paired GROUP BY ALL"""


def yearly_growth_leaders(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each year's top ten series by year-over-year growth."""
    closes_df = read_closes(spark, data_dir, as_of, positive=True)
    return growth_leaders(closes_df, read_table(spark, data_dir, "instruments"))


YEARLY_GROWTH_LEADERS_SQL = f"""
    WITH {sql.POSITIVE_CLOSES_CTE},
    years AS (SELECT symbol, year(price_date)::INT AS price_year,
                     arg_max(close_usd, price_date) AS last_close
              FROM closes GROUP BY ALL)
    SELECT y.price_year,
           row_number() OVER (PARTITION BY y.price_year
                              ORDER BY y.last_close / p.last_close DESC, y.symbol)::INT
               AS growth_rank,
           y.symbol, title, p.last_close AS prev_close, y.last_close,
           y.last_close / p.last_close AS growth_factor
    FROM years y JOIN years p ON p.symbol = y.symbol AND p.price_year = y.price_year - 1
    LEFT JOIN instruments i ON i.symbol = y.symbol
    QUALIFY growth_rank <= 10"""


def approx_price_bands(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate yearly tick price quantiles per series and market-wide, within 0.2% rank error."""
    return market.price_bands(read_valid_quotes(spark, data_dir, as_of, positive=True))


def approx_series_counts(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate the raw layer's distinct series and series-day counts by month, year and overall."""
    return market.series_counts(read_valid_quotes(spark, data_dir, as_of))


def approx_jump_thresholds(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate typical and extreme daily moves by instrument kind and year to tune jump detection."""
    closes_df = read_closes(spark, data_dir, as_of, positive=True)
    return market.jump_thresholds(closes_df, read_table(spark, data_dir, "instruments"))
