"""Per-series growth, risk and trend queries over the raw quotes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from troygram.measures import growth, trends
from troygram.operators.periods import period_means
from troygram.operators.prices import build_daily_prices
from troygram.queries import sql
from troygram.queries.inputs import ONLY_24K, REPORT_DATE, read_closes


def top_yoy_leaps(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each series' top three years by year-over-year growth in mean 24K price."""
    daily = build_daily_prices(read_closes(spark, data_dir, as_of), as_of, ONLY_24K)
    return growth.top_yoy_leaps(period_means(daily, "year", ONLY_24K))


TOP_YOY_LEAPS_SQL = f"""
    WITH {sql.CLOSES_CTE}, {sql.DAILY_CTE}, changes AS (
        SELECT symbol, price_date AS year_end, sar_24k AS mean_price,
               lag(sar_24k) OVER ({sql.SERIES_WINDOW}) AS prev_mean,
               {sql.percent_change("mean_price", "prev_mean")} AS change_pct
        FROM ({sql.period_averages("daily", "year")}))
    SELECT symbol,
           row_number() OVER (PARTITION BY symbol ORDER BY change_pct DESC, year_end)::INT
               AS leap_rank,
           year_end, mean_price, prev_mean, change_pct
    FROM changes WHERE change_pct IS NOT NULL QUALIFY leap_rank <= 3"""


def period_price_ranges(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute weekly, monthly and yearly OHLC of the 24K price for each series."""
    return trends.period_ohlc(read_closes(spark, data_dir, as_of, positive=True))


PERIOD_PRICE_RANGES_SQL = f"""
    WITH {sql.POSITIVE_CLOSES_CTE}
    SELECT grain, symbol,
           (date_trunc(grain, price_date) + ('1 ' || grain)::INTERVAL)::DATE - 1 AS period_end,
           count(*) AS n_days, arg_min(price, price_date) AS first_price, max(price) AS high_price,
           min(price) AS low_price, arg_max(price, price_date) AS last_price
    FROM (SELECT *, {sql.gram_price("close_usd")} AS price,
                 unnest(['week', 'month', 'year']) AS grain
          FROM closes)
    GROUP BY grain, symbol, period_end"""


def max_drawdown(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute each series' maximum drawdown and its recovery date."""
    return trends.max_drawdown(read_closes(spark, data_dir, as_of, positive=True))


MAX_DRAWDOWN_SQL = f"""
    WITH {sql.POSITIVE_CLOSES_CTE},
    highs AS (SELECT *, max(close_usd) OVER ({sql.SERIES_WINDOW}) AS peak_close FROM closes),
    troughs AS (
        SELECT symbol, min(price_date) OVER (PARTITION BY symbol, peak_close) AS peak_date,
               peak_close, price_date AS trough_date, close_usd AS trough_close
        FROM highs
        QUALIFY row_number() OVER (PARTITION BY symbol
                                   ORDER BY close_usd / peak_close, price_date) = 1)
    SELECT *, (1 - trough_close / peak_close) * 100 AS drawdown_pct,
           (SELECT min(price_date) FROM closes c
            WHERE c.symbol = t.symbol AND price_date > trough_date AND close_usd >= peak_close
              AND trough_close < peak_close) AS recovery_date
    FROM troughs t"""


def yearly_volatility(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute annualized volatility and the best and worst price moves per series and year."""
    return trends.yearly_volatility(read_closes(spark, data_dir, as_of, positive=True))


YEARLY_VOLATILITY_SQL = f"""
    WITH {sql.POSITIVE_CLOSES_CTE}, {sql.LAGGED_CLOSES_CTE}
    SELECT symbol, year(price_date)::INT AS price_year, count(*) AS n_moves,
           max(close_usd / prev_close) AS best_move, min(close_usd / prev_close) AS worst_move,
           stddev_samp(ln(close_usd / prev_close)) * sqrt(252) AS volatility
    FROM steps WHERE prev_close IS NOT NULL GROUP BY symbol, price_year"""


def price_streaks(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find streaks of at least three consecutive price increases or decreases in each series."""
    return trends.price_streaks(read_closes(spark, data_dir, as_of, positive=True))


PRICE_STREAKS_SQL = f"""
    WITH {sql.POSITIVE_CLOSES_CTE}, {sql.LAGGED_CLOSES_CTE},
    directed AS (SELECT *, CASE WHEN close_usd > prev_close THEN 'up'
                                WHEN close_usd < prev_close THEN 'down' END AS direction
                 FROM steps),
    islands AS (SELECT *, row_number() OVER ({sql.SERIES_WINDOW})
                    - row_number() OVER (PARTITION BY symbol, direction ORDER BY price_date) AS run
                FROM directed)
    SELECT symbol, min(prev_date) AS start_date, max(price_date) AS end_date, direction,
           count(*)::INT AS n_steps, arg_min(prev_close, price_date) AS start_close,
           arg_max(close_usd, price_date) AS end_close
    FROM islands WHERE direction IS NOT NULL GROUP BY symbol, direction, run HAVING n_steps >= 3"""


def month_seasonality(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute each series' seasonal index by calendar month, relative to the yearly mean."""
    return trends.month_seasonality(read_closes(spark, data_dir, as_of, positive=True))


MONTH_SEASONALITY_SQL = f"""
    WITH {sql.POSITIVE_CLOSES_CTE},
    months AS (SELECT symbol, year(price_date) AS year_no, month(price_date)::INT AS month_no,
                      avg(close_usd) AS month_mean
               FROM closes GROUP BY ALL),
    years AS (SELECT symbol, year_no, avg(month_mean) AS year_mean
              FROM months GROUP BY ALL HAVING count(*) = 12)
    SELECT symbol, month_no, count(*) AS n_years, avg(month_mean / year_mean) AS season_index
    FROM months JOIN years USING (symbol, year_no) GROUP BY ALL"""


def fit_growth_trend(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Fit a log-linear trend to each series and return its annual log growth rate and R-squared."""
    return growth.fit_growth_trend(read_closes(spark, data_dir, as_of, positive=True))


FIT_GROWTH_TREND_SQL = f"""
    WITH {sql.POSITIVE_CLOSES_CTE}
    SELECT symbol, count(*) AS n_closes, regr_slope(y, x) * 365.25 AS log_growth_per_year,
           exp(regr_intercept(y, x)) AS trend_close,
           if(min(y) = max(y), NULL, regr_r2(y, x)) AS r_squared
    FROM (SELECT symbol, ln(close_usd) AS y,
                 price_date - max(price_date) OVER (PARTITION BY symbol) AS x
          FROM closes)
    GROUP BY symbol HAVING n_closes >= 3"""


def exponential_trend(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute fast and slow exponential moving averages for each series."""
    return trends.exponential_trend(read_closes(spark, data_dir, as_of, positive=True))


def trend_turning_points(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Split each series into up- and downtrends at turning points confirmed by a 10% reversal."""
    return trends.turning_points(read_closes(spark, data_dir, as_of, positive=True))


def simplify_trend_chart(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return all closes, flagging those a downsampled chart needs to stay within 2% tolerance."""
    return trends.downsample_closes(read_closes(spark, data_dir, as_of, positive=True))
