"""Dashboard metrics computed from the stored price histories."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from troygram.measures import growth, market, time_intelligence
from troygram.operators.periods import period_means, yearly_averages
from troygram.plans.histories import publish_dashboard_model
from troygram.queries import sql
from troygram.queries.inputs import ONLY_24K, REPORT_DATE, read_history
from troygram.runtime import create_scratch_dir
from troygram.sources.tables import read_table


def build_dashboard_model(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build the dashboard table: daily prices with monthly and yearly means and instrument data."""
    return publish_dashboard_model(
        read_history(spark, data_dir, as_of),
        read_table(spark, data_dir, "instruments"),
        create_scratch_dir(spark, "model"),
    )


BUILD_DASHBOARD_MODEL_SQL = f"""
    WITH {sql.HISTORY_CTE}
    SELECT h.symbol, h.price_date, h.sar_24k, m.price_date AS month_end, m.sar_24k AS month_mean,
           y.price_date AS year_end, y.sar_24k AS year_mean, title, venue
    FROM history h
    JOIN ({sql.period_averages("history", "month")}) m
        ON m.symbol = h.symbol AND m.price_date = last_day(h.price_date)
    JOIN ({sql.period_averages("history", "year")}) y
        ON y.symbol = h.symbol AND y.price_date = {sql.year_end("h.price_date")}
    LEFT JOIN instruments i ON i.symbol = h.symbol"""


def price_kpis(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute price KPIs per series and karat: first, latest, low, high, mean and total growth."""
    return growth.price_kpis(read_history(spark, data_dir, as_of))


PRICE_KPIS_SQL = f"""
    WITH {sql.HISTORY_CTE}
    SELECT symbol, karat, count(*) AS n_days,
           min(price_date) AS first_date, arg_min(price, price_date) AS first_price,
           max(price_date) AS latest_date, arg_max(price, price_date) AS latest_price,
           first(price_date ORDER BY price, price_date) AS low_date, min(price) AS low_price,
           first(price_date ORDER BY price DESC, price_date) AS high_date, max(price) AS high_price,
           {sql.exact_mean("price")} AS mean_price,
           {sql.percent_change("latest_price", "first_price")} AS growth_pct
    FROM ({sql.unpivot_karats("history")}) WHERE price IS NOT NULL GROUP BY symbol, karat"""


def yoy_growth(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the year-over-year growth in mean price per series and karat."""
    return growth.yoy_growth(yearly_averages(read_history(spark, data_dir, as_of)))


YOY_GROWTH_SQL = f"""
    WITH {sql.HISTORY_CTE}, yearly AS ({sql.period_averages("history", "year")})
    SELECT symbol, karat, price_date AS year_end, price AS mean_price,
           lag(price) OVER (PARTITION BY symbol, karat ORDER BY price_date) AS prev_mean,
           price - prev_mean AS change_sar, {sql.percent_change("price", "prev_mean")} AS change_pct
    FROM ({sql.unpivot_karats("yearly")})"""


def period_change(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the day-over-day and month-over-month changes in each series' 24K price."""
    daily = read_history(spark, data_dir, as_of).repartition("symbol")
    daily_changes, monthly_changes = (
        growth.period_change(df, "sar_24k", grain).selectExpr(
            f"'{grain}' AS grain",
            "symbol",
            "price_date AS period_end",
            "sar_24k AS price",
            "prev_price",
            "change_sar",
            "change_pct",
        )
        for grain, df in (
            ("day", daily),
            ("month", period_means(daily, "month", ONLY_24K)),
        )
    )
    return daily_changes.unionByName(monthly_changes)


PERIOD_CHANGE_SQL = f"""
    WITH {sql.HISTORY_CTE}, periods AS (
        SELECT 'day' AS grain, symbol, price_date AS period_end, price_date - 1 AS prev_end,
               sar_24k AS price
        FROM history
        UNION ALL
        SELECT 'month', symbol, price_date, price_date - day(price_date)::INT, sar_24k
        FROM ({sql.period_averages("history", "month")}) WHERE n_days > 0)
    SELECT p.grain, p.symbol, p.period_end, p.price, b.price AS prev_price,
           p.price - b.price AS change_sar, {sql.percent_change("p.price", "b.price")} AS change_pct
    FROM periods p
    LEFT JOIN periods b
        ON b.grain = p.grain AND b.symbol = p.symbol AND b.period_end = p.prev_end"""


def rolling_trend(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the trailing 7-, 30- and 365-day means of each series' 24K price."""
    trends = time_intelligence.rolling_trend(read_history(spark, data_dir, as_of))
    return trends.drop("n_days_7", "n_days_30")


def _trailing_window_sql(days: int) -> str:
    return f"OVER ({sql.SERIES_WINDOW} RANGE INTERVAL {days - 1} DAYS PRECEDING)"


ROLLING_TREND_SQL = f"""
    WITH {sql.HISTORY_CTE}
    SELECT symbol, price_date, sar_24k,
           {sql.exact_mean("sar_24k", _trailing_window_sql(7))} AS mean_7d,
           {sql.exact_mean("sar_24k", _trailing_window_sql(30))} AS mean_30d,
           {sql.exact_mean("sar_24k", _trailing_window_sql(365))} AS mean_365d,
           count(sar_24k) {_trailing_window_sql(365)} AS n_days_365
    FROM history"""


def period_to_date(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the month-to-date and year-to-date mean 24K price for every stored day."""
    return time_intelligence.period_to_date(read_history(spark, data_dir, as_of))


PERIOD_TO_DATE_SQL = f"""
    WITH {sql.HISTORY_CTE}
    SELECT symbol, price_date, sar_24k,
           count(sar_24k) OVER mtd AS mtd_days, {sql.exact_mean("sar_24k", "OVER mtd")} AS mtd_mean,
           count(sar_24k) OVER ytd AS ytd_days, {sql.exact_mean("sar_24k", "OVER ytd")} AS ytd_mean
    FROM history
    WINDOW mtd AS (PARTITION BY symbol, last_day(price_date) ORDER BY price_date),
           ytd AS (PARTITION BY symbol, year(price_date) ORDER BY price_date)"""


def same_day_last_year(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare each stored day's 24K price with the price on the same date a year earlier."""
    return time_intelligence.same_day_last_year(read_history(spark, data_dir, as_of))


SAME_DAY_LAST_YEAR_SQL = f"""
    WITH {sql.HISTORY_CTE}
    SELECT h.symbol, h.price_date, h.sar_24k, prior_date, p.sar_24k AS prior_price,
           {sql.percent_change("h.sar_24k", "p.sar_24k")} AS change_pct
    FROM (SELECT *, (price_date - INTERVAL 1 YEAR)::DATE AS prior_date FROM history) h
    LEFT JOIN history p ON p.symbol = h.symbol AND p.price_date = prior_date"""


def dashboard_rollup(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Roll up 24K prices by venue and by month, quarter and year, with subtotals for drill-down."""
    instruments = read_table(spark, data_dir, "instruments")
    return market.venue_rollup(read_history(spark, data_dir, as_of), instruments)


DASHBOARD_ROLLUP_SQL = f"""
    WITH {sql.HISTORY_CTE}, labelled AS (
        SELECT symbol, sar_24k, coalesce(venue, 'unknown') AS own_venue,
               unnest([strftime(price_date, '%Y-%m'),
                       strftime(price_date, '%Y-Q') || quarter(price_date),
                       strftime(price_date, '%Y'), 'all']) AS period_label
        FROM history LEFT JOIN instruments USING (symbol) WHERE sar_24k > 0)
    SELECT all_venues, if(all_venues, 'all', own_venue) AS venue, period_label, count(*) AS n_rows,
           count(DISTINCT symbol) AS n_symbols, min(sar_24k) AS low_price,
           max(sar_24k) AS high_price, {sql.exact_mean("sar_24k")} AS mean_price
    FROM (SELECT *, unnest([false, true]) AS all_venues FROM labelled)
    GROUP BY all_venues, venue, period_label"""
