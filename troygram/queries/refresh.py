"""Queries that build and refresh the daily, monthly and yearly price tables."""

from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troygram.operators import resume
from troygram.operators.closes import arrived_by
from troygram.operators.history import parse_valid_rows
from troygram.operators.periods import period_means
from troygram.operators.prices import build_daily_prices
from troygram.plans.layers import extend_clean, ingest_raw
from troygram.plans.price_tables import PriceTables
from troygram.plans.refresh import backfill, refresh, refresh_on_schedule
from troygram.plans.restatement import update_price_tables
from troygram.queries import sql
from troygram.queries.inputs import REPORT_DATE, read_closes
from troygram.runtime import create_scratch_dir
from troygram.sources.store import Store
from troygram.sources.tables import read_sheets, read_table


def monthly_karat_averages(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the monthly mean price per gram by series and karat from the raw quotes."""
    daily = build_daily_prices(read_closes(spark, data_dir, as_of), as_of)
    return period_means(daily, "month", rounded=True).withColumnRenamed(
        "price_date", "month_end"
    )


MONTHLY_KARAT_AVERAGES_SQL = f"""
    WITH {sql.CLOSES_CTE}, {sql.DAILY_CTE}
    SELECT symbol, last_day(price_date) AS month_end, count(*) AS n_days, {sql.exact_means()}
    FROM daily GROUP BY symbol, month_end"""


def backfill_price_tables(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Backfill the three price tables from all raw quotes and return the published rows."""
    quotes = read_table(spark, data_dir, "quotes")
    return backfill(quotes, create_scratch_dir(spark, "backfill"), as_of).stacked()


BACKFILL_PRICE_TABLES_SQL = (
    f"WITH {sql.CLOSES_CTE}, {sql.DAILY_CTE} {sql.union_grains('daily')}"
)


def refresh_price_tables(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Run the main job: clean the stored sheets, append missing days and publish the tables."""
    quotes = read_table(spark, data_dir, "quotes")
    sheets = read_sheets(spark, f"{data_dir}/stored_daily.parquet", tolerant=True)
    return refresh(
        quotes, create_scratch_dir(spark, "refresh"), as_of, sheets=sheets
    ).tables.stacked()


_PENDING = f"""
    SELECT quotes.*, ts::DATE AS price_date FROM quotes LEFT JOIN cursors USING (symbol)
    WHERE isfinite(close_usd)
      AND ts::DATE BETWEEN coalesce(last_date + 1, {sql.START}) AND {sql.TODAY}"""

REFRESH_PRICE_TABLES_SQL = f"""
    WITH {sql.HISTORY_CTE}, {sql.CURSORS_CTE}, closes AS ({sql.latest_per_day(_PENDING)}), {sql.DAILY_CTE},
    combined AS (SELECT symbol, price_date, {sql.PRICES} FROM history
                 UNION ALL SELECT symbol, price_date, {sql.PRICES} FROM daily)
    {sql.union_grains("combined")}"""


def refresh_ranges(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the missing date range to request from the vendor for each instrument."""
    history = parse_valid_rows(read_table(spark, data_dir, "stored_daily"), as_of)
    return resume.refresh_ranges(
        read_table(spark, data_dir, "instruments"), history, as_of
    )


REFRESH_RANGES_SQL = f"""
    WITH {sql.HISTORY_CTE}, {sql.CURSORS_CTE}
    SELECT symbol, last_date, strftime(start_date, '%Y-%m-%d') AS start_text,
           strftime({sql.TODAY} + 1, '%Y-%m-%d') AS end_text,
           {sql.TODAY} + 1 - start_date AS n_days, start_date > {sql.TODAY} AS up_to_date
    FROM (SELECT *, coalesce(last_date + 1, {sql.START}) AS start_date
          FROM instruments LEFT JOIN cursors USING (symbol))"""


def refresh_outcome_report(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report the refresh status of each series: up to date, no data or updated."""
    return resume.refresh_report(
        read_table(spark, data_dir, "instruments"),
        read_table(spark, data_dir, "stored_daily"),
        read_table(spark, data_dir, "quotes"),
        as_of,
    )


REFRESH_OUTCOME_REPORT_SQL = f"""
    WITH {sql.HISTORY_CTE}, {sql.CURSORS_CTE},
    symbols AS (SELECT symbol FROM instruments UNION SELECT symbol FROM stored_daily
                UNION SELECT symbol FROM quotes),
    added AS (SELECT symbol, {sql.TODAY} - min(price_date) + 1 AS n FROM ({_PENDING}) GROUP BY ALL)
    SELECT symbol, coalesce(last_date + 1, {sql.START}) AS start_date,
           CASE WHEN start_date > {sql.TODAY} THEN 'up_to_date'
                WHEN n IS NULL THEN 'no_data' ELSE 'updated' END AS status,
           coalesce(n, 0) AS rows_added, rows_added + coalesce(history_rows, 0) AS total_rows
    FROM symbols LEFT JOIN cursors USING (symbol) LEFT JOIN added USING (symbol)"""


def scheduled_refresh_runs(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the daily table after append-only runs on Thursday to Saturday and the next Monday."""
    monday = as_of - timedelta(days=as_of.weekday())
    run_dates = [monday + timedelta(days=days) for days in (3, 4, 5, 7)]
    quotes = read_table(spark, data_dir, "quotes")
    root = create_scratch_dir(spark, "schedule")
    return refresh_on_schedule(quotes, root, run_dates)[-1].tables.daily


_NO_DAYS = """unfilled AS (
    SELECT symbol, ts::DATE AS price_date, close_usd, ts::DATE AS run_date, seq, landed_at
    FROM quotes WHERE false)"""


def _append_only_run_sql(
    input_cte: str, output_cte: str, run_date: str, landed: str | None = None
) -> str:
    date_literal = f"DATE '{run_date}'"
    new_quotes = f"""
        SELECT * FROM ({sql.valid_quotes(f"landed_at::DATE <= DATE '{landed or run_date}'", date_literal)})
        LEFT JOIN (SELECT symbol, max(price_date) AS last_date FROM {input_cte} GROUP BY symbol)
            USING (symbol)
        WHERE last_date IS NULL OR price_date > last_date"""
    return f"""
        {output_cte}_closes AS ({sql.latest_per_day(new_quotes)}),
        {output_cte} AS (FROM {input_cte} UNION ALL
                    SELECT d.symbol, d.price_date, d.close_usd, {date_literal}, seq, landed_at
                    FROM ({sql.forward_fill(f"{output_cte}_closes", date_literal)}) d
                    JOIN {output_cte}_closes c ON c.symbol = d.symbol AND c.price_date = close_date)"""


SCHEDULED_REFRESH_RUNS_SQL = f"""
    WITH {_NO_DAYS},
    {_append_only_run_sql("unfilled", "thursday", "2026-01-22")},
    {_append_only_run_sql("thursday", "friday", "2026-01-23")},
    {_append_only_run_sql("friday", "saturday", "2026-01-24")},
    {_append_only_run_sql("saturday", "monday", "2026-01-26")}
    SELECT symbol, price_date, {sql.gram_prices()}, run_date FROM monday"""


def refresh_by_arrival(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the daily table after four incremental runs, each reading new or newly due raw quotes.

    The second run's input includes future-dated quotes, which are deferred to later runs.
    """
    quotes = read_table(spark, data_dir, "quotes")
    root = create_scratch_dir(spark, "arrivals")
    first_run, second_run, third_run, week_ago = (
        as_of - timedelta(days=days) for days in (25, 16, 9, 7)
    )
    arrival_filters = {
        first_run: arrived_by(first_run),
        second_run: arrived_by(week_ago) & ~arrived_by(first_run),
        as_of: ~arrived_by(week_ago),
    }
    for run_date in (first_run, second_run, third_run, as_of):
        if run_date in arrival_filters:
            ingest_raw(quotes.where(arrival_filters[run_date]), root, whole_loads=False)
        result = refresh(Store(spark, root), root, run_date)
    return result.tables.daily


REFRESH_BY_ARRIVAL_SQL = f"""
    WITH {_NO_DAYS},
    {_append_only_run_sql("unfilled", "run_1", "2025-12-31")},
    {_append_only_run_sql("run_1", "run_2", "2026-01-09", "2026-01-18")},
    {_append_only_run_sql("run_2", "run_3", "2026-01-16", "2026-01-18")},
    {_append_only_run_sql("run_3", "run_4", "2026-01-25", "infinity")}
    SELECT symbol, price_date, {sql.gram_prices()}, run_date, seq,
           CASE run_date WHEN DATE '2025-12-31' THEN false
                         WHEN DATE '2026-01-09' THEN landed_at < TIMESTAMP '2026-01-01'
                         ELSE landed_at < TIMESTAMP '2026-01-19' END AS waited
    FROM run_4"""


def refresh_continuous(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build the clean layer in two runs four weeks apart; the second replaces forward-filled days."""
    quotes = read_table(spark, data_dir, "quotes")
    root = create_scratch_dir(spark, "continuous")
    first_run = as_of - timedelta(weeks=4)
    extend_clean(quotes.where(arrived_by(first_run)), root, first_run, positive=False)
    return extend_clean(quotes.where(arrived_by(as_of)), root, as_of, positive=False)


_EARLIER = "DATE '2025-12-28'"

REFRESH_CONTINUOUS_SQL = f"""
    WITH old_closes AS ({sql.latest_per_day(sql.valid_quotes(f"landed_at::DATE <= {_EARLIER}", _EARLIER))}),
    resumes AS (SELECT symbol, max(price_date) AS resume_date FROM old_closes GROUP BY symbol),
    closes AS (SELECT * FROM ({sql.latest_per_day(sql.valid_quotes(f"landed_at::DATE <= {sql.TODAY}"))})
               LEFT JOIN resumes USING (symbol)
               WHERE resume_date IS NULL OR price_date >= resume_date)
    SELECT symbol, price_date, close_usd AS usd_ounce, price_date > close_date AS is_filled,
           {sql.gram_prices()}
    FROM (SELECT kept.* FROM ({sql.forward_fill("old_closes", _EARLIER)}) kept
          JOIN resumes USING (symbol) WHERE price_date < resume_date
          UNION ALL {sql.forward_fill()})"""


def refresh_continuous_tables(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build the gap-free price tables in two runs; the second restates trailing days and means."""
    quotes = read_table(spark, data_dir, "quotes")
    root = create_scratch_dir(spark, "continuous")
    for run_date in (as_of - timedelta(weeks=4), as_of):
        arrived_quotes = quotes.where(arrived_by(run_date))
        tables = update_price_tables(arrived_quotes, root, run_date, take_late=False)
    return tables.stacked()


REFRESH_CONTINUOUS_TABLES_SQL = f"""
    WITH daily AS ({REFRESH_CONTINUOUS_SQL}) {sql.union_grains("daily")}"""


class _SimulatedFailure(Exception):
    """Raised to abort a run when testing failure recovery."""


def _simulate_failure(daily: DataFrame) -> None:
    raise _SimulatedFailure


def refresh_restart_after_stop(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Summarize the published tables after a failed backfill and again after its retry.

    The tables are first published as of the previous year end. The ``as_of`` backfill is then
    aborted between the daily and monthly tables.
    """
    quotes = read_table(spark, data_dir, "quotes")
    root = create_scratch_dir(spark, "restart")

    def summarize_published(phase: str) -> DataFrame:
        tables = PriceTables.read(Store(spark, root))
        return tables.summary().select(F.lit(phase).alias("moment"), "*")

    backfill(quotes, root, date(as_of.year - 1, 12, 31))
    with suppress(_SimulatedFailure):
        backfill(quotes, root, as_of, check_daily=_simulate_failure)
    summary_after_failure = summarize_published("after_stop")
    backfill(quotes, root, as_of)
    return summary_after_failure.unionByName(summarize_published("after_restart"))


def _published_stats_sql(phase: str, through: str) -> str:
    closes = f"({sql.latest_per_day(sql.valid_quotes(through=through))})"
    return f"""
        SELECT '{phase}' AS moment, symbol, count(*) AS daily_rows,
               count(DISTINCT last_day(price_date)) AS monthly_rows,
               count(DISTINCT year(price_date)) AS yearly_rows, max(price_date) AS last_date,
               arg_max({sql.gram_price("close_usd")}, price_date) AS sar_24k
        FROM ({sql.forward_fill(closes, through)}) GROUP BY symbol"""


REFRESH_RESTART_AFTER_STOP_SQL = f"""
    {_published_stats_sql("after_stop", "DATE '2025-12-31'")}
    UNION ALL {_published_stats_sql("after_restart", sql.TODAY)}"""
