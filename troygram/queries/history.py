"""Queries that clean, repair, aggregate and export the stored daily price history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troygram.operators import history
from troygram.operators.periods import monthly_averages, yearly_averages
from troygram.operators.prices import project_daily, with_prices
from troygram.plans.exports import (
    export_sheets,
    read_export,
    read_exported_sheets,
    refresh_export,
)
from troygram.plans.histories import publish_merged_history
from troygram.queries import sql
from troygram.queries.inputs import REPORT_DATE, read_closes, read_history
from troygram.runtime import create_scratch_dir
from troygram.sources.database import file_database, open_table
from troygram.sources.tables import read_table


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, parse dates and deduplicate by symbol and date. Prices are not validated."""
    return history.load_history(read_table(spark, data_dir, "stored_daily"))


LOAD_HISTORY_SQL = f"""
    SELECT symbol, {sql.parse_timestamp("trim(date_text, ' ')")}::DATE AS price_date, row_id,
           {sql.PRICES}, note
    FROM stored_daily WHERE price_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, price_date ORDER BY row_id) = 1"""


def clean_history(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Cast and deduplicate the history, dropping rows with no date, no prices or a future date."""
    return read_history(spark, data_dir, as_of).drop("note")


CLEAN_HISTORY_SQL = f"""
    WITH {sql.HISTORY_CTE} SELECT symbol, price_date, row_id, {sql.PRICES} FROM history"""


def standardize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates in any supported format and cast and round prices, keeping every row."""
    return history.standardize(read_table(spark, data_dir, "stored_daily"))


STANDARDIZE_HISTORY_SQL = rf"""
    WITH respelled AS (
        SELECT *, trim(date_text, ' ') AS cell,
               regexp_replace(regexp_replace(cell, '^(\d{{4}})/(\d\d)/(\d\d)$', '\1-\2-\3'),
                              '^(\d\d)\.(\d\d)\.(\d{{4}})$', '\3-\2-\1') AS iso
        FROM stored_daily)
    SELECT row_id, symbol,
           if(regexp_full_match(cell, '\d{{5}}'), DATE '1899-12-30' + cell::INT,
              {sql.parse_timestamp("iso")}::DATE) AS price_date,
           {sql.per_karat(lambda k: f"{sql.round_to_cents(sql.parse_number(f'sar_{k}k'))} AS sar_{k}k")}
    FROM respelled"""


def forward_fill_history(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Add missing dates to the history and forward-fill each karat's price."""
    return history.repair_history(read_history(spark, data_dir, as_of), as_of)


FORWARD_FILL_HISTORY_SQL = f"""
    WITH {sql.HISTORY_CTE}
    SELECT symbol, price_date,
           {sql.per_karat(lambda k: f"last(sar_{k}k IGNORE NULLS) OVER series AS sar_{k}k")},
           row_id IS NULL AS is_added
    FROM (SELECT symbol, {sql.date_range("min(price_date)", sql.TODAY)} AS price_date
          FROM history GROUP BY symbol)
    LEFT JOIN history USING (symbol, price_date)
    WINDOW series AS ({sql.SERIES_WINDOW})"""


def merge_increment(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Merge rows derived from quotes into the history, preserving existing rows and their notes."""
    history_df = read_history(spark, data_dir, as_of).drop("row_id")
    increment_df = project_daily(with_prices(read_closes(spark, data_dir, as_of)))
    return publish_merged_history(
        history_df, increment_df, create_scratch_dir(spark, "merge")
    )


MERGE_INCREMENT_SQL = f"""
    WITH {sql.HISTORY_CTE}, {sql.CLOSES_CTE}
    SELECT symbol, price_date, {sql.PRICES}, note, 'stored' AS origin FROM history
    UNION ALL
    SELECT symbol, price_date, {sql.gram_prices()}, NULL, 'new'
    FROM closes ANTI JOIN history USING (symbol, price_date)"""


def history_monthly_averages(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute monthly averages of the history, with null prices for months without data."""
    monthly_df = monthly_averages(read_history(spark, data_dir, as_of))
    return monthly_df.withColumnRenamed("price_date", "month_end")


HISTORY_MONTHLY_AVERAGES_SQL = f"""
    WITH {sql.HISTORY_CTE}
    SELECT * RENAME (price_date AS month_end) FROM ({sql.period_averages("history", "month")})"""


def history_yearly_averages(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute yearly averages from the daily history, with null prices for years without data."""
    yearly_df = yearly_averages(read_history(spark, data_dir, as_of))
    return yearly_df.withColumnRenamed("price_date", "year_end")


HISTORY_YEARLY_AVERAGES_SQL = f"""
    WITH {sql.HISTORY_CTE}
    SELECT * RENAME (price_date AS year_end) FROM ({sql.period_averages("history", "year")})"""


def export_sheets_csv(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Export the daily, monthly and yearly sheets as date-ordered CSV and read them back."""
    root = create_scratch_dir(spark, "export")
    export_sheets(read_history(spark, data_dir, as_of), root)
    return read_export(spark, root)


_SHEET = """CASE grain WHEN 'day' THEN 'Daily_Prices' WHEN 'month' THEN 'Monthly_Averages'
                       ELSE 'Yearly_Averages' END AS sheet"""

EXPORT_SHEETS_CSV_SQL = f"""
    WITH {sql.HISTORY_CTE}
    SELECT {_SHEET}, symbol, strftime(price_date, '%Y-%m-%d') AS date_text,
           row_number() OVER (PARTITION BY grain, symbol ORDER BY price_date) AS row_no,
           {sql.PRICES}
    FROM ({sql.union_grains("history")})"""


def refresh_from_export(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Incrementally refresh the CSV export twice, five days apart, and return its sheets."""
    quotes_df = read_table(spark, data_dir, "quotes")
    root = create_scratch_dir(spark, "export")
    export_sheets(read_history(spark, data_dir, as_of), root)
    for run_date in (as_of, as_of + timedelta(days=5)):
        refresh_export(quotes_df, root, run_date, mode="overwrite")
    return read_exported_sheets(spark, root)


def _extend_history_sql(source_cte: str, target_cte: str, run_date: str) -> str:
    new_quotes_sql = f"""
        SELECT quotes.*, ts::DATE AS price_date FROM quotes
        LEFT JOIN (SELECT symbol, max(price_date) AS last_date FROM {source_cte} GROUP BY symbol)
            USING (symbol)
        WHERE isfinite(close_usd)
          AND ts::DATE BETWEEN coalesce(last_date + 1, {sql.START}) AND {run_date}"""
    return f"""
        {target_cte}_closes AS ({sql.latest_per_day(new_quotes_sql)}),
        {target_cte} AS (SELECT symbol, price_date, {sql.PRICES} FROM {source_cte} UNION ALL
                    SELECT symbol, price_date, {sql.gram_prices()}
                    FROM ({sql.forward_fill(f"{target_cte}_closes", run_date)}))"""


REFRESH_FROM_EXPORT_SQL = f"""
    WITH {sql.HISTORY_CTE}, {_extend_history_sql("history", "sunday", sql.TODAY)},
    {_extend_history_sql("sunday", "friday", "DATE '2026-01-30'")}
    SELECT {_SHEET}, symbol, price_date, {sql.PRICES} FROM ({sql.union_grains("friday")})"""


def publish_to_database(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    address: str | None = None,
) -> DataFrame:
    """Upsert the history in two batches that overlap last December and return the table.

    If ``address`` is omitted, the database is a SQLite file in the shared scratch directory.
    """
    table = open_table(
        spark, address or file_database(spark, create_scratch_dir(spark, "database"))
    )
    history_df = read_history(spark, data_dir, as_of)
    price_date = F.col("price_date")
    table.upsert(history_df.where(price_date <= date(as_of.year - 1, 12, 31)))
    table.upsert(history_df.where(price_date >= date(as_of.year - 1, 12, 1)))
    return table.read()


PUBLISH_TO_DATABASE_SQL = (
    f"WITH {sql.HISTORY_CTE} SELECT symbol, price_date, {sql.PRICES} FROM history"
)
