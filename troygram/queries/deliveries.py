"""Queries that ingest and audit vendor deliveries: file drops and download responses."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troygram.measures.growth import period_change
from troygram.operators.closes import close_series
from troygram.plans.dashboard import (
    land_downloads,
    rebuild_from_downloads,
    report_rejected,
)
from troygram.plans.layers import ingest_lines
from troygram.quality import deliveries as audits
from troygram.queries import sql
from troygram.queries.inputs import REPORT_DATE, read_closes, read_valid_quotes
from troygram.runtime import create_scratch_dir
from troygram.settings import PRICE_COLUMNS
from troygram.sources import downloads
from troygram.sources.feed_lines import QUOTE_FIELDS, accepted_quotes, parse_lines
from troygram.sources.tables import read_table

logger = logging.getLogger(__name__)


def _ingest(spark: SparkSession, data_dir: str, file_format: str) -> DataFrame:
    lines = read_table(spark, data_dir, "feed_lines").where(
        F.col("file_format") == file_format
    )
    accepted, rejected = ingest_lines(lines, create_scratch_dir(spark, "ingest"))
    return accepted.selectExpr("line_id", "'ok' AS status", *QUOTE_FIELDS).unionByName(
        rejected.selectExpr("line_id", "reason AS status"), allowMissingColumns=True
    )


def _field_sql(position: int, key: str) -> str:
    return (
        f"trim(if(file_format = 'csv', cells[{position}], object ->> '$.{key}'), ' ')"
    )


PARSED_LINES = f"""
    split AS (
        SELECT *, string_split(line_text, ',') AS cells,
               if(json_valid(line_text), line_text, 'null') AS object
        FROM feed_lines),
    fields AS (
        SELECT *, {_field_sql(1, "symbol")} AS symbol, {_field_sql(2, "ts")} AS ts_text,
               {_field_sql(3, "close")} AS close_text, {_field_sql(4, "volume")} AS volume_text
        FROM split),
    lines AS (
        SELECT line_id, file_format, symbol, {sql.parse_timestamp("ts_text")} AS ts,
               {sql.parse_number("close_text")} AS close_usd,
               if(regexp_full_match(volume_text, '[0-9]{{1,18}}'), volume_text::BIGINT, NULL)
                   AS volume,
               CASE WHEN file_format = 'csv' AND line_text = 'symbol,ts,close,volume' THEN 'header'
                    WHEN NOT (file_format = 'csv' AND len(cells) = 4
                              OR file_format = 'json' AND json_type(object) = 'OBJECT')
                        THEN 'malformed'
                    WHEN coalesce(symbol, '') = '' THEN 'no_symbol'
                    WHEN ts IS NULL THEN 'bad_time'
                    WHEN close_usd IS NULL THEN 'no_close' ELSE 'ok' END AS status
        FROM fields)"""

_LINE_OUTCOMES = f"""
    WITH {PARSED_LINES}
    SELECT l.line_id, l.status, ok.symbol, ok.ts, ok.close_usd, ok.volume
    FROM lines l LEFT JOIN lines ok ON l.line_id = ok.line_id AND ok.status = 'ok'"""


def ingest_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV file drops, returning a typed quote or a rejection reason for each line."""
    return _ingest(spark, data_dir, "csv")


INGEST_CSV_LINES_SQL = f"{_LINE_OUTCOMES} WHERE l.file_format = 'csv'"


def ingest_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON file drops, returning a typed quote or a rejection reason for each line."""
    return _ingest(spark, data_dir, "json")


INGEST_JSON_LINES_SQL = f"{_LINE_OUTCOMES} WHERE l.file_format = 'json'"


def validate_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each vendor response as failed, empty, bad time, repeated day, no close or ok."""
    return downloads.validate_downloads(read_table(spark, data_dir, "downloads"))


_BARS = f"""read_bars AS (
    SELECT download_id, symbol, fetched_at, start_date, end_date, position,
           {sql.parse_timestamp("bar.ts")} AS ts, ts::DATE AS price_date,
           if(multi_level, bar.close_levels[1], bar.close_usd) AS given,
           if(isfinite(given), given, NULL) AS close_usd
    FROM (SELECT * EXCLUDE (bars), unnest(bars) AS bar, generate_subscripts(bars, 1) AS position
          FROM downloads))"""

_CHECKED = """checked AS (
    SELECT download_id, d.symbol,
           CASE WHEN bool_or(d.failed) THEN 'failed'
                WHEN count(position) = 0 THEN 'empty'
                WHEN count(price_date) < count(position) THEN 'bad_time'
                WHEN count(DISTINCT price_date) FILTER (close_usd IS NOT NULL) < count(close_usd)
                    THEN 'repeated_day'
                WHEN count(close_usd) = 0 THEN 'no_close' ELSE 'ok' END AS status,
           count(position) AS n_bars, count(close_usd) AS n_closes,
           count(*) FILTER (price_date < start_date OR price_date >= end_date) AS n_outside
    FROM (SELECT download_id, symbol, bars IS NULL AS failed FROM downloads) d
    LEFT JOIN read_bars USING (download_id) GROUP BY download_id, d.symbol)"""

VALIDATE_DOWNLOADS_SQL = f"WITH {_BARS}, {_CHECKED} SELECT * FROM checked"


def download_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the closes from each valid vendor response, flat or multi-level, as typed rows."""
    return downloads.download_closes(read_table(spark, data_dir, "downloads"))


DOWNLOAD_CLOSES_SQL = f"""
    WITH {_BARS}, {_CHECKED}
    SELECT download_id, symbol, ts, close_usd
    FROM read_bars JOIN checked USING (download_id, symbol)
    WHERE status = 'ok' AND close_usd IS NOT NULL"""


def downloads_to_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid responses to forward-filled daily prices per gram; write rejects to a table."""
    responses = read_table(spark, data_dir, "downloads")
    root = create_scratch_dir(spark, "rejections")
    report_rejected(responses, root)
    logger.info("rejected downloads are listed under %s", root)
    return downloads.download_prices(responses)


DOWNLOADS_TO_DAILY_PRICES_SQL = f"""
    WITH {_BARS}, {_CHECKED},
    closes AS (SELECT * FROM read_bars
               WHERE download_id IN (SELECT download_id FROM checked WHERE status = 'ok')
                 AND close_usd IS NOT NULL AND price_date >= start_date AND price_date < end_date)
    SELECT d.download_id, d.price_date, symbol, {sql.gram_prices()}
    FROM (SELECT download_id, {sql.date_range("min(price_date)", "max(end_date) - 1")} AS price_date
          FROM closes GROUP BY download_id) d
    ASOF JOIN closes c ON d.download_id = c.download_id AND d.price_date >= c.price_date"""


def downloads_to_dashboard(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Process responses end to end: raw layer, clean layer, price tables and yearly growth."""
    root = create_scratch_dir(spark, "dashboard")
    land_downloads(read_table(spark, data_dir, "downloads"), root)
    yearly = rebuild_from_downloads(spark, root, as_of).yearly
    return period_change(yearly, "sar_24k", "year").selectExpr(
        "symbol", "price_date AS year_end", *PRICE_COLUMNS, "change_pct AS growth_pct"
    )


DOWNLOADS_TO_DASHBOARD_SQL = f"""
    WITH {_BARS},
    closes AS (SELECT * FROM read_bars
               WHERE close_usd > 0 AND price_date BETWEEN {sql.START} AND {sql.TODAY}
               QUALIFY row_number() OVER (PARTITION BY symbol, price_date
                   ORDER BY fetched_at DESC, download_id DESC, position DESC) = 1),
    daily AS (SELECT symbol, price_date, {sql.gram_prices("usd_ounce")}
              FROM ({sql.interpolate()}))
    SELECT symbol, price_date AS year_end, {sql.PRICES},
           {sql.percent_change("sar_24k", f"lag(sar_24k) OVER ({sql.SERIES_WINDOW})")} AS growth_pct
    FROM ({sql.period_averages("daily", "year")})"""


def unanswered_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the requested date ranges to retry: those with only failed or invalid responses."""
    return audits.find_uncovered_ranges(read_table(spark, data_dir, "downloads"))


UNANSWERED_RANGES_SQL = f"""
    WITH {_BARS}, {_CHECKED}, unanswered AS (
        SELECT symbol, price_date, price_date - row_number() OVER ({sql.SERIES_WINDOW})::INT AS island
        FROM (SELECT symbol, status, {sql.date_range("start_date", "end_date - 1")} AS price_date
              FROM downloads JOIN checked USING (download_id, symbol))
        GROUP BY symbol, price_date HAVING NOT bool_or(status IN ('ok', 'empty')))
    SELECT symbol, min(price_date) AS start_date, max(price_date) + 1 AS end_date,
           count(*) AS n_days
    FROM unanswered GROUP BY symbol, island"""


def lateness_profile(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the share of quotes dropped per instrument kind and allowed lateness in days."""
    instruments = read_table(spark, data_dir, "instruments")
    return audits.lateness_profile(
        read_valid_quotes(spark, data_dir, as_of), instruments
    )


LATENESS_PROFILE_SQL = f"""
    WITH {sql.VALID_QUOTES_CTE}
    SELECT kind, wait_days, count(*) AS n_quotes,
           count(*) FILTER (landed_at::DATE > price_date + wait_days) AS n_lost,
           n_lost / n_quotes AS lost_share
    FROM (SELECT price_date, landed_at, coalesce(kind, 'unknown') AS kind,
                 unnest([0, 1, 3, 7, 30, 90, 365]) AS wait_days
          FROM counted LEFT JOIN instruments USING (symbol))
    GROUP BY kind, wait_days"""


def delivery_agreement(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Reconcile each series' closes from responses and file drops against the raw layer."""
    feed_quotes = accepted_quotes(
        parse_lines(read_table(spark, data_dir, "feed_lines"))
    )
    feed_quotes = feed_quotes.withColumnRenamed("line_id", "seq")
    closes_by_source = {
        "downloads": downloads.latest_closes(
            read_table(spark, data_dir, "downloads"), as_of
        ),
        "feed_lines": close_series(feed_quotes, as_of, positive=True),
    }
    return audits.reconcile_sources(
        read_closes(spark, data_dir, as_of, positive=True), closes_by_source
    )


DELIVERY_AGREEMENT_SQL = f"""
    WITH {_BARS}, {PARSED_LINES}, {sql.POSITIVE_CLOSES_CTE}, delivered AS (
        SELECT 'downloads' AS source, symbol, price_date, close_usd,
               fetched_at AS sent_at, download_id AS id, position
        FROM read_bars
        UNION ALL
        SELECT 'feed_lines', symbol, ts::DATE, close_usd, ts, line_id, 0
        FROM lines WHERE status = 'ok')
    SELECT source, symbol, count(*) AS n_days, count(*) - count(own) AS n_new,
           count(*) FILTER (abs(close_usd / own - 1) <= 0.01) AS n_agreeing,
           count(*) FILTER (abs(close_usd / own - 1) > 0.01) AS n_differing,
           max(abs(close_usd / own - 1)) AS worst_distance
    FROM (FROM delivered WHERE close_usd > 0 AND price_date BETWEEN {sql.START} AND {sql.TODAY}
          QUALIFY row_number() OVER (PARTITION BY source, symbol, price_date
                                     ORDER BY sent_at DESC, id DESC, position DESC) = 1)
    LEFT JOIN (SELECT symbol, price_date, close_usd AS own FROM closes) USING (symbol, price_date)
    GROUP BY source, symbol"""
