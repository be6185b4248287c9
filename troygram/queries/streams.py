"""Queries that run the streaming jobs by replaying a stored table in several batches.

Each job stops after every batch and resumes from its checkpoint for the next.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from troygram.plans.price_tables import PriceTables
from troygram.queries import sql
from troygram.queries.deliveries import PARSED_LINES
from troygram.queries.inputs import REPORT_DATE
from troygram.sources.store import Store
from troygram.sources.tables import read_table
from troygram.streaming import cursors, tables
from troygram.streaming.refresh import keep_price_tables
from troygram.streaming.runner import replay

_EARLIER = (
    "PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def _replay_quotes(
    spark: SparkSession, data_dir: str, job: Callable[..., None], as_of: date
) -> Store:
    return replay(
        read_table(spark, data_dir, "quotes"), "seq", partial(job, as_of=as_of)
    )


def stream_refresh(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build the three price tables from the quote stream, restating them for late arrivals."""
    return PriceTables.read(
        _replay_quotes(spark, data_dir, keep_price_tables, as_of)
    ).stacked()


STREAM_REFRESH_SQL = (
    f"WITH {sql.CLOSES_CTE}, {sql.DAILY_CTE} {sql.union_grains('daily')}"
)


def stream_dedupe(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Deduplicate a stream with repeated and refetched quotes to one quote per series and day."""
    return _replay_quotes(spark, data_dir, tables.dedupe_quotes, as_of).read(
        tables.UNIQUE_QUOTES
    )


def stream_daily_bars(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Aggregate streaming ticks into daily OHLC bars per series, updating them for late ticks."""
    store = _replay_quotes(spark, data_dir, tables.keep_daily_bars, as_of)
    return store.read(tables.DAILY_BARS).drop("opened_by", "closed_by")


STREAM_DAILY_BARS_SQL = f"""
    WITH {sql.POSITIVE_QUOTES_CTE}
    SELECT symbol, price_date, first(close_usd ORDER BY ts, seq) AS open_usd,
           max(close_usd) AS high_usd, min(close_usd) AS low_usd,
           last(close_usd ORDER BY ts, seq) AS close_usd, count(*) AS n_quotes,
           sum(volume)::BIGINT AS volume
    FROM counted GROUP BY symbol, price_date"""


def stream_latest_prices(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the latest prices per gram for the dashboard, maintained from the quote stream."""
    job = partial(
        tables.keep_latest_prices,
        instruments=read_table(spark, data_dir, "instruments"),
    )
    return _replay_quotes(spark, data_dir, job, as_of).read(tables.LATEST_PRICES)


STREAM_LATEST_PRICES_SQL = f"""
    WITH {sql.POSITIVE_QUOTES_CTE}
    SELECT symbol, title, seq, ts, close_usd, {sql.gram_prices()}
    FROM counted LEFT JOIN instruments USING (symbol)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, seq DESC) = 1"""


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return daily prices per gram, maintained from a stream of vendor CSV and JSON lines."""
    job = partial(tables.keep_feed_prices, as_of=as_of)
    store = replay(read_table(spark, data_dir, "feed_lines"), "line_id", job)
    return store.read(tables.FEED_PRICES).drop("ts")


STREAM_INGEST_LINES_SQL = f"""
    WITH {PARSED_LINES}
    SELECT symbol, ts::DATE AS price_date, line_id, close_usd, {sql.gram_prices()}
    FROM lines
    WHERE status = 'ok' AND close_usd > 0 AND price_date BETWEEN {sql.START} AND {sql.TODAY}
    QUALIFY row_number() OVER (PARTITION BY symbol, price_date
                               ORDER BY ts DESC, line_id DESC) = 1"""


def stream_forward_fill(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Forward-fill the quote stream, finalizing each day once a quote for a later day arrives."""
    store = _replay_quotes(spark, data_dir, cursors.emit_filled_days, as_of)
    return store.read(cursors.FILLED_DAYS)


_IN_TIME = f"""
    SELECT * FROM counted QUALIFY (price_date < max(price_date) OVER ({_EARLIER})) IS NOT TRUE"""

STREAM_FORWARD_FILL_SQL = f"""
    WITH {sql.VALID_QUOTES_CTE}, closes AS ({sql.latest_per_day(_IN_TIME)})
    SELECT symbol, price_date, close_usd AS usd_ounce, price_date > close_date AS is_filled
    FROM ({sql.forward_fill()}) QUALIFY price_date < max(close_date) OVER (PARTITION BY symbol)"""


def stream_jump_flags(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return quotes whose price differs by more than 10% from the series' previous quote."""
    return _replay_quotes(spark, data_dir, cursors.emit_jumps, as_of).read(
        cursors.JUMPS
    )


STREAM_JUMP_FLAGS_SQL = f"""
    WITH {sql.POSITIVE_QUOTES_CTE},
    fresh AS (SELECT * FROM counted QUALIFY (ts <= max(ts) OVER ({_EARLIER})) IS NOT TRUE)
    SELECT seq, symbol, ts, close_usd, lag(seq) OVER arrivals AS prev_seq,
           lag(close_usd) OVER arrivals AS prev_close, close_usd / prev_close AS ratio
    FROM fresh WINDOW arrivals AS (PARTITION BY symbol ORDER BY seq)
    QUALIFY abs(ratio - 1) > 0.10"""


def stream_late_quotes(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return late quotes dated before their series' cursor, which an append-only refresh drops."""
    store = _replay_quotes(spark, data_dir, cursors.emit_late_quotes, as_of)
    return store.read(cursors.LATE_QUOTES)


STREAM_LATE_QUOTES_SQL = f"""
    WITH {sql.VALID_QUOTES_CTE}
    SELECT seq, symbol, price_date, close_usd, max(price_date) OVER ({_EARLIER}) AS cursor_date,
           (cursor_date - price_date)::INT AS days_behind
    FROM counted QUALIFY price_date < cursor_date"""
