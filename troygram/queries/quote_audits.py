"""Data quality audits of the raw quotes and the daily closes derived from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from troygram.quality import gaps, quotes, spikes
from troygram.queries import sql
from troygram.queries.inputs import REPORT_DATE, read_closes, read_valid_quotes
from troygram.sources.tables import read_table


def series_coverage(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report each series' date range of valid quotes, staleness and listing status."""
    instruments_df = read_table(spark, data_dir, "instruments")
    return quotes.series_coverage(
        read_table(spark, data_dir, "quotes"), instruments_df, as_of
    )


SERIES_COVERAGE_SQL = f"""
    WITH marked AS (
        SELECT *, if(isfinite(close_usd) AND ts::DATE <= {sql.TODAY}, ts::DATE, NULL) AS valid_date
        FROM quotes)
    SELECT symbol, count(listed) > 0 AS is_listed,
           min(valid_date) AS first_valid_date, max(valid_date) AS last_valid_date,
           if(first_valid_date < {sql.START}, {sql.START}, first_valid_date) AS effective_start,
           ({sql.TODAY} - last_valid_date)::INT AS stale_days,
           count(DISTINCT seq) AS n_quotes, count(DISTINCT valid_date) AS n_valid_days
    FROM marked FULL JOIN (SELECT symbol, 1 AS listed FROM instruments) USING (symbol)
    GROUP BY symbol"""


def batch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replayed, unpriced, non-positive, late and refetched quotes per raw layer batch."""
    batches_df = read_table(spark, data_dir, "load_batches")
    return quotes.batch_report(read_table(spark, data_dir, "quotes"), batches_df)


BATCH_QUALITY_REPORT_SQL = """
    WITH marked AS (
        SELECT *, seq > min(seq) OVER (PARTITION BY symbol, ts) AS refetched FROM quotes)
    SELECT batch_id, opened_at, count(seq) AS n_rows,
           count(seq) - count(DISTINCT seq) AS n_replays, count(DISTINCT symbol) AS n_symbols,
           count(DISTINCT seq) FILTER (isfinite(close_usd) IS NOT TRUE) AS n_no_close,
           count(DISTINCT seq) FILTER (isfinite(close_usd) AND close_usd <= 0) AS n_nonpositive,
           count(DISTINCT seq) FILTER (landed_at > ts + INTERVAL 24 HOURS) AS n_late,
           count(DISTINCT seq) FILTER (ts > landed_at) AS n_ahead,
           count(DISTINCT seq) FILTER (refetched) AS n_refetched
    FROM marked FULL JOIN load_batches USING (batch_id) GROUP BY batch_id, opened_at"""


def close_revision_history(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return every version of each daily close with its validity interval (SCD Type 2)."""
    return quotes.close_revisions(read_valid_quotes(spark, data_dir, as_of))


CLOSE_REVISION_HISTORY_SQL = f"""
    WITH {sql.VALID_QUOTES_CTE},
    leaders AS (SELECT * FROM counted
                QUALIFY ts = max(ts) OVER (PARTITION BY symbol, price_date ORDER BY seq)),
    versions AS (SELECT * FROM leaders
                 QUALIFY close_usd IS DISTINCT FROM
                     lag(close_usd) OVER (PARTITION BY symbol, price_date ORDER BY seq))
    SELECT symbol, price_date, (row_number() OVER arrivals)::INT AS version_no, seq, close_usd,
           landed_at AS valid_from, lead(landed_at) OVER arrivals AS valid_to
    FROM versions WINDOW arrivals AS (PARTITION BY symbol, price_date ORDER BY seq)"""


def prices_known_at_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price available in the raw layer at the time of each vendor request."""
    requests_df = read_table(spark, data_dir, "downloads")
    return quotes.prices_as_of_fetch(requests_df, read_table(spark, data_dir, "quotes"))


PRICES_KNOWN_AT_FETCH_SQL = """
    SELECT download_id, d.symbol, fetched_at,
           seq AS known_seq, ts AS known_ts, close_usd AS known_close
    FROM downloads d LEFT JOIN quotes q
        ON d.symbol = q.symbol AND isfinite(close_usd)
       AND landed_at <= fetched_at AND ts <= fetched_at
    QUALIFY row_number() OVER (PARTITION BY download_id ORDER BY ts DESC, seq DESC) = 1"""


def missing_market_days(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find trading days with no close, which indicate feed failures rather than market closures."""
    return gaps.missing_market_days(
        read_closes(spark, data_dir, as_of),
        read_table(spark, data_dir, "instruments"),
        read_table(spark, data_dir, "market_holidays"),
    )


MISSING_MARKET_DAYS_SQL = f"""
    WITH {sql.CLOSES_CTE}, {sql.LAGGED_CLOSES_CTE}, missing AS (
        SELECT symbol, {sql.date_range("prev_date + 1", "price_date - 1")} AS missing_date, venue,
               prev_date, price_date AS next_date
        FROM steps LEFT JOIN instruments USING (symbol))
    SELECT * FROM missing m
    WHERE isodow(missing_date) <= 5
      AND NOT EXISTS (SELECT 1 FROM market_holidays h
                      WHERE h.venue = m.venue AND h.holiday_date = m.missing_date)"""


def refetch_requests(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build vendor requests to backfill missing trading days, batching nearby dates together."""
    return gaps.refetch_requests(missing_market_days(spark, data_dir, as_of))


REFETCH_REQUESTS_SQL = f"""
    WITH steps AS (SELECT *, missing_date - lag(missing_date) OVER in_order AS step
                   FROM ({MISSING_MARKET_DAYS_SQL})
                   WINDOW in_order AS (PARTITION BY symbol ORDER BY missing_date))
    SELECT symbol, min(missing_date) AS start_date, max(missing_date) + 1 AS end_date,
           count(*) AS n_missing
    FROM (SELECT *, count(*) FILTER (step > 8) OVER (PARTITION BY symbol ORDER BY missing_date)
              AS request_no
          FROM steps)
    GROUP BY symbol, request_no"""


def fill_method_comparison(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare monthly means with gaps skipped, forward-filled or interpolated."""
    return gaps.compare_fill_methods(
        read_closes(spark, data_dir, as_of, positive=True), as_of
    )


FILL_METHOD_COMPARISON_SQL = f"""
    WITH {sql.POSITIVE_CLOSES_CTE}
    SELECT symbol, last_day(price_date) AS month_end, count(*) AS n_days,
           count(*) FILTER (fill_kind = 'observed') AS n_observed,
           avg(close_usd) FILTER (fill_kind = 'observed') AS observed_mean,
           avg(close_usd) AS carried_mean, avg(usd_ounce) AS interpolated_mean
    FROM ({sql.interpolate()}) GROUP BY symbol, month_end"""


def flag_jumps(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return all closes, flagging changes of more than 10% from the series' previous close."""
    return spikes.flag_jumps(read_closes(spark, data_dir, as_of))


FLAG_JUMPS_SQL = f"""
    WITH {sql.CLOSES_CTE}, {sql.LAGGED_CLOSES_CTE}
    SELECT symbol, price_date, close_usd, prev_date, prev_close,
           close_usd / nullif(prev_close, 0) AS ratio, (abs(ratio - 1) > 0.10) IS TRUE AS is_jump
    FROM steps"""


def local_median_spikes(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare each close with a centered rolling median and add a repaired price for spikes."""
    return spikes.local_median_spikes(
        read_closes(spark, data_dir, as_of, positive=True)
    )


LOCAL_MEDIAN_SPIKES_SQL = f"""
    WITH {sql.POSITIVE_CLOSES_CTE}
    SELECT *, abs(close_usd / local_median - 1) > 0.10 AS is_spike,
           if(is_spike, local_median, close_usd) AS repaired_close
    FROM (SELECT symbol, price_date, close_usd,
                 median(close_usd) OVER ({sql.SERIES_WINDOW} ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
                     AS local_median
          FROM closes)"""


def market_consensus_outliers(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find closes that deviate from the daily market median, so market-wide jumps are not flagged."""
    return spikes.consensus_outliers(read_closes(spark, data_dir, as_of, positive=True))


MARKET_CONSENSUS_OUTLIERS_SQL = f"""
    WITH {sql.POSITIVE_CLOSES_CTE}
    SELECT symbol, price_date, close_usd,
           median(close_usd) OVER (PARTITION BY price_date) AS market_median,
           count(*) OVER (PARTITION BY price_date) AS n_symbols
    FROM closes QUALIFY n_symbols >= 3 AND abs(close_usd / market_median - 1) > 0.10"""


def iterative_spike_clipping(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find outlier price moves in each series by iterative 4-sigma clipping until none remain."""
    return spikes.clip_spikes(read_closes(spark, data_dir, as_of, positive=True))
