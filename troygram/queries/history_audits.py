"""Data quality audits of the stored daily price history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from troygram.operators import calendar
from troygram.operators.history import parse_valid_rows
from troygram.operators.prices import project_daily
from troygram.plans.histories import quarantine_nonpositive
from troygram.quality import gaps
from troygram.quality.history import find_conflicting_days, quality_report, reconcile
from troygram.quality.karats import find_karat_mismatches, suggest_karat_repairs
from troygram.queries import sql
from troygram.queries.inputs import REPORT_DATE, read_closes, read_history
from troygram.runtime import create_scratch_dir
from troygram.sources.tables import read_table


def history_quality_report(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count each symbol's dropped rows by reason and kept rows with non-positive or null prices."""
    return quality_report(read_table(spark, data_dir, "stored_daily"), as_of)


HISTORY_QUALITY_REPORT_SQL = f"""
    WITH {sql.HISTORY_CTE}, classed AS (
        SELECT *, CASE WHEN price_date IS NULL THEN 'bad_date'
                       WHEN coalesce({sql.PRICES}) IS NULL THEN 'priceless'
                       WHEN price_date > {sql.TODAY} THEN 'future'
                       WHEN row_id IN (SELECT row_id FROM history) THEN 'kept'
                       ELSE 'duplicate' END AS class
        FROM typed)
    SELECT symbol, count(*) AS n_rows,
           count(*) FILTER (class = 'bad_date') AS n_bad_date,
           count(*) FILTER (class = 'priceless') AS n_priceless,
           count(*) FILTER (class = 'future') AS n_future,
           count(*) FILTER (class = 'duplicate') AS n_duplicate,
           count(*) FILTER (class = 'kept') AS n_kept,
           count(*) FILTER (class = 'kept' AND least({sql.PRICES}) <= 0) AS n_nonpositive,
           count(*) FILTER (class = 'kept' AND list_count([{sql.PRICES}]) < 4) AS n_partial
    FROM classed GROUP BY symbol"""


def sheet_conflicts(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find each symbol's duplicate dates with conflicting prices, for manual review."""
    return find_conflicting_days(
        parse_valid_rows(read_table(spark, data_dir, "stored_daily"), as_of)
    )


def _conflicting_column_sql(karat: int) -> str:
    return f"if(count(DISTINCT [sar_{karat}k]) > 1, 'sar_{karat}k', NULL)"


SHEET_CONFLICTS_SQL = f"""
    WITH {sql.TYPED_CTE}
    SELECT symbol, price_date, count(*) AS n_rows, min(row_id) AS kept_row_id,
           max(row_id) AS last_row_id,
           concat_ws(',', {sql.per_karat(_conflicting_column_sql)}) AS disputed_columns,
           greatest({sql.per_karat(lambda k: f"max(sar_{k}k) - min(sar_{k}k)")}) AS spread_sar
    FROM typed WHERE price_date <= {sql.TODAY} AND coalesce({sql.PRICES}) IS NOT NULL
    GROUP BY symbol, price_date HAVING disputed_columns <> ''"""


def quarantine_nonpositive_prices(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Quarantine rows with a non-positive price and return all rows with an ``accepted`` flag."""
    history_df = project_daily(read_history(spark, data_dir, as_of))
    accepted_df, quarantined_df = quarantine_nonpositive(
        history_df, create_scratch_dir(spark, "quarantine")
    )
    return accepted_df.selectExpr("*", "true AS accepted").unionByName(
        quarantined_df.selectExpr("*", "false AS accepted"), allowMissingColumns=True
    )


QUARANTINE_NONPOSITIVE_PRICES_SQL = f"""
    WITH {sql.HISTORY_CTE}
    SELECT symbol, price_date, {sql.PRICES}, least({sql.PRICES}) > 0 AS accepted,
           nullif(concat_ws(',', {sql.per_karat(lambda k: f"if(sar_{k}k <= 0, 'sar_{k}k', NULL)")}),
                  '') AS failed_columns
    FROM history"""


def find_gaps(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find ranges of consecutive missing dates in the history and flag weekend-only gaps."""
    return calendar.find_gaps(read_history(spark, data_dir, as_of))


FIND_GAPS_SQL = f"""
    WITH {sql.HISTORY_CTE}, missing AS (
        SELECT *, price_date - row_number() OVER ({sql.SERIES_WINDOW})::INT AS island
        FROM (SELECT symbol, {sql.date_range("min(price_date)", "max(price_date)")} AS price_date
              FROM history GROUP BY symbol)
        ANTI JOIN history USING (symbol, price_date))
    SELECT symbol, min(price_date) AS gap_start, max(price_date) AS gap_end,
           count(*)::INT AS n_days, bool_and(isodow(price_date) > 5) AS weekend_only
    FROM missing GROUP BY symbol, island"""


def skipped_day_bias(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Measure the bias in each monthly mean 24K price caused by dates the daily runs skipped."""
    return gaps.skipped_day_bias(read_history(spark, data_dir, as_of))


SKIPPED_DAY_BIAS_SQL = f"""
    WITH {sql.HISTORY_CTE},
    priced AS (SELECT symbol, price_date, sar_24k AS close_usd FROM history WHERE sar_24k NOTNULL),
    filled AS (SELECT *, if(price_date = close_date, close_usd, NULL) AS own
               FROM ({sql.forward_fill("priced", "max(price_date)")}))
    SELECT symbol, last_day(price_date) AS month_end, count(own) AS n_stored,
           count(*) - count(own) AS n_skipped, {sql.exact_mean("own")} AS stored_mean,
           {sql.exact_mean("close_usd")} AS filled_mean,
           {sql.round_to_cents("(stored_mean - filled_mean)")} AS bias_sar
    FROM filled GROUP BY symbol, month_end HAVING n_skipped > 0"""


def karat_consistency_audit(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find stored karat prices that differ from the same day's 24K price scaled by purity."""
    return find_karat_mismatches(read_history(spark, data_dir, as_of))


KARAT_CONSISTENCY_AUDIT_SQL = f"""
    WITH {sql.HISTORY_CTE}
    SELECT symbol, price_date, karat, price AS stored_price,
           sar_24k * (karat / 24) AS expected_price
    FROM ({sql.unpivot_karats("history")}) WHERE abs(price - expected_price) > 0.01"""


def repair_karat_prices(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Suggest repairs for missing, mistyped or swapped prices from the same day's other karats."""
    return suggest_karat_repairs(read_history(spark, data_dir, as_of))


REPAIR_KARAT_PRICES_SQL = f"""
    WITH {sql.HISTORY_CTE},
    cells AS (SELECT row_id, symbol, price_date, karat, price, price / (karat / 24) AS pure
              FROM ({sql.unpivot_karats("history")})),
    ballots AS (SELECT row_id, a.karat, a.pure, count(*) AS votes
                FROM cells a JOIN cells b USING (row_id)
                WHERE a.price > 0 AND b.price > 0 AND abs(a.pure - b.pure) <= 0.02 GROUP BY ALL),
    sources AS (SELECT row_id, max(karat) AS source_karat, arg_max(pure, karat) AS source_pure
                FROM (FROM ballots QUALIFY votes = max(votes) OVER (PARTITION BY row_id))
                GROUP BY row_id HAVING count(*) <= max(votes))
    SELECT symbol, price_date, karat, price AS stored_price,
           {sql.round_to_cents("source_pure * (karat / 24)")} AS repaired_price, source_karat
    FROM cells JOIN sources USING (row_id) WHERE (abs(pure - source_pure) <= 0.02) IS NOT TRUE"""


def reconcile_history_with_quotes(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Reconcile stored 24K prices with the raw quotes to find stale, mistyped and missing values."""
    return reconcile(
        read_history(spark, data_dir, as_of), read_closes(spark, data_dir, as_of)
    )


RECONCILE_HISTORY_WITH_QUOTES_SQL = f"""
    WITH {sql.HISTORY_CTE}, {sql.CLOSES_CTE}, {sql.DAILY_CTE},
    spans AS (SELECT symbol, min(price_date) AS first_date, max(price_date) AS last_date
              FROM history GROUP BY symbol),
    paired AS (SELECT symbol, price_date, h.sar_24k AS stored_24k, d.sar_24k AS rebuilt_24k
               FROM history h FULL JOIN daily d USING (symbol, price_date))
    SELECT paired.*,
           CASE WHEN rebuilt_24k IS NULL THEN 'stored_only'
                WHEN stored_24k IS NULL THEN 'rebuilt_only'
                WHEN abs(stored_24k - rebuilt_24k) <= 0.01 * abs(rebuilt_24k) THEN 'agrees'
                ELSE 'differs' END AS status
    FROM paired JOIN spans USING (symbol)
    WHERE price_date BETWEEN first_date AND last_date
      AND coalesce(stored_24k, rebuilt_24k) IS NOT NULL"""
