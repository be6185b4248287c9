"""Queries that build the raw and clean layers and apply corrections for late-arriving quotes."""

from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troygram.operators.closes import arrived_by
from troygram.plans.corrections import (
    merge_closes,
    publish_monthly_means,
    restate_months,
)
from troygram.plans.layers import ingest_raw, rebuild_clean
from troygram.plans.restatement import (
    compact_store,
    restore_load,
    update_price_tables,
    roll_back_load,
)
from troygram.queries import sql
from troygram.queries.inputs import ONLY_24K, REPORT_DATE
from troygram.runtime import create_scratch_dir
from troygram.sources.store import Store
from troygram.sources.tables import read_table

_LANDED_LAST_YEAR = "landed_at < TIMESTAMP '2026-01-01'"


def land_raw_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all batches into the raw layer, then replay the latest to simulate a retry."""
    quotes_df = read_table(spark, data_dir, "quotes")
    root = create_scratch_dir(spark, "raw")
    ingest_raw(quotes_df, root)
    latest_batch_id = quotes_df.agg(F.max("batch_id")).first()[0]
    return ingest_raw(quotes_df.where(F.col("batch_id") == latest_batch_id), root)


LAND_RAW_QUOTES_SQL = (
    "SELECT seq, symbol, ts, close_usd, volume, batch_id, landed_at FROM quotes"
)


def rebuild_clean_layer(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Rebuild the clean layer from raw quotes: validate, forward-fill gaps and flag filled dates."""
    quotes_df = read_table(spark, data_dir, "quotes")
    return rebuild_clean(quotes_df, create_scratch_dir(spark, "clean"), as_of)


REBUILD_CLEAN_LAYER_SQL = f"""
    WITH {sql.POSITIVE_CLOSES_CTE}, {sql.DAILY_CTE}
    SELECT symbol, price_date, close_usd AS usd_ounce, price_date > close_date AS is_filled,
           {sql.PRICES}
    FROM daily"""


def upsert_late_quotes(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Upsert quotes ingested since last year-end into the closes, reporting each row's outcome."""
    quotes_df = read_table(spark, data_dir, "quotes")
    root = create_scratch_dir(spark, "closes")
    arrived_by_year_end = arrived_by(date(as_of.year - 1, 12, 31))
    merge_closes(quotes_df.where(arrived_by_year_end), root, as_of)
    return merge_closes(quotes_df.where(~arrived_by_year_end), root, as_of)


UPSERT_LATE_QUOTES_SQL = f"""
    WITH {sql.CLOSES_CTE}, stored AS ({sql.latest_per_day(sql.valid_quotes(_LANDED_LAST_YEAR))})
    SELECT symbol, price_date, c.seq, c.ts, c.close_usd, s.close_usd AS old_close_usd,
           CASE WHEN s.seq IS NULL THEN 'inserted'
                WHEN s.seq <> c.seq THEN 'updated' ELSE 'kept' END AS outcome
    FROM closes c LEFT JOIN stored s USING (symbol, price_date)"""


def restate_touched_months(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the months whose mean 24K price is new or changed since the last year-end snapshot."""
    quotes_df = read_table(spark, data_dir, "quotes")
    root = create_scratch_dir(spark, "restate")
    year_end = date(as_of.year - 1, 12, 31)
    publish_monthly_means(
        quotes_df.where(arrived_by(year_end)), root, year_end, ONLY_24K
    )
    return restate_months(
        quotes_df, quotes_df.where(~arrived_by(year_end)), root, as_of, ONLY_24K
    )


def _monthly_24k_sql(predicate: str, through: str) -> str:
    closes_sql = f"({sql.latest_per_day(sql.valid_quotes(predicate, through))})"
    return f"""
        SELECT symbol, last_day(price_date) AS month_end, {sql.exact_mean("price")} AS mean
        FROM (SELECT *, {sql.gram_price("close_usd")} AS price
              FROM ({sql.forward_fill(closes_sql, through)}))
        GROUP BY symbol, month_end"""


RESTATE_TOUCHED_MONTHS_SQL = f"""
    SELECT symbol, month_end, o.mean AS old_sar_24k, n.mean AS new_sar_24k
    FROM ({_monthly_24k_sql("true", sql.TODAY)}) n
    LEFT JOIN ({_monthly_24k_sql(_LANDED_LAST_YEAR, "DATE '2025-12-31'")}) o USING (symbol, month_end)
    WHERE n.mean IS DISTINCT FROM o.mean"""


def compact_price_store(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build the price tables from an initial and three weekly loads, compacting before the last."""
    quotes_df = read_table(spark, data_dir, "quotes")
    root = create_scratch_dir(spark, "compaction")
    arrival_filters = [
        arrived_by(as_of - timedelta(weeks=weeks)) for weeks in (3, 2, 1)
    ]
    for load_no, (prev_filter, curr_filter) in enumerate(
        pairwise([F.lit(False), *arrival_filters, F.lit(True)]), 1
    ):
        if load_no > len(arrival_filters):
            compact_store(spark, root)
        tables = update_price_tables(
            quotes_df.where(curr_filter & ~prev_filter), root, as_of, load_no=load_no
        )
    return tables.stacked(also=["load_no"])


def _price_tables_sql(predicate: str) -> str:
    closes_sql = sql.latest_per_day(sql.valid_quotes(predicate))
    return (
        f"(WITH closes AS ({closes_sql}), {sql.DAILY_CTE} {sql.union_grains('daily')})"
    )


_AFTER_EACH_LOAD = " UNION ALL ".join(
    f"SELECT *, {load_no} AS load_no FROM {_price_tables_sql(f"landed_at < TIMESTAMP '{cutoff}'")}"
    for load_no, cutoff in enumerate(
        ("2026-01-05", "2026-01-12", "2026-01-19", "infinity"), start=1
    )
)

COMPACT_PRICE_STORE_SQL = f"""
    SELECT * FROM (SELECT * FROM ({_AFTER_EACH_LOAD})
                   QUALIFY [{sql.PRICES}] IS DISTINCT FROM lag([{sql.PRICES}])
                       OVER (PARTITION BY grain, symbol, price_date ORDER BY load_no))
    QUALIFY load_no = max(load_no) OVER (PARTITION BY grain, symbol, price_date)"""


def _prepare_rollback_store(
    spark: SparkSession, data_dir: str, as_of: date
) -> tuple[str, int | None]:
    """Build a new raw layer and price tables; return their root and last year's final batch ID."""
    quotes_df = read_table(spark, data_dir, "quotes")
    root = create_scratch_dir(spark, "withdrawal")
    ingest_raw(quotes_df, root)
    update_price_tables(Store(spark, root), root, as_of)
    year_end_snapshot_df = quotes_df.where(arrived_by(date(as_of.year - 1, 12, 31)))
    return root, year_end_snapshot_df.agg(F.max("batch_id")).first()[0]


def withdraw_bad_load(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Roll back last year's final load and return the published rows updated or deleted."""
    return roll_back_load(spark, *_prepare_rollback_store(spark, data_dir, as_of))


_FAULTY_LOAD = f"(SELECT max(batch_id) FROM quotes WHERE {_LANDED_LAST_YEAR})"

WITHDRAW_BAD_LOAD_SQL = f"""
    SELECT grain, symbol, price_date, if(n.sar_24k IS NULL, 'deleted', 'updated') AS outcome,
           o.sar_24k AS old_sar_24k, {sql.per_karat(lambda karat: f"n.sar_{karat}k")}
    FROM {_price_tables_sql("true")} o
    LEFT JOIN {_price_tables_sql(f"batch_id IS DISTINCT FROM {_FAULTY_LOAD}")} n
        USING (grain, symbol, price_date)
    WHERE [{sql.per_karat(lambda karat: f"o.sar_{karat}k")}]
        IS DISTINCT FROM [{sql.per_karat(lambda karat: f"n.sar_{karat}k")}]"""


def restore_withdrawn_load(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Restore last year's rolled-back load and return the published rows updated or reinserted."""
    root, batch_id = _prepare_rollback_store(spark, data_dir, as_of)
    roll_back_load(spark, root, batch_id)
    return restore_load(spark, root, batch_id)


RESTORE_WITHDRAWN_LOAD_SQL = f"""
    SELECT grain, symbol, price_date, if(w.outcome = 'deleted', 'inserted', 'updated') AS outcome,
           w.sar_24k AS old_sar_24k, {sql.per_karat(lambda karat: f"p.sar_{karat}k")}
    FROM ({WITHDRAW_BAD_LOAD_SQL}) w
    JOIN {_price_tables_sql("true")} p USING (grain, symbol, price_date)"""
