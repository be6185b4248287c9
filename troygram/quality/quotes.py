"""Audits of the raw quotes: coverage, batch metrics, revisions and point-in-time lookups."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troygram.functions.columns import finite_or_null, is_finite
from troygram.functions.dates import effective_start, to_day
from troygram.operators.closes import drop_null_closes
from troygram.operators.sequences import Sequences, as_of_join
from troygram.settings import HISTORY_START


def series_coverage(
    quotes: DataFrame, instruments: DataFrame, as_of: date, start: date = HISTORY_START
) -> DataFrame:
    """Report the valid date range and quote counts for each quoted or listed series."""
    day = to_day("ts")
    valid_date = F.when(is_finite("close_usd") & (day <= as_of), day).alias(
        "valid_date"
    )
    # Count distinct days with a day-of-month bitmap to avoid another shuffle of daily rows.
    monthly_stats = (
        quotes.select("seq", "symbol", valid_date)
        .distinct()
        .groupBy("symbol", F.trunc("valid_date", "month"))
        .agg(
            F.min("valid_date").alias("first_date"),
            F.max("valid_date").alias("last_date"),
            F.count("*").alias("n_quotes"),
            F.expr("bit_count(bit_or(shiftleft(1L, day(valid_date)))) AS n_days"),
        )
    )
    per_symbol = monthly_stats.groupBy("symbol").agg(
        F.min("first_date").alias("first_valid_date"),
        F.max("last_date").alias("last_valid_date"),
        F.sum("n_quotes").alias("n_quotes"),
        F.sum("n_days").alias("n_valid_days"),
    )
    listed_symbols = instruments.selectExpr("symbol", "true AS is_listed")
    return per_symbol.join(listed_symbols, "symbol", "full").select(
        "symbol",
        F.isnotnull("is_listed").alias("is_listed"),
        "first_valid_date",
        "last_valid_date",
        effective_start(start, "first_valid_date").alias("effective_start"),
        F.datediff(F.lit(as_of), "last_valid_date").alias("stale_days"),
        F.expr("coalesce(n_quotes, 0) AS n_quotes"),
        F.expr("coalesce(n_valid_days, 0) AS n_valid_days"),
    )


def batch_report(
    quotes: DataFrame, batches: DataFrame, late_after: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count replayed rows and unpriced, non-positive, late and refetched quotes per batch."""
    close = finite_or_null("close_usd")
    delay = F.col("landed_at") - F.col("ts")
    flags = {
        "n_no_close": close.isNull(),
        "n_nonpositive": close <= 0,
        "n_late": delay > late_after,
        "n_ahead": delay < timedelta(0),
    }
    per_symbol = (
        quotes.withColumns(flags)
        .groupBy("batch_id", "symbol", "seq", *flags)
        .count()
        .groupBy("batch_id", "symbol")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_quotes"),
            *(F.count_if(name).alias(name) for name in flags),
        )
    )
    count_cols = ["n_rows", "n_quotes", *flags]
    per_batch = per_symbol.groupBy("batch_id").agg(
        F.count("*").alias("n_symbols"),
        *(F.sum(name).alias(name) for name in count_cols),
    )
    # Every quote after the first per (symbol, ts) is a refetch, so only count first arrivals.
    first_arrival_counts = (
        quotes.groupBy("symbol", "ts")
        .agg(F.min_by("batch_id", "seq").alias("batch_id"))
        .groupBy("batch_id")
        .agg(F.count("*").alias("n_firsts"))
    )
    return (
        per_batch.join(first_arrival_counts, "batch_id", "left")
        .join(batches, "batch_id", "full")
        .fillna(0, [*count_cols, "n_symbols", "n_firsts"])
        .selectExpr(
            "batch_id",
            "opened_at",
            "n_rows",
            "n_rows - n_quotes AS n_replays",
            "n_symbols",
            *flags,
            "n_quotes - n_firsts AS n_refetched",
        )
    )


def close_revisions(valid_quotes: DataFrame) -> DataFrame:
    """Return every version of each daily close with its validity interval (SCD Type 2)."""
    arrivals = Sequences.of(valid_quotes, ["symbol", "price_date"], "seq")
    with_latest = arrivals.with_running_max(
        {"leader": F.struct("ts", "seq", "close_usd")}
    )
    # A replay of the latest quote has the same price, so it does not create a new version.
    is_new_version = F.expr(
        "leader IS NULL OR (ts >= leader.ts AND close_usd != leader.close_usd)"
    )
    versions = with_latest.where(is_new_version).with_number_and_next(
        "number", "landed_at", "valid_to"
    )
    return versions.rows.selectExpr(
        "symbol",
        "price_date",
        "int(number) AS version_no",
        "seq",
        "close_usd",
        "landed_at AS valid_from",
        "valid_to",
    )


def prices_as_of_fetch(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join each vendor request to its symbol's latest priced quote as of ``fetched_at``."""
    known_quotes = drop_null_closes(quotes).selectExpr(
        "symbol",
        "greatest(landed_at, ts) AS fetched_at",
        "struct(ts, seq, close_usd) AS known",
    )
    request_keys = requests.select("download_id", "symbol", "fetched_at")
    return as_of_join(
        request_keys, known_quotes, "symbol", "fetched_at", "known"
    ).selectExpr(
        *request_keys.columns,
        "known.seq AS known_seq",
        "known.ts AS known_ts",
        "known.close_usd AS known_close",
    )
