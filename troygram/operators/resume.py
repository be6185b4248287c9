"""Incremental refresh: per-series cursors and the quotes that remain to be loaded."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troygram.functions.dates import day_after, format_iso_date
from troygram.operators.closes import (
    daily_closes,
    first_valid_date,
    filter_valid_quotes,
)
from troygram.operators.history import clean_daily
from troygram.operators.spans import prune_before_start
from troygram.runtime import fits_broadcast, materialize
from troygram.settings import HISTORY_START


def last_stored_date(history: DataFrame) -> DataFrame:
    """Return each series' cursor, ``last_date``, which is the latest date in its history."""
    return history.groupBy("symbol").agg(F.max("price_date").alias("last_date"))


def row_counts(history: DataFrame) -> DataFrame:
    """Return each series' cursor (``last_date``) and row count (``history_rows``)."""
    return history.groupBy("symbol").agg(
        F.max("price_date").alias("last_date"), F.count("*").alias("history_rows")
    )


def resume_date(start: date = HISTORY_START) -> Column:
    """Return the first date to fetch: the day after ``last_date``, or ``start`` if it is null."""
    return F.coalesce(day_after("last_date"), F.lit(start))


class Cursors:
    """One high-water mark row per series, materialized so that the table's size is known."""

    def __init__(self, rows: DataFrame):
        self.rows = materialize(rows, "cursors")

    def closes_from(self, valid_quotes: DataFrame, start_date: Column) -> DataFrame:
        """Return daily closes on or after ``start_date``, an expression over each series' cursor.

        If the cursors can be broadcast, older ticks are filtered during the scan, so a daily run
        shuffles only new ticks. Otherwise the scan prunes most older ticks and the remaining rows
        are aggregated to closes before the join, because joining by symbol would send all of a hot
        symbol's ticks to one task. ``start_date`` may fall back to ``price_date`` to keep every day.
        """

        def filter_pending(rows: DataFrame, cursors: DataFrame) -> DataFrame:
            pending = rows.join(cursors, "symbol", "left").where(
                F.col("price_date") >= start_date
            )
            return pending.select(*rows.columns)

        if fits_broadcast(self.rows):
            return daily_closes(filter_pending(valid_quotes, F.broadcast(self.rows)))
        # Take the symbols from the quotes so that series without a cursor also get a start date.
        first_quote_dates = valid_quotes.groupBy("symbol").agg(
            F.min("price_date").alias("price_date")
        )
        cutoffs = first_quote_dates.join(self.rows, "symbol", "left").withColumn(
            "price_date", start_date
        )
        closes = daily_closes(prune_before_start(valid_quotes, cutoffs))
        return materialize(filter_pending(closes, self.rows), "closes")

    def pending_closes(
        self, quotes: DataFrame, as_of: date, start: date = HISTORY_START
    ) -> DataFrame:
        """Return daily closes after each series' ``last_date``, or from ``start`` if it has none."""
        # A history can end before `start`, so the scan itself has no lower bound.
        return self.closes_from(
            filter_valid_quotes(quotes, as_of, start=date.min), resume_date(start)
        )


def refresh_ranges(
    series: DataFrame, history: DataFrame, as_of: date, start: date = HISTORY_START
) -> DataFrame:
    """Return the half-open date range to request from the vendor for each series."""
    start_date = resume_date(start)
    end_date = F.lit(as_of + timedelta(days=1))
    return series.join(last_stored_date(history), "symbol", "left").select(
        "symbol",
        "last_date",
        format_iso_date(start_date).alias("start_text"),
        format_iso_date(end_date).alias("end_text"),
        F.greatest(F.datediff(end_date, start_date), F.lit(0))
        .cast("bigint")
        .alias("n_days"),
        (start_date > as_of).alias("up_to_date"),
    )


def resume_points(
    series: DataFrame, history: DataFrame, start: date = HISTORY_START
) -> DataFrame:
    """Return the stored row count and refresh start date for each series."""
    return series.join(row_counts(history), "symbol", "left").select(
        "symbol",
        F.coalesce("history_rows", F.lit(0)).alias("history_rows"),
        resume_date(start).alias("start_date"),
    )


def refresh_report(
    series: DataFrame,
    sheets: DataFrame,
    quotes: DataFrame,
    as_of: date,
    start: date = HISTORY_START,
) -> DataFrame:
    """Report each known symbol's expected refresh status: 'up_to_date', 'no_data' or 'updated'."""
    cursors = Cursors(row_counts(clean_daily(sheets, as_of)))
    first_pending_dates = first_valid_date(cursors.pending_closes(quotes, as_of, start))
    symbols = (
        series.select("symbol")
        .union(sheets.select("symbol"))
        .union(quotes.select("symbol"))
    )
    rows_added = F.coalesce(F.datediff(F.lit(as_of), "first_date") + 1, F.lit(0)).cast(
        "bigint"
    )
    status = F.when(resume_date(start) > as_of, "up_to_date").when(
        rows_added == 0, "no_data"
    )
    return (
        symbols.distinct()
        .join(cursors.rows, "symbol", "left")
        .join(first_pending_dates, "symbol", "left")
        .select(
            "symbol",
            resume_date(start).alias("start_date"),
            status.otherwise("updated").alias("status"),
            rows_added.alias("rows_added"),
            (rows_added + F.coalesce("history_rows", F.lit(0))).alias("total_rows"),
        )
    )
