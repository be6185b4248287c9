"""Audits of stored price histories."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from troygram.functions.columns import any_of, is_positive
from troygram.functions.pricing import price_per_gram, round_price
from troygram.operators.calendar import (
    forward_fill_calendar,
    forward_fill,
    is_forward_filled,
)
from troygram.operators.history import append_history, parse_dates, parse_prices
from troygram.runtime import repartition_by_input_size
from troygram.settings import PRICE_COLUMNS


def _failed_columns(price_cols: Sequence[str]) -> Column:
    return F.concat_ws(",", *(F.when(~is_positive(name), name) for name in price_cols))


def filter_positive_prices(
    history: DataFrame, price_cols: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Keep the rows in which every price is positive or null."""
    return history.where(_failed_columns(price_cols) == "")


def find_nonpositive_rows(
    history: DataFrame, price_cols: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Return the rows that :func:`filter_positive_prices` drops, with their ``failed_columns``."""
    checked = history.withColumn("failed_columns", _failed_columns(price_cols))
    return checked.where("failed_columns != ''")


def quality_report(
    sheets: DataFrame, as_of: date, price_cols: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Count, per sheet, the rows that cleaning drops by reason and the anomalies in the rest."""
    drop_reason = (
        F.when(F.isnull("price_date"), "bad_date")
        .when(F.coalesce(*price_cols).isNull(), "priceless")
        .when(F.col("price_date") > as_of, "future")
    )
    daily_stats = (
        parse_prices(parse_dates(sheets), price_cols)
        .groupBy("symbol", "price_date", drop_reason.alias("problem"))
        .agg(
            F.count("*").alias("n"),
            F.min_by(any_of(F.col(name) <= 0 for name in price_cols), "row_id").alias(
                "nonpositive"
            ),
            F.min_by(any_of(F.isnull(name) for name in price_cols), "row_id").alias(
                "partial"
            ),
        )
    )
    return daily_stats.groupBy("symbol").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(IF(problem = 'bad_date', n, 0)) AS n_bad_date"),
        F.expr("sum(IF(problem = 'priceless', n, 0)) AS n_priceless"),
        F.expr("sum(IF(problem = 'future', n, 0)) AS n_future"),
        F.expr("sum(IF(problem IS NULL, n - 1, 0)) AS n_duplicate"),
        F.expr("count_if(problem IS NULL) AS n_kept"),
        F.expr("count_if(problem IS NULL AND nonpositive) AS n_nonpositive"),
        F.expr("count_if(problem IS NULL AND partial) AS n_partial"),
    )


def find_conflicting_days(
    valid_rows: DataFrame, price_cols: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Return the days whose valid sheet rows conflict, so deduplication may keep the wrong row.

    ``disputed_columns`` lists the price columns that differ, including null versus non-null.
    """

    def has_conflict(name: str) -> Column:
        return F.expr(
            f"min({name}) < max({name}) OR count({name}) NOT IN (0, count(*))"
        )

    conflicting_cols = F.concat_ws(
        ",", *(F.when(has_conflict(name), name) for name in price_cols)
    )
    spreads = F.array(*(F.max(name) - F.min(name) for name in price_cols))
    daily_stats = valid_rows.groupBy("symbol", "price_date").agg(
        F.count("*").alias("n_rows"),
        F.min("row_id").alias("kept_row_id"),
        F.max("row_id").alias("last_row_id"),
        conflicting_cols.alias("disputed_columns"),
        F.array_max(spreads).alias("spread_sar"),
    )
    return daily_stats.where("disputed_columns != ''")


def reconcile(
    history: DataFrame, closes: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compare stored daily 24K prices with those rebuilt from closes, over each history's range.

    ``status`` is 'agrees' or 'differs' based on the relative ``tolerance``, or 'stored_only' or
    'rebuilt_only' if one side is missing. Both sides are combined before the calendar is
    forward-filled, to avoid shuffling the filled rows.
    """
    stored = history.selectExpr(
        "symbol", "price_date", "sar_24k AS stored_24k", "price_date AS stored_date"
    )
    rebuilt = closes.select(
        "symbol",
        "price_date",
        round_price(price_per_gram("close_usd")).alias("rebuilt_24k"),
    )
    symbol_window = Window.partitionBy("symbol")
    timeline = (
        repartition_by_input_size(append_history(stored, rebuilt), "symbol")
        .groupBy("symbol", "price_date")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("stored_date", "stored_24k", "rebuilt_24k")
            )
        )
        .transform(forward_fill, ["rebuilt_24k"])
        .withColumns(
            {
                "first_date": F.min("stored_date").over(symbol_window),
                "last_date": F.max("stored_date").over(symbol_window),
            }
        )
        .where("price_date <= last_date")
    )
    stored_24k = F.col("stored_24k")
    rebuilt_24k = F.col("rebuilt_24k")
    status = (
        F.when(rebuilt_24k.isNull(), "stored_only")
        .when(stored_24k.isNull(), "rebuilt_only")
        .when(
            F.abs(stored_24k - rebuilt_24k) <= tolerance * F.abs(rebuilt_24k), "agrees"
        )
        .otherwise("differs")
    )
    return (
        forward_fill_calendar(timeline, F.col("last_date"), since=F.col("first_date"))
        .withColumn("stored_24k", F.when(~is_forward_filled(), stored_24k))
        .dropna("all", subset=["stored_24k", "rebuilt_24k"])
        .select("symbol", "price_date", stored_24k, rebuilt_24k, status.alias("status"))
    )
