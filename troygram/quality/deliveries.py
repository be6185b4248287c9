"""Data quality checks for vendor deliveries: coverage, lateness and consistency."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troygram.functions.dates import to_day
from troygram.functions.pricing import relative_difference
from troygram.operators.calendar import date_window, merge_ranges, cumulative_window
from troygram.operators.lookups import with_instrument_label
from troygram.sources.downloads import ANSWERED, request_outcomes


def find_uncovered_ranges(downloads: DataFrame) -> DataFrame:
    """Return the half-open date ranges that were requested but not covered by a valid response.

    Uses a sweep line: each request counts +1 on its start date and -1 on its end date, so any
    number of overlapping and retried requests aggregates to at most one row per series and day.
    """
    deltas = (
        request_outcomes(downloads)
        .where("start_date < end_date")
        .withColumn("is_answered", F.col("status").isin(*ANSWERED))
        .selectExpr("*", "stack(2, start_date, 1, end_date, -1) AS (price_date, step)")
        .groupBy("symbol", "price_date")
        .agg(
            F.expr("sum(step) AS asked"),
            F.expr("sum(IF(is_answered, step, 0)) AS answered"),
        )
    )
    intervals = deltas.select(
        "symbol",
        F.col("price_date").alias("start_date"),
        F.lead("price_date").over(date_window()).alias("end_date"),
        *(
            F.sum(name).over(cumulative_window()).alias(name)
            for name in ("asked", "answered")
        ),
    )
    return merge_ranges(intervals.where("asked > 0 AND answered = 0"))


def lateness_profile(
    valid_quotes: DataFrame,
    instruments: DataFrame,
    wait_days: Sequence[int] = (0, 1, 3, 7, 30, 90, 365),
) -> DataFrame:
    """Count the quotes that each allowed lateness in ``wait_days`` would drop, per instrument kind.

    Use this to choose a watermark delay or the lookback window for correction runs.
    """
    delay = F.datediff(to_day("landed_at"), "price_date").alias("delay")
    delay_counts = (
        valid_quotes.select("seq", "symbol", delay)
        .distinct()
        .groupBy("symbol", "delay")
        .count()
    )
    return (
        with_instrument_label(delay_counts, instruments, "kind")
        .withColumn("wait_days", F.explode(F.lit(sorted(set(wait_days)))))
        .groupBy("kind", "wait_days")
        .agg(
            F.expr("sum(count) AS n_quotes"),
            F.expr("sum(IF(delay > wait_days, count, 0)) AS n_lost"),
        )
        .withColumn("lost_share", F.col("n_lost") / F.col("n_quotes"))
    )


def reconcile_sources(
    closes: DataFrame, other_sources: Mapping[str, DataFrame], tolerance: float = 0.01
) -> DataFrame:
    """Compare other sources' daily closes with the positive ``closes``, per ``source`` and series.

    ``n_new`` counts the days present only in the other source, which it could therefore backfill.
    """
    labeled_sources = (
        rows.select(F.lit(name).alias("source"), "symbol", "price_date", "close_usd")
        for name, rows in other_sources.items()
    )
    baseline = closes.selectExpr("symbol", "price_date", "close_usd AS own_close")
    relative_diff = relative_difference("close_usd", "own_close")
    return (
        reduce(DataFrame.unionByName, labeled_sources)
        .join(baseline, ["symbol", "price_date"], "left")
        .groupBy("source", "symbol")
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(F.isnull("own_close")).alias("n_new"),
            F.count_if(relative_diff <= tolerance).alias("n_agreeing"),
            F.count_if(relative_diff > tolerance).alias("n_differing"),
            F.max(relative_diff).alias("worst_distance"),
        )
    )
