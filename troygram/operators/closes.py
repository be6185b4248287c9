"""Aggregation of raw quotes into one close per series and day.

This aggregation runs before any per-series window. It partially aggregates a hot symbol's rows in
each task and shuffles by series *and* day, which distributes them across the cluster. The result
has at most one row per series and day, so windows over it are safe at any scale.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from troygram.functions.columns import is_finite, is_positive
from troygram.functions.dates import midnight, to_day
from troygram.operators.calendar import date_window
from troygram.operators.skew import has_hot_key
from troygram.operators.spans import prune_before_start
from troygram.runtime import (
    repartition_by_input_size,
    estimate_task_count,
    get_default_task_count,
)
from troygram.settings import HISTORY_START, SERIES_KEYS

CLOSE_COLUMNS = ("symbol", "price_date", "seq", "ts", "close_usd")


def select_close(vendor_rows: DataFrame, field: str) -> DataFrame:
    """Replace the vendor's close field with a numeric ``close_usd`` column.

    For a multi-level field (a struct or array with one entry per ticker), the first entry is used.
    Non-numeric text, which vendors send for days without a price, becomes null.
    """
    close = F.col(f"`{field}`")
    field_type = vendor_rows.schema[field].dataType
    if isinstance(field_type, StructType):
        close = close.getField(field_type.names[0])
    elif isinstance(field_type, ArrayType):
        close = F.get(close, 0)
    parsed = vendor_rows.withColumn(field, close.try_cast("double"))
    return parsed.withColumnRenamed(field, "close_usd")


def drop_null_closes(quotes: DataFrame) -> DataFrame:
    """Drop quotes without a finite price so they cannot supersede an earlier quote that day."""
    return quotes.where(is_finite("close_usd"))


def arrived_by(day: date) -> Column:
    """Return a predicate matching quotes ingested on or before ``day``."""
    return F.col("landed_at") < midnight(day + timedelta(days=1))


def quoted_by(day: date) -> Column:
    """Return a predicate matching quotes with a market timestamp on or before ``day``."""
    return F.col("ts") < midnight(day + timedelta(days=1))


def filter_valid_quotes(
    quotes: DataFrame,
    as_of: date,
    *,
    start: date = HISTORY_START,
    positive: bool = False,
) -> DataFrame:
    """Keep quotes with a finite price from ``start`` through ``as_of`` and add ``price_date``.

    If ``positive`` is set, zero and negative prices are also dropped.
    """
    priced = (
        quotes.where(is_positive("close_usd")) if positive else drop_null_closes(quotes)
    )
    in_range = (F.col("ts") >= midnight(start)) & quoted_by(as_of)
    return priced.where(in_range).withColumn("price_date", to_day("ts"))


def first_valid_date(valid_quotes: DataFrame) -> DataFrame:
    """Return the date of each series' earliest valid quote as ``first_date``."""
    return valid_quotes.groupBy("symbol").agg(F.min("price_date").alias("first_date"))


def latest_quote() -> Column:
    """Return an aggregate selecting the latest quote by ``ts``, with ties going to the highest ``seq``."""
    return F.max(F.struct("ts", "seq", "close_usd"))


def latest_quotes(quotes: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the keys, ``seq``, ``ts`` and ``close_usd`` of each group's latest quote."""
    if estimate_task_count(quotes) > get_default_task_count(quotes.sparkSession):
        # Prefilter on the maximum timestamp, which unlike the latest quote needs no sort.
        max_timestamps = quotes.groupBy(*keys).agg(F.max("ts").alias("ts"))
        quotes = prune_before_start(quotes, max_timestamps, keys, "ts")
    return _latest_by(quotes, keys)


def daily_closes(valid_quotes: DataFrame) -> DataFrame:
    """Return the latest valid quote for each series and day.

    This requires a sort, so large inputs are first repartitioned by series into bounded partitions
    that later per-series steps can reuse. Only hot symbols are aggregated before repartitioning.
    """
    keys = ("symbol", "price_date")
    n_tasks = estimate_task_count(valid_quotes)
    if n_tasks > get_default_task_count(valid_quotes.sparkSession):
        is_hot = has_hot_key(valid_quotes, SERIES_KEYS, n_tasks)
        non_hot_quotes = valid_quotes.where(~is_hot).select(*CLOSE_COLUMNS)
        hot_quotes = _drop_superseded(valid_quotes.where(is_hot), keys)
        valid_quotes = repartition_by_input_size(
            non_hot_quotes.unionByName(_latest_by(hot_quotes, keys)), "symbol"
        )
    return _latest_by(valid_quotes, keys)


def _drop_superseded(quotes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prune quotes that cannot be the latest in their group, so scan tasks need not sort them all.

    The quotes with the maximum ``ts`` and maximum ``seq`` are found without sorting, and anything
    ordered before either is superseded. The latter handles feeds that use one timestamp per day.
    """
    latest_by_ts = F.expr("struct(max(ts) AS ts, max_by(seq, ts) AS seq)")
    latest_by_seq = F.expr("struct(max_by(ts, seq) AS ts, max(seq) AS seq)")
    cutoffs = quotes.groupBy(*keys).agg(
        F.greatest(latest_by_ts, latest_by_seq).alias("_order")
    )
    with_sort_key = quotes.withColumn("_order", F.struct("ts", "seq"))
    return prune_before_start(with_sort_key, cutoffs, keys, "_order").drop("_order")


def _latest_by(quotes: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest = quotes.groupBy(*keys).agg(latest_quote().alias("latest"))
    return latest.selectExpr(*keys, "latest.seq", "latest.ts", "latest.close_usd")


def close_series(
    quotes: DataFrame,
    as_of: date,
    *,
    start: date = HISTORY_START,
    positive: bool = False,
) -> DataFrame:
    """Return ``symbol``, ``price_date`` and ``close_usd`` per series and day with a valid quote."""
    valid_quotes = filter_valid_quotes(quotes, as_of, start=start, positive=positive)
    return daily_closes(valid_quotes).drop("seq", "ts")


def closes_with_counts(valid_quotes: DataFrame) -> DataFrame:
    """Return daily closes with ``n_quotes``, the day's quote count after deduplication."""
    return (
        valid_quotes.select(*CLOSE_COLUMNS)
        .distinct()
        .groupBy("symbol", "price_date")
        .agg(latest_quote().alias("latest"), F.count("*").alias("n_quotes"))
        .select(
            "symbol",
            "price_date",
            "latest.seq",
            "latest.ts",
            "latest.close_usd",
            "n_quotes",
        )
    )


def with_previous_close(closes: DataFrame) -> DataFrame:
    """Add ``prev_date`` and ``prev_close`` from the series' previous close, regardless of age."""
    window = date_window()
    return repartition_by_input_size(closes, "symbol").withColumns(
        {
            "prev_date": F.lag("price_date").over(window),
            "prev_close": F.lag("close_usd").over(window),
        }
    )


def consecutive_close_pairs(closes: DataFrame) -> DataFrame:
    """Pair each close with the previous one, dropping the first row of each series."""
    return with_previous_close(closes).where(F.isnotnull("prev_close"))
