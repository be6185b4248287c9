"""Scan-time row pruning based on the relevant date range of each series.

A table with one range per series grows too large to broadcast. Series are therefore hashed into a
fixed number of slots, each storing one range that covers all of its series. Hash collisions cause
false positives but never false negatives, so callers must still apply the exact join or filter.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troygram.functions.columns import any_of
from troygram.runtime import fits_broadcast, materialize, estimate_task_count
from troygram.settings import SERIES_KEYS

# Each slot stores three numbers, so this caps the broadcast size regardless of the series count.
N_SLOTS = 2**20

Splitter = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def make_span_splitter(
    dates: DataFrame, series_keys: Sequence[str], date_col: str
) -> Splitter:
    """Return a function that splits rows into those possibly in their series' range and the rest.

    The ranges are computed from ``dates``. As in a join, null keys never match.
    """
    spans = _materialize_spans(dates, series_keys, date_col)
    spans_fit_broadcast = fits_broadcast(spans)
    in_range = F.col(date_col).between(F.col("_first"), F.col("_last")).eqNullSafe(True)
    may_match = in_range & ~any_of(map(F.isnull, series_keys))

    def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        if not (spans_fit_broadcast or _should_broadcast(rows)):
            return rows, rows.limit(0)
        return _filter_by_spans(rows, spans, series_keys, may_match), _filter_by_spans(
            rows, spans, series_keys, ~may_match
        )

    return split


def prune_before_start(
    rows: DataFrame,
    starts: DataFrame,
    series_keys: Sequence[str] = SERIES_KEYS,
    time_col: str = "price_date",
) -> DataFrame:
    """Prune rows that precede their series' start, or whose series has none (best effort).

    Both DataFrames must have the date or timestamp ``time_col``. Rows where it is null are kept.
    """
    if not _should_broadcast(rows):
        return rows
    may_match = (F.col(time_col) >= F.col("_first")) | F.isnull(time_col)
    return _filter_by_spans(
        rows, _materialize_spans(starts, series_keys, time_col), series_keys, may_match
    )


def _should_broadcast(rows: DataFrame) -> bool:
    return estimate_task_count(rows) > 1


def _slot(series_keys: Sequence[str]) -> Column:
    # Cast to string so that equal numbers of different widths hash to the same value.
    return F.pmod(
        F.xxhash64(*(F.col(name).cast("string") for name in series_keys)),
        F.lit(N_SLOTS),
    )


def _materialize_spans(
    dates: DataFrame, series_keys: Sequence[str], time_col: str
) -> DataFrame:
    bounds = F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    return materialize(
        dates.groupBy(_slot(series_keys).alias("_slot")).agg(*bounds), "spans"
    )


def _filter_by_spans(
    rows: DataFrame, spans: DataFrame, series_keys: Sequence[str], keep: Column
) -> DataFrame:
    joined = rows.join(F.broadcast(spans), _slot(series_keys) == F.col("_slot"), "left")
    return joined.where(keep).drop(*spans.columns)
