"""Sequential algorithms over a series' closes, where each step depends on the previous result.

Window functions cannot express these. Spark shuffles and sorts the daily closes, then a small NumPy
function processes each series, whose length is bounded by the number of calendar days.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from troygram.operators.calendar import sort_by_date

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes ascending day numbers and their closes. Returns the indices of the selected closes, followed
# by the values of each added column at those indices.
SeriesFunction = Callable[[np.ndarray, np.ndarray], Sequence[Sequence]]


def apply_per_series(
    closes: DataFrame, func: SeriesFunction, added_columns_ddl: str
) -> DataFrame:
    """Apply ``func`` to each series and return the closes it selects with the columns it adds."""
    closes = closes.select("symbol", "price_date", "close_usd")
    added_schema = StructType.fromDDL(added_columns_ddl)
    added_fields = to_arrow_schema(added_schema)

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        days = batch["price_date"].cast(pa.int32()).to_numpy()
        prices = batch["close_usd"].to_numpy()
        offsets = _series_offsets(batch)
        series_indices, *columns = zip(
            *(func(days[a:b], prices[a:b]) for a, b in pairwise(offsets))
        )
        batch_indices = [
            np.asarray(indices, np.int64) + offset
            for indices, offset in zip(series_indices, offsets)
        ]
        selected = batch.take(np.concatenate(batch_indices))
        for field, chunks in zip(added_fields, columns, strict=True):
            values = pa.concat_arrays([pa.array(chunk, field.type) for chunk in chunks])
            selected = selected.append_column(field, values)
        return selected

    # Most series are short, so sending them to Python one by one would cost more than the work.
    return sort_by_date(closes).mapInArrow(
        lambda batches: map(process_batch, _rebatch_by_series(batches)),
        StructType([*closes.schema, *added_schema]),
    )


def _series_offsets(batch: pa.RecordBatch) -> list[int]:
    """Return the start offset of each series, followed by the total row count."""
    return [0, *pc.run_end_encode(batch["symbol"]).run_ends.to_pylist()]


def _rebatch_by_series(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no series is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_start = _series_offsets(combined)[-2]
        pending = [combined.slice(last_start)]
        if last_start:
            yield combined.slice(0, last_start)
    yield from pending


def with_ewma(closes: DataFrame, alphas: Mapping[str, float]) -> DataFrame:
    """Add an exponentially weighted moving average per alpha, seeded with a series' first close."""
    closes = closes.select("symbol", "price_date", "close_usd")

    def add_ewma_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths = np.diff(_series_offsets(batch))
        grouped = (
            batch["close_usd"]
            .to_pandas()
            .groupby(np.repeat(np.arange(len(lengths)), lengths))
        )
        for name, alpha in alphas.items():
            ewma = grouped.ewm(alpha=alpha, adjust=False).mean()
            batch = batch.append_column(name, pa.array(ewma.to_numpy()))
        return batch

    output_schema = ", ".join(
        [closes.schema.toDDL(), *(f"{name} double" for name in alphas)]
    )
    return sort_by_date(closes).mapInArrow(
        lambda batches: map(add_ewma_columns, _rebatch_by_series(batches)),
        output_schema,
    )


def find_turns(days: np.ndarray, closes: np.ndarray, reversal: float) -> list[Sequence]:
    """Find peaks and troughs confirmed by a reversal, with their number, kind and confirmation day."""
    prices = closes.tolist()
    turn_indices = []
    kinds = []
    confirmation_days = []
    extreme_idx, is_rising = 0, True
    for i, price in enumerate(prices):
        extreme_price = prices[extreme_idx]
        if is_rising:
            is_new_extreme = price > extreme_price
            has_reversed = price <= (1 - reversal) * extreme_price
        else:
            is_new_extreme = price < extreme_price
            has_reversed = price >= (1 + reversal) * extreme_price
        if is_new_extreme:
            extreme_idx = i
        elif has_reversed:
            turn_indices.append(extreme_idx)
            kinds.append("peak" if is_rising else "trough")
            confirmation_days.append(int(days[i]))
            extreme_idx, is_rising = i, not is_rising
    return [turn_indices, range(1, len(turn_indices) + 1), kinds, confirmation_days]


def thin(days: np.ndarray, closes: np.ndarray, tolerance: float) -> list[Sequence]:
    """Flag the vertices of a piecewise linear approximation within ``tolerance`` of every close.

    Each vertex is the *furthest* close reachable by a straight segment from the previous one. No
    vertex is redundant, because its two neighbors cannot be connected within the tolerance.
    """
    x, y = days.tolist(), closes.tolist()
    is_vertex = [True] + [False] * (len(x) - 1)
    vertex = 0
    while vertex < len(x) - 1:
        min_slope = -np.inf
        max_slope = np.inf
        furthest = vertex + 1
        for i in range(vertex + 1, len(x)):
            dx, dy = x[i] - x[vertex], y[i] - y[vertex]
            if min_slope <= dy / dx <= max_slope:
                furthest = i
            max_error = tolerance * y[i]
            min_slope = max(min_slope, (dy - max_error) / dx)
            max_slope = min(max_slope, (dy + max_error) / dx)
            if min_slope > max_slope:
                break
        vertex = furthest
        is_vertex[vertex] = True
    return [np.arange(len(x)), is_vertex]


def clip_moves(
    days: np.ndarray, closes: np.ndarray, deviations: float
) -> list[Sequence]:
    """Iteratively sigma-clip log returns and return each outlier's index, log return and iteration."""
    log_returns = np.log(closes[1:] / closes[:-1])
    clip_iteration = np.zeros(len(days) - 1, dtype=np.int32)
    while (remaining := clip_iteration == 0).any():
        # The epsilon keeps rounding noise in a series of equal returns from counting as an outlier.
        threshold = deviations * log_returns[remaining].std() + 1e-9
        outliers = remaining & (
            np.abs(log_returns - log_returns[remaining].mean()) > threshold
        )
        if not outliers.any():
            break
        clip_iteration[outliers] = clip_iteration.max() + 1
    clipped_indices = np.flatnonzero(clip_iteration)
    return [
        clipped_indices + 1,
        log_returns[clipped_indices],
        clip_iteration[clipped_indices],
    ]
