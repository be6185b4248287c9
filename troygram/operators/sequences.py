"""Skew-tolerant window computations over ordered groups of any size.

A window processes each group in one task. That is fine for daily rows, but one symbol can hold a
third of all *ticks*. Such groups are split into blocks of consecutive rows. Windows run within each
block, and a one-row summary per block propagates state across block boundaries.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from troygram.functions.dates import epoch_seconds
from troygram.operators.skew import quantile_boundaries, find_hot_values, salted_join
from troygram.runtime import materialize

# Block index, increasing with the sort order. Null for groups that were not split.
BLOCK = "_block"


def split_large_groups(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    *,
    may_drop_copies: bool = False
) -> DataFrame:
    """Add a block column that splits each hot group at quantiles of ``position``, nulls first.

    Duplicate rows always fall in the same block. With ``may_drop_copies``, rows are therefore
    deduplicated, but only if a single position is hot, to avoid an unnecessary shuffle.
    """
    hash_boundaries, position_boundaries = quantile_boundaries(
        rows, F.hash(*keys), position
    )
    hot_hashes = [int(value) for value in find_hot_values(hash_boundaries)]
    if not hot_hashes or not position_boundaries:
        return rows.withColumn(BLOCK, F.lit(None).cast("int"))
    if may_drop_copies and find_hot_values(position_boundaries):
        rows = rows.distinct()

    splits = [-math.inf, *sorted(set(position_boundaries)), math.inf]
    with_position = rows.withColumn("_position", position.cast("double"))
    bucketed = Bucketizer(
        splits=splits, inputCol="_position", outputCol=BLOCK
    ).transform(with_position)
    block_index = F.when(
        F.hash(*keys).isin(hot_hashes), F.coalesce(BLOCK, F.lit(0)).cast("int")
    )
    return bucketed.withColumn(BLOCK, block_index).drop("_position")


@dataclass(frozen=True)
class Sequences:
    """Output of :func:`split_large_groups`, treated as one ordered sequence per group."""

    rows: DataFrame
    keys: Sequence[str]
    order: str

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: str) -> "Sequences":
        """Build sequences ordered by a numeric column. Duplicate rows may or may not be kept."""
        return cls(
            split_large_groups(rows, keys, F.col(order), may_drop_copies=True),
            keys,
            order,
        )

    def where(self, condition: Column) -> "Sequences":
        return replace(self, rows=self.rows.where(condition))

    def with_running_max(
        self, values: Mapping[str, Column], *, inclusive: bool = False
    ) -> "Sequences":
        """Add each value's maximum over preceding rows, plus the current row if ``inclusive``."""
        window = self._inside_block().rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        rows = self._join_other_blocks(
            [F.max(value).alias(name) for name, value in values.items()],
            [F.max(name).over(self._earlier_blocks()).alias(name) for name in values],
        )
        maxima = {
            name: F.greatest(name, F.max(values[name]).over(window)) for name in values
        }
        return replace(self, rows=rows.withColumns(maxima))

    def with_number_and_next(
        self, number_column: str, value_column: str, next_column: str
    ) -> "Sequences":
        """Add a 1-based row number per group and the next row's value, which must be non-null."""
        rows = self._join_other_blocks(
            [
                F.count("*").alias(number_column),
                F.min_by(value_column, self.order).alias(next_column),
            ],
            [
                F.sum(number_column).over(self._earlier_blocks()).alias(number_column),
                F.lead(next_column).over(self._blocks()).alias(next_column),
            ],
        )
        window = self._inside_block()
        columns = {
            number_column: F.coalesce(number_column, F.lit(0))
            + F.row_number().over(window),
            next_column: F.coalesce(F.lead(value_column).over(window), next_column),
        }
        return replace(self, rows=rows.withColumns(columns))

    def _inside_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, BLOCK).orderBy(self.order)

    def _blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(BLOCK)

    def _earlier_blocks(self) -> WindowSpec:
        return self._blocks().rowsBetween(Window.unboundedPreceding, -1)

    def _join_other_blocks(
        self, block_aggs: list[Column], window_exprs: list[Column]
    ) -> DataFrame:
        """Aggregate split groups by block, apply ``window_exprs`` and join the results back."""
        block_keys = [*self.keys, BLOCK]
        summaries = (
            self.rows.where(F.isnotnull(BLOCK)).groupBy(*block_keys).agg(*block_aggs)
        )
        return self.rows.join(
            summaries.select(*block_keys, *window_exprs), block_keys, "left"
        )


def lookup_as_of_values(
    left: DataFrame, right: DataFrame, key: str, time_column: str, value_column: str
) -> DataFrame:
    """Return the maximum value in ``right`` as of each distinct key and timestamp in ``left``.

    Both sides are first aggregated by key and timestamp, so any number of rows may share one.
    """
    lookup_keys = left.select(key, time_column)
    events = right.select(key, time_column, value_column).unionByName(
        lookup_keys, allowMissingColumns=True
    )
    aggregated = materialize(
        events.groupBy(key, time_column).agg(
            F.max(value_column).alias("_given"),
            F.bool_or(F.isnull(value_column)).alias("_asked"),
        ),
        "moments",
    )
    timeline = Sequences(
        split_large_groups(aggregated, [key], epoch_seconds(time_column)),
        [key],
        time_column,
    )
    running_max = timeline.with_running_max(
        {value_column: F.col("_given")}, inclusive=True
    )
    return running_max.rows.where("_asked").select(key, time_column, value_column)


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, time_column: str, value_column: str
) -> DataFrame:
    """Join each ``left`` row to its key's maximum value in ``right`` at or before its timestamp.

    Unlike a range join, this matches each left row to at most one row.
    """
    return salted_join(
        left,
        lookup_as_of_values(left, right, key, time_column, value_column),
        [key, time_column],
    )
