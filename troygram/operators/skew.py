"""Hot key detection and salted joins for skewed data.

A key is hot if its hash appears at multiple evenly spaced quantiles of the key hashes. The
quantiles are approximate but only affect partitioning: every row is processed and results are exact.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troygram.runtime import (
    coalesce_for_sketching,
    get_shuffle_partitions,
    repartition_by_input_size,
)

_BUCKETS_PER_PARTITION = 4
_MAX_BUCKETS = 20_000

# Above this bucket count the quantile sketches would be too large to merge, so sample the input.
_MAX_BUCKETS_WITHOUT_SAMPLING = 256
_SAMPLES_PER_BUCKET = 100
_SAMPLE_TASKS = 16


def quantile_boundaries(
    rows: DataFrame, *columns: Column, n_tasks: int | None = None
) -> list[list[float]]:
    """Estimate quantiles per numeric column that split rows into buckets smaller than a partition."""
    n_tasks = n_tasks or get_shuffle_partitions(rows.sparkSession)
    n_buckets = min(_BUCKETS_PER_PARTITION * n_tasks, _MAX_BUCKETS)
    projected = rows.select(
        *(column.alias(f"value_{index}") for index, column in enumerate(columns))
    )
    if n_buckets <= _MAX_BUCKETS_WITHOUT_SAMPLING:
        sketch_input = coalesce_for_sketching(projected)
    else:
        sample_size = _SAMPLES_PER_BUCKET * n_buckets
        sample = projected.sample(
            sample_size / max(sample_size, projected.count()), seed=0
        )
        sketch_input = sample.repartition(_SAMPLE_TASKS)
    probabilities = [bucket / n_buckets for bucket in range(1, n_buckets)]
    return sketch_input.approxQuantile(
        projected.columns, probabilities, 0.25 / n_buckets
    )


def find_hot_values(boundaries: Sequence[float]) -> dict[float, int]:
    """Map values that span multiple buckets to their approximate bucket count, highest first."""
    return {
        value: count for value, count in Counter(boundaries).most_common() if count > 1
    }


def has_hot_key(rows: DataFrame, keys: Sequence[str], n_tasks: int) -> Column:
    """Return a non-null predicate matching rows whose key would skew a stage of ``n_tasks`` tasks."""
    key_hash = F.hash(*keys)
    (boundaries,) = quantile_boundaries(rows, key_hash, n_tasks=n_tasks)
    return key_hash.isin([int(value) for value in find_hot_values(boundaries)])


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    like: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys to spread them across tasks.

    Only lookup rows with hot keys are replicated. If given, ``like`` is used to detect hot keys:
    it should have about the same key distribution as ``rows`` and be cheaper to compute. With
    ``distinct``, ``rows`` is deduplicated before the join.
    """
    key_hash = F.hash(*keys)
    (boundaries,) = quantile_boundaries(rows if like is None else like, key_hash)
    salt_counts = {
        int(value): count for value, count in find_hot_values(boundaries).items()
    }
    if distinct:
        # Without hot keys no row has many duplicates, so deduplication can share the join's shuffle.
        rows = (
            rows if salt_counts else repartition_by_input_size(rows, *keys)
        ).distinct()
    if not salt_counts:
        return rows.join(lookup, list(keys), how)

    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    n_salts = F.when(key_hash.isin(*salt_counts), salt_count_map[key_hash]).otherwise(1)
    # Unlike a random salt, this one is stable across task retries. Including the partition ID
    # spreads even exact duplicates.
    row_hash = F.hash(*rows.columns, F.spark_partition_id())
    salted = rows.withColumn("_salt", F.pmod(row_hash, n_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
