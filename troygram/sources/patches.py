"""Apply patches to stored rows without shuffling the unaffected rows.

A *series* is a group of rows that share every key except the date, so its size is bounded by the
number of calendar days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from troygram.operators.spans import Splitter, make_span_splitter
from troygram.runtime import repartition_by_input_size

PATCH_FIELDS = StructType().add("_patch_no", "integer").add("_is_deleted", "boolean")


def repartition_by_series(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by series to co-locate equal keys. Consecutive dates also compress far better."""
    return repartition_by_input_size(rows, *_split_series_and_date_keys(rows, keys)[0])


def split_by_change_range(changes: DataFrame, keys: Sequence[str]) -> Splitter:
    """Return a function that splits stored rows into candidate key matches and unaffected rows.

    Unaffected rows fall outside the changed date range of their series.
    """
    series_keys, date_key = _split_series_and_date_keys(changes, keys)
    if date_key:
        return make_span_splitter(changes, series_keys, date_key)
    return lambda stored: (stored, stored.limit(0))


def apply_patches(
    stored: DataFrame, patches: DataFrame, keys: Sequence[str], *, are_few: bool
) -> DataFrame:
    """Apply the latest patch (upsert or delete) for each key and keep all unpatched stored rows.

    Set ``are_few`` only if the patches are small enough to broadcast.
    """
    if are_few:
        candidates = stored.limit(0)
        unaffected = stored.join(
            F.broadcast(patches.select(*keys)), list(keys), "left_anti"
        )
    else:
        candidates, unaffected = split_by_change_range(patches, keys)(stored)
    versions = repartition_by_series(
        candidates.unionByName(patches, allowMissingColumns=True), keys
    )
    # Follow join semantics: null keys never match.
    is_unmatched = " OR ".join(f"`{name}` IS NULL" for name in ("_newest", *keys))
    latest = (
        versions.withColumn(
            "_newest", F.max("_patch_no").over(Window.partitionBy(*keys))
        )
        .where(
            f"IF(_patch_no IS NULL, {is_unmatched}, _patch_no = _newest AND NOT _is_deleted)"
        )
        .drop("_newest", *PATCH_FIELDS.names)
    )
    return unaffected.unionByName(latest)


def _split_series_and_date_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[list[str], str | None]:
    """Return (series keys, date key) for a composite key ending in a date, else (keys, None)."""
    *series_keys, last_key = keys
    if series_keys and isinstance(rows.select(last_key).schema[0].dataType, DateType):
        return series_keys, last_key
    return list(keys), None
