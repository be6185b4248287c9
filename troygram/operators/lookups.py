"""Enrichment from lookup tables: instruments, currencies, tax scenarios and purities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from troygram.operators.skew import salted_join
from troygram.runtime import fits_broadcast, materialize, get_shuffle_partitions

MAX_INLINE_OPTIONS = 100


def lookup_join(
    ticks: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ticks to a lookup table on keys that may be heavily skewed.

    The lookup is materialized first, then broadcast if it is small enough and salted otherwise.
    """
    lookup = materialize(lookup, "lookup")
    if fits_broadcast(lookup):
        return ticks.join(F.broadcast(lookup), list(keys), how)
    return salted_join(ticks, lookup, keys, how)


def with_instrument_label(
    rows: DataFrame, instruments: DataFrame, label_column: str
) -> DataFrame:
    """Add ``label_column`` from ``instruments``, using 'unknown' for nulls and unmatched symbols.

    The join key is the symbol, so aggregate ticks to days or periods first to avoid skew.
    """
    labelled = rows.join(instruments.select("symbol", label_column), "symbol", "left")
    return labelled.fillna("unknown", [label_column])


def for_each_option(
    rows: DataFrame, options: DataFrame, max_inline: int = MAX_INLINE_OPTIONS
) -> DataFrame:
    """Return the cross join of ``rows`` and ``options``.

    Up to ``max_inline`` options are inlined as an array literal and exploded, avoiding a join or
    shuffle. A larger table stays distributed and is combined using an equi-join on a salt.
    """
    option_rows = options.limit(max_inline + 1).collect()
    if len(option_rows) > max_inline:
        return _salted_cross_join(rows, options)
    options_array = F.array(*(F.struct(*map(F.lit, option)) for option in option_rows))
    return rows.select("*", F.inline(options_array.cast(ArrayType(options.schema))))


def _salted_cross_join(rows: DataFrame, options: DataFrame) -> DataFrame:
    n_salts = get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), F.lit(n_salts)))
    replicated = options.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return salted.join(replicated, "_salt").drop("_salt")
