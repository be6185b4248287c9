"""Leave-one-out daily market price levels and each series' premium over them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troygram.functions.windows import sorted_array_median, sorted_values_at_offsets
from troygram.operators.calendar import date_window
from troygram.operators.medians import ranked_values
from troygram.runtime import repartition_by_input_size

# Log prices are binned at half a basis point, far finer than the differences between series.
_BINS_PER_UNIT = 20_000

_PREMIUM_WINDOW_SIZE = 5


def with_market_level(closes: DataFrame) -> DataFrame:
    """Add ``market_level``: the median log close of the *other* series that day, if there are any.

    Each day is pre-aggregated to a histogram, so the shuffle size does not grow with the number
    of series. The leave-one-out median is one of two adjacent order statistics, and one bad close
    shifts it by one more rank. Only those four values are broadcast for each calendar day.
    ``market_doubt`` measures uncertainty as the distance between the outer two.
    """
    # The join implies this filter on one side. Applying it to both lets them reuse their shuffles.
    dated_closes = closes.where(F.isnotnull("price_date"))
    binned_closes = dated_closes.withColumn(
        "_step", F.floor(F.log("close_usd") * _BINS_PER_UNIT)
    )
    median_bounds = (
        ranked_values(binned_closes.where(F.isnotnull("_step")), "_step")
        .where("n > 1")
        .groupBy("price_date")
        .agg(
            F.expr("min(_step) FILTER (WHERE rank >= n DIV 2) AS _lower"),
            F.expr("min(_step) FILTER (WHERE rank > n DIV 2) AS _upper"),
            F.expr("min(_step) FILTER (WHERE rank >= n DIV 2 - 1) AS _lowest"),
            F.expr(
                "min(_step) FILTER (WHERE rank >= least(n DIV 2 + 2, n)) AS _highest"
            ),
        )
    )
    level = F.expr("IF(_step <= _lower, _upper, _lower)") / _BINS_PER_UNIT
    uncertainty = F.expr("_highest - _lowest") / _BINS_PER_UNIT
    return binned_closes.join(F.broadcast(median_bounds), "price_date", "left").select(
        *closes.columns, level.alias("market_level"), uncertainty.alias("market_doubt")
    )


def with_premium(closes: DataFrame) -> DataFrame:
    """Add ``market_level``, the close's log ``premium`` over it, and ``usual_premium``.

    The usual premium is a rolling median over previous closes, so it is robust to a single spike.
    """
    recent_premiums = sorted_values_at_offsets(
        "premium", date_window(), range(-_PREMIUM_WINDOW_SIZE, 0)
    )
    return (
        repartition_by_input_size(with_market_level(closes), "symbol")
        .withColumn("premium", F.log("close_usd") - F.col("market_level"))
        .withColumn("_recent", recent_premiums)
        .withColumn("usual_premium", sorted_array_median("_recent"))
        .drop("_recent")
    )
