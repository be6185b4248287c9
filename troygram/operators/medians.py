"""Daily medians across more series than fit in a single task.

The per-day tables are broadcast because their size depends on the date range, not the data volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked_values(rows: DataFrame, value_column: str) -> DataFrame:
    """Return each day's distinct values with their cumulative count ``rank`` and daily total ``n``."""
    window = Window.partitionBy("price_date")
    counts = rows.groupBy("price_date", value_column).count()
    return counts.withColumns(
        {
            "rank": F.sum("count").over(window.orderBy(value_column)),
            "n": F.sum("count").over(window),
        }
    )


def daily_medians(
    rows: DataFrame, value_column: str, accuracy: int = 1000
) -> DataFrame:
    """Compute the count ``n`` and exact ``median`` per ``price_date``. Values must be non-null.

    A mergeable quantile sketch gives bounds on each day's median. A second pass clamps every value
    to those bounds, which preserves the median, and counts equal values before the shuffle. Only
    distinct values within the bounds, at most ``8 / accuracy`` of a day's values, are sorted.
    """
    margin = 3 / accuracy
    bounds = rows.groupBy("price_date").agg(
        F.percentile_approx(value_column, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "bracket"
        )
    )
    clamped = rows.join(F.broadcast(bounds), "price_date").withColumn(
        "clamped", F.expr(f"least(greatest(`{value_column}`, bracket[0]), bracket[1])")
    )
    lower_median = F.expr("min(clamped) FILTER (WHERE 2 * rank >= n)")
    upper_median = F.expr("min(clamped) FILTER (WHERE 2 * rank > n)")
    return (
        ranked_values(clamped, "clamped")
        .groupBy("price_date", "n")
        .agg((lower_median / 2 + upper_median / 2).alias("median"))
    )
