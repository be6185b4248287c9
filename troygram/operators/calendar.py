"""Calendar alignment, gap detection and gap filling for daily series.

Every operator here expects at most one row per series and day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from troygram.functions.dates import day_after, day_before
from troygram.settings import SERIES_KEYS


def date_window(keys: Sequence[str] = SERIES_KEYS) -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(*keys).orderBy("price_date")


def cumulative_window(keys: Sequence[str] = SERIES_KEYS) -> WindowSpec:
    """Return a window from the first row of each series through the current row."""
    return date_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def sort_by_date(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Repartition by series and sort each series by ascending date, ready for writing to files."""
    return rows.repartition(*keys).sortWithinPartitions(*keys, "price_date")


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per day from ``start`` through ``end``, or none if ``end`` is earlier."""
    # Without the guard, `sequence` would generate a descending range.
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def calendar_spine(bounds: DataFrame) -> DataFrame:
    """Expand each row's inclusive ``first_date`` to ``last_date`` range into one row per day."""
    days = explode_date_range(F.col("first_date"), F.col("last_date"))
    return bounds.withColumn("price_date", days).drop("first_date", "last_date")


def align_to_calendar(
    rows: DataFrame, spine: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Left join the date spine to ``rows``, leaving null values on days without a row."""
    return spine.join(rows, [*keys, "price_date"], "left")


def forward_fill(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Fill nulls with the column's last non-null value in the series. Leading nulls remain."""
    filled = {
        name: F.last(name, ignorenulls=True).over(cumulative_window(keys))
        for name in columns
    }
    return rows.withColumns(filled)


def forward_fill_calendar(
    rows: DataFrame,
    end: date | Column | None,
    keys: Sequence[str] = SERIES_KEYS,
    *,
    since: Column | None = None,
) -> DataFrame:
    """Forward-fill the missing days of each series, extending its last row through ``end``.

    ``close_date`` is the date of the source row. With ``end=None``, the last row of each series is
    omitted. Days before ``since`` are excluded, but their rows can still fill later days.

    Each row is exploded into its own date range, which avoids joining a calendar table and
    shuffling the generated rows.
    """
    last_day = F.coalesce(
        day_before(F.lead("price_date").over(date_window(keys))), F.lit(end)
    )
    spans = rows.withColumns({"close_date": F.col("price_date"), "_last_day": last_day})
    first_day = (
        F.col("close_date") if since is None else F.greatest("close_date", since)
    )
    return spans.withColumn(
        "price_date", explode_date_range(first_day, F.col("_last_day"))
    ).drop("_last_day")


def is_forward_filled() -> Column:
    """Return a predicate matching rows added by :func:`forward_fill_calendar`."""
    return F.expr("price_date > close_date")


def interpolate_gaps(
    closes: DataFrame, end: date, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add missing days and linearly interpolate ``usd_ounce`` between closes.

    Days after a series' last close are forward-filled. ``fill_kind`` is 'observed', 'interpolated'
    or 'carried', and ``close_usd`` holds the most recent observed close.
    """
    window = date_window(keys)
    with_deltas = closes.withColumns(
        {
            "_rise": F.lead("close_usd").over(window) - F.col("close_usd"),
            "_span": F.datediff(F.lead("price_date").over(window), "price_date"),
        }
    )
    close = F.col("close_usd")
    elapsed_days = F.datediff("price_date", "close_date")
    is_interpolated = is_forward_filled() & F.isnotnull("_span")
    interpolated = close + F.col("_rise") * (elapsed_days / F.col("_span"))
    fill_kind = (
        F.when(is_interpolated, "interpolated")
        .when(is_forward_filled(), "carried")
        .otherwise("observed")
    )
    return (
        forward_fill_calendar(with_deltas, end, keys)
        .withColumns(
            {
                "usd_ounce": F.when(is_interpolated, interpolated).otherwise(close),
                "fill_kind": fill_kind,
            }
        )
        .drop("_rise", "_span")
    )


def find_gaps(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return one row per range of missing days between consecutive rows of a series."""
    gaps = rows.select(
        *keys,
        day_after("price_date").alias("gap_start"),
        day_before(F.lead("price_date").over(date_window(keys))).alias("gap_end"),
    ).where("gap_start <= gap_end")
    n_days = F.datediff("gap_end", "gap_start") + 1
    first_weekday = F.weekday("gap_start")
    ends_by_sunday = first_weekday + n_days <= 7
    return gaps.withColumns(
        {"n_days": n_days, "weekend_only": (first_weekday >= 5) & ends_by_sunday}
    )


def merge_ranges(
    ranges: DataFrame, bridge_days: int = 0, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Merge date ranges within a series that are adjacent or at most ``bridge_days`` apart.

    Ranges are half-open, ``[start_date, end_date)``, and must not overlap.
    ``n_days`` counts the days in the original ranges, excluding the gaps between them.
    """
    window = Window.partitionBy(*keys).orderBy("start_date")
    extends_previous = (
        F.datediff("start_date", F.lag("end_date").over(window)) <= bridge_days
    )
    return (
        ranges.withColumn(
            "_opens", F.when(extends_previous, None).otherwise(F.col("start_date"))
        )
        .withColumn("_opened_on", F.max("_opens").over(window))
        .groupBy(*keys, "_opened_on")
        .agg(
            F.max("end_date").alias("end_date"),
            F.sum(F.datediff("end_date", "start_date")).alias("n_days"),
        )
        .withColumnRenamed("_opened_on", "start_date")
    )
