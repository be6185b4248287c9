"""Date arithmetic that is independent of the session time zone."""

from datetime import date
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from troygram.functions.columns import ColumnOrName, as_column

Grain = Literal["day", "week", "month", "year"]


def to_day(timestamp: ColumnOrName) -> Column:
    return F.to_date(timestamp)


def day_after(day: ColumnOrName) -> Column:
    return F.date_add(day, 1)


def day_before(day: ColumnOrName) -> Column:
    return F.date_sub(day, 1)


def format_iso_date(day: ColumnOrName) -> Column:
    """Format the date as ``yyyy-MM-dd``."""
    return as_column(day).cast("string")


def midnight(day: date) -> Column:
    """Return the start of the day as a timestamp literal, which allows predicate pushdown."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    return (as_column(timestamp) - midnight(date(1970, 1, 1))).cast("bigint")


def is_weekday(day: ColumnOrName) -> Column:
    """Return true for Monday through Friday."""
    return F.weekday(day) < 5


def effective_start(start: date, first_valid: ColumnOrName) -> Column:
    """Return the later of ``start`` and a series' first priced date, or null if it has none."""
    first_valid = as_column(first_valid)
    return F.when(first_valid < start, F.lit(start)).otherwise(first_valid)


def period_end(day: ColumnOrName, grain: Grain) -> Column:
    """Return the last day of the period containing the date. Weeks end on Sunday."""
    match grain:
        case "day":
            return as_column(day)
        case "week":
            return F.date_add(day, 6 - F.weekday(day))
        case "month":
            return F.last_day(day)
        case "year":
            return F.make_date(F.year(day), F.lit(12), F.lit(31))
    raise ValueError(f"unknown grain: {grain!r}")


def period_label(
    day: ColumnOrName, level: Literal["month", "quarter", "year", "all"]
) -> Column:
    """Return the date's period label, such as '2025-03', '2025-Q1', '2025' or 'all'."""
    match level:
        case "month":
            return format_iso_date(day).substr(1, 7)
        case "quarter":
            return F.concat(
                period_label(day, "year"), F.lit("-Q"), F.quarter(day).cast("string")
            )
        case "year":
            return format_iso_date(day).substr(1, 4)
        case "all":
            return F.lit("all")
    raise ValueError(f"unknown level: {level!r}")
