"""Strict parsing of string columns into typed values.

Spark's casts accept values that are invalid in a price sheet ("1f", "NaN", "2024-1"), so each value
is validated against a regex first. Values are parsed independently of other rows.
"""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from troygram.functions.columns import ColumnOrName, as_column, finite_or_null

# Java regex patterns, in which \d matches ASCII digits only.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_TIMESTAMP_PATTERN = (
    _YEAR_PATTERN + r"-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
)
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_COUNT_PATTERN = r"\d{1,18}"
_SERIAL_DATE_PATTERN = r"\d{5}"

# Day zero for spreadsheet serial dates.
SPREADSHEET_EPOCH = date(1899, 12, 30)


def _cast_if_matches(
    text: ColumnOrName, pattern: str, data_type: str, padded: bool = True
) -> Column:
    text = as_column(text)
    padding = " *+" if padded else ""
    return F.when(
        text.rlike(rf"\A{padding}{pattern}{padding}\z"), text.try_cast(data_type)
    )


def coerce_numeric(text: ColumnOrName) -> Column:
    """Parse a finite number (sign, decimal point and exponent allowed), or return null."""
    return finite_or_null(_cast_if_matches(text, _NUMBER_PATTERN, "double"))


def coerce_count(text: ColumnOrName) -> Column:
    """Parse an unsigned integer of up to 18 digits, or return null."""
    return _cast_if_matches(text, _COUNT_PATTERN, "bigint")


def coerce_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd[ HH:mm:ss]``, or return null. The time defaults to midnight."""
    return _cast_if_matches(text, _ISO_TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse like :func:`coerce_timestamp`, but fail the job on an invalid non-null value."""
    text = as_column(text)
    parse_error = F.raise_error(F.concat(F.lit("unreadable time: "), text))
    return F.when(text.isNotNull(), F.coalesce(coerce_timestamp(text), parse_error))


def coerce_date(
    text: ColumnOrName, formats: Sequence[str] = (), *, padded: bool = True
) -> Column:
    """Parse a valid date, or return null.

    ``yyyy-MM-dd[ HH:mm:ss]`` is always accepted. ``formats`` lists extra formats made of ``yyyy``,
    ``MM``, ``dd`` and separators. ``padded`` allows leading and trailing spaces.
    """
    text = as_column(text)
    candidates = [
        text,
        *(
            _reformat_as_iso_date(F.trim(text) if padded else text, fmt)
            for fmt in formats
        ),
    ]
    return F.coalesce(
        *(
            _cast_if_matches(iso, _ISO_TIMESTAMP_PATTERN, "date", padded)
            for iso in candidates
        )
    )


def _reformat_as_iso_date(text: Column, fmt: str) -> Column:
    """Reformat the value as ``yyyy-MM-dd`` if it matches ``fmt``, otherwise return null."""
    pattern = re.sub("[yMd]", r"\\d", re.escape(fmt))
    fields = [
        text.substr(fmt.index(field) + 1, len(field)) for field in ("yyyy", "MM", "dd")
    ]
    return F.when(text.rlike(rf"\A{pattern}\z"), F.concat_ws("-", *fields))


def spreadsheet_date(text: ColumnOrName) -> Column:
    """Parse a five-digit spreadsheet serial date, or return null."""
    return F.date_add(
        F.lit(SPREADSHEET_EPOCH), _cast_if_matches(text, _SERIAL_DATE_PATTERN, "int")
    )
