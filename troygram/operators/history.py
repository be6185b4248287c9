"""Cleaning and merging of stored daily price histories.

A *sheet* is raw stored data with string cells, any of which may be invalid. A *history* is the
cleaned result: typed prices, with one row per series and day.
"""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troygram.functions.columns import ColumnOrName, any_of
from troygram.functions.parsing import coerce_date, coerce_numeric, spreadsheet_date
from troygram.functions.pricing import round_price
from troygram.operators.calendar import (
    forward_fill_calendar,
    forward_fill,
    is_forward_filled,
)
from troygram.runtime import repartition_by_input_size
from troygram.settings import PRICE_COLUMNS, SERIES_KEYS

# Date formats found in hand-edited sheets, besides ISO dates and spreadsheet serial dates.
SHEET_DATE_FORMATS = ("yyyy/MM/dd", "dd.MM.yyyy")


def parse_dates(sheets: DataFrame) -> DataFrame:
    """Replace ``date_text`` with ``price_date``, which is null unless the text is an ISO date."""
    parsed = sheets.withColumn("date_text", coerce_date("date_text"))
    return parsed.withColumnRenamed("date_text", "price_date")


def parse_prices(
    sheets: DataFrame, price_columns: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Parse the price columns as numbers. Invalid or non-finite values become null."""
    return sheets.withColumns({name: coerce_numeric(name) for name in price_columns})


def drop_invalid_dates(rows: DataFrame) -> DataFrame:
    return rows.where(F.isnotnull("price_date"))


def drop_unpriced_rows(
    rows: DataFrame, price_columns: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Drop rows in which every price column is null."""
    return rows.where(any_of(F.isnotnull(name) for name in price_columns))


def drop_future_rows(rows: DataFrame, as_of: date) -> DataFrame:
    """Keep rows dated on or before ``as_of``."""
    return rows.where(F.col("price_date") <= as_of)


def dedupe_by_date(
    rows: DataFrame,
    order_by: ColumnOrName,
    keep: Literal["first", "last"] = "first",
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Deduplicate to one row per series and day. ``order_by`` must be unique within each group.

    Uses an aggregate rather than a window so that duplicates are combined before the shuffle.
    """
    agg_func = {"first": F.min_by, "last": F.max_by}[keep]
    group_keys = [*keys, "price_date"]
    aggs = [
        agg_func(name, order_by).alias(name)
        for name in rows.columns
        if name not in group_keys
    ]
    return rows.groupBy(*group_keys).agg(*aggs)


def load_history(sheets: DataFrame) -> DataFrame:
    """Return the first sheet row for each series and day, without validating prices."""
    return dedupe_by_date(drop_invalid_dates(parse_dates(sheets)), "row_id")


def parse_valid_rows(
    sheets: DataFrame, as_of: date, price_columns: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Return parsed rows with a price and a date on or before ``as_of``, without deduplicating."""
    dated = drop_future_rows(parse_dates(sheets), as_of)
    return drop_unpriced_rows(parse_prices(dated, price_columns), price_columns)


def clean_daily(
    sheets: DataFrame,
    as_of: date,
    price_columns: Sequence[str] = PRICE_COLUMNS,
    *,
    few_repeats: bool = False,
) -> DataFrame:
    """Clean sheets into a history, keeping the first valid row for each series and day.

    Prices are not rounded or checked for sign, gaps are not filled and extra columns are kept.
    Set ``few_repeats`` when duplicate dates are rare, as in an export. Partial aggregation then
    saves nothing, so rows are shuffled by series instead, which compresses better.
    """
    # Spark would push a filter below the projection and parse each cell twice. Instead, null out
    # the `row_id` of invalid rows so that deduplication never selects them.
    parsed_prices = {name: coerce_numeric(name) for name in price_columns}
    is_valid = F.coalesce(*parsed_prices.values()).isNotNull() & (
        F.col("price_date") <= as_of
    )
    candidates = parse_dates(sheets).withColumns(
        {"row_id": F.when(is_valid, F.col("row_id")), **parsed_prices}
    )
    if few_repeats:
        candidates = repartition_by_input_size(candidates, "symbol")
    return dedupe_by_date(candidates, "row_id").where(F.isnotnull("row_id"))


def standardize(
    sheets: DataFrame,
    formats: Sequence[str] = SHEET_DATE_FORMATS,
    price_columns: Sequence[str] = PRICE_COLUMNS,
) -> DataFrame:
    """Parse dates in any supported format and round prices to cents, keeping every row."""
    price_date = F.coalesce(
        coerce_date("date_text", formats), spreadsheet_date("date_text")
    )
    rounded_prices = [
        round_price(coerce_numeric(name)).alias(name) for name in price_columns
    ]
    return sheets.select(
        "row_id", "symbol", price_date.alias("price_date"), *rounded_prices
    )


def repair_history(
    history: DataFrame, as_of: date, price_columns: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Add missing days through ``as_of`` and forward-fill each price column independently."""
    filled = forward_fill(
        history.select("symbol", "price_date", *price_columns), price_columns
    )
    return (
        forward_fill_calendar(filled, as_of)
        .withColumn("is_added", is_forward_filled())
        .drop("close_date")
    )


def append_history(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Union both histories by column name, filling missing columns with nulls."""
    return stored.unionByName(new, allowMissingColumns=True)


def merge_increment(
    stored: DataFrame, new: DataFrame, prefer: Literal["stored", "new"] = "stored"
) -> DataFrame:
    """Merge two histories into one row per series and day, recording its source in ``origin``.

    On conflict, the entire row comes from the preferred side. Columns that side lacks are null.
    """
    join_keys = ["symbol", "price_date"]
    value_schema = append_history(stored, new).drop(*join_keys).schema

    def pack_values(rows: DataFrame, origin: str) -> DataFrame:
        missing_fields = [
            field for field in value_schema if field.name not in rows.columns
        ]
        null_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in missing_fields
        }
        value_struct = F.struct(*value_schema.names, F.lit(origin).alias("origin"))
        return rows.withColumns(null_columns).select(
            *join_keys, value_struct.alias(origin)
        )

    # Both sides are already aggregated by series and day, so this join needs no extra shuffle.
    joined = pack_values(stored, "stored").join(
        pack_values(new, "new"), join_keys, "full"
    )
    return joined.withColumn("winner", F.coalesce(prefer, "stored", "new")).select(
        *join_keys, "winner.*"
    )
