"""Builders for small test tables. Dates and timestamps are ISO strings in both input and output."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from troygram import schemas

day = date.fromisoformat

_PRICE_COLUMNS_DDL = "sar_24k double, sar_22k double, sar_21k double, sar_18k double"


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table, padding short rows with trailing nulls."""
    arrow_schema = to_arrow_schema(schema)
    padded_rows = [[*row, *[None] * (len(arrow_schema) - len(row))] for row in rows]

    def build_column(index: int, field: pa.Field) -> pa.Array:
        values = [row[index] for row in padded_rows]
        if pa.types.is_temporal(field.type):
            return pa.array([value and str(value) for value in values], "string").cast(
                field.type
            )
        return pa.array(values, field.type)

    return pa.table(
        [build_column(*indexed_field) for indexed_field in enumerate(arrow_schema)],
        arrow_schema,
    )


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


class Quote(NamedTuple):
    """A test quote. If unset, ``landed`` falls back to ``ts`` and ``seq`` to its 1-based position."""

    ts: str
    close: float | None
    symbol: str = "AU"
    seq: int | None = None
    landed: str | None = None
    volume: int | None = None
    batch: int = 1


def make_quote_rows(records: Iterable[Sequence]) -> list[tuple]:
    indexed_quotes = enumerate((Quote(*fields) for fields in records), start=1)
    return [
        (
            q.seq or position,
            q.symbol,
            q.ts,
            q.close,
            q.volume,
            q.batch,
            q.landed or q.ts,
        )
        for position, q in indexed_quotes
    ]


def quotes(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    return table(spark, schemas.QUOTES, make_quote_rows(records))


def closes(
    spark: SparkSession,
    prices_by_symbol: Mapping[str, Sequence[float | None]],
    first: str = "2024-01-01",
) -> DataFrame:
    """Build daily closes for each symbol, starting on ``first``. A None price skips that date."""
    rows = [
        (symbol, day(first) + timedelta(days=offset), close)
        for symbol, prices in prices_by_symbol.items()
        for offset, close in enumerate(prices)
        if close is not None
    ]
    return table(spark, "symbol string, price_date date, close_usd double", rows)


def make_sheets_df(
    spark: SparkSession, sheet_rows: Iterable[Sequence], symbol: str = "AU"
) -> DataFrame:
    """Build one symbol's sheet from rows of a date cell, up to four price cells and a note."""
    rows = [(row_id, symbol, *row) for row_id, row in enumerate(sheet_rows, start=1)]
    return table(spark, schemas.STORED_DAILY, rows)


def make_history_df(
    spark: SparkSession, daily_rows: Iterable[Sequence], symbol: str = "AU"
) -> DataFrame:
    """Build one symbol's cleaned price history from rows of a date and up to four prices."""
    rows = [(symbol, *row) for row in daily_rows]
    return table(spark, f"symbol string, price_date date, {_PRICE_COLUMNS_DDL}", rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = [
        tuple(str(value) if isinstance(value, date) else value for value in row)
        for row in df.select(*(columns or df.columns)).collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
