"""Explicit schemas for the input tables. Schema inference is not used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from troygram.settings import PRICE_COLUMNS


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Timestamps are UTC values stored as TIMESTAMP_NTZ, so results do not depend on the session time zone.
QUOTES = _schema(
    seq=LongType(),
    symbol=StringType(),
    ts=TimestampNTZType(),
    close_usd=DoubleType(),
    volume=LongType(),
    batch_id=LongType(),
    landed_at=TimestampNTZType(),
)

STORED_DAILY = _schema(
    row_id=LongType(),
    symbol=StringType(),
    date_text=StringType(),
    **dict.fromkeys(PRICE_COLUMNS, StringType()),
    note=StringType(),
)

INSTRUMENTS = _schema(
    symbol=StringType(),
    title=StringType(),
    venue=StringType(),
    kind=StringType(),
    remark=StringType(),
)

BAR = _schema(
    ts=StringType(),
    open_usd=DoubleType(),
    high_usd=DoubleType(),
    low_usd=DoubleType(),
    close_usd=DoubleType(),
    close_levels=ArrayType(DoubleType()),
    volume=LongType(),
)

DOWNLOADS = _schema(
    download_id=LongType(),
    symbol=StringType(),
    start_date=DateType(),
    end_date=DateType(),
    fetched_at=TimestampNTZType(),
    multi_level=BooleanType(),
    bars=ArrayType(BAR),
)

FEED_LINES = _schema(
    line_id=LongType(),
    file_name=StringType(),
    file_format=StringType(),
    line_no=IntegerType(),
    line_text=StringType(),
)

# Raw fields of a feed line, in CSV column order, before casting.
FEED_FIELDS = _schema(
    symbol=StringType(), ts=StringType(), close=StringType(), volume=StringType()
)

LOAD_BATCHES = _schema(
    batch_id=LongType(), opened_at=TimestampNTZType(), started_by=StringType()
)
MARKET_HOLIDAYS = _schema(
    venue=StringType(), holiday_date=DateType(), holiday_name=StringType()
)
CURRENCY_PEGS = _schema(currency=StringType(), sar_per_unit=DoubleType())
TAX_RATES = _schema(scenario=StringType(), rate=DoubleType())
KARAT_GRADES = _schema(karat=LongType(), grade_name=StringType())

INPUT_TABLES = {
    "quotes": QUOTES,
    "stored_daily": STORED_DAILY,
    "instruments": INSTRUMENTS,
    "downloads": DOWNLOADS,
    "feed_lines": FEED_LINES,
    "load_batches": LOAD_BATCHES,
    "market_holidays": MARKET_HOLIDAYS,
    "currency_pegs": CURRENCY_PEGS,
    "tax_rates": TAX_RATES,
    "karat_grades": KARAT_GRADES,
}
