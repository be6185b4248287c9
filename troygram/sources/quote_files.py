"""Read and write landed quote files in CSV, JSON or Parquet format."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from troygram import schemas
from troygram.functions.columns import finite_or_null
from troygram.functions.dates import midnight
from troygram.operators.lookups import lookup_join
from troygram.sources.formats import READ_OPTIONS, WRITE_OPTIONS, FileFormat

# Partition by month to enable pruning. Spark has no data skipping for TIMESTAMP_NTZ filters on
# Parquet, or for any filter on text formats.
_MONTH = "month"

# Uncompressed text is up to ten times the size of Parquet. Gzip files cannot be split across tasks,
# so cap their size.
_GZIP_TEXT_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": WRITE_OPTIONS["csv"]["maxRecordsPerFile"],
}


def land_quote_files(quotes: DataFrame, path: str, file_format: FileFormat) -> None:
    """Write the quotes unchanged to a new folder, partitioned by month (yyyyMM).

    CSV and JSON files are gzipped.
    """
    with_month = quotes.select(
        *schemas.QUOTES.names, _year_month(F.col("ts")).alias(_MONTH)
    )
    writer = with_month.hint("rebalance", _MONTH).write
    options = WRITE_OPTIONS[file_format] | (
        {} if file_format == "parquet" else _GZIP_TEXT_OPTIONS
    )
    writer.save(path, file_format, partitionBy=_MONTH, **options)


def read_quote_files(
    spark: SparkSession, path: str, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Read all landed quotes with a fixed schema, including the ``month`` partition column."""
    schema = f"{schemas.QUOTES.toDDL()}, {_MONTH} int"
    return spark.read.load(path, file_format, schema, **READ_OPTIONS[file_format])


def _year_month(timestamp: Column) -> Column:
    return F.year(timestamp) * 100 + F.month(timestamp)


def scan_quotes(
    spark: SparkSession,
    path: str,
    file_format: FileFormat,
    symbols: DataFrame | Sequence[str],
    start: date,
    end_exclusive: date,
) -> DataFrame:
    """Read unadjusted quotes for the given symbols in ``[start, end_exclusive)``.

    ``symbols`` is a list, or a DataFrame of any size with a ``symbol`` column. Month partitions
    outside the range are pruned. Non-finite prices become null.
    """
    ts = F.col("ts")
    month_bounds = (
        _year_month(F.lit(day)) for day in (start, end_exclusive - timedelta(days=1))
    )
    quotes = (
        read_quote_files(spark, path, file_format)
        .where(F.col(_MONTH).between(*month_bounds) | F.isnull(_MONTH))
        .drop(_MONTH)
        .where((ts >= midnight(start)) & (ts < midnight(end_exclusive)))
        .withColumn("close_usd", finite_or_null("close_usd"))
    )
    if isinstance(symbols, DataFrame):
        matched = lookup_join(quotes, symbols.select("symbol"), ["symbol"], "left_semi")
        return matched.select(*quotes.columns)
    return quotes.where(F.col("symbol").isin(*symbols))
