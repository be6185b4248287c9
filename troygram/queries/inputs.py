"""Shared readers that load query inputs from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from troygram.operators.closes import close_series, filter_valid_quotes
from troygram.operators.history import clean_daily
from troygram.settings import PURE_KARAT, Pricing
from troygram.sources.tables import read_table

# Default as-of date for queries, fixed to keep results reproducible.
REPORT_DATE = date(2026, 1, 25)

ONLY_24K = Pricing(karats=(PURE_KARAT,))


def read_valid_quotes(
    spark: SparkSession, data_dir: str, as_of: date, *, positive: bool = False
) -> DataFrame:
    return filter_valid_quotes(
        read_table(spark, data_dir, "quotes"), as_of, positive=positive
    )


def read_closes(
    spark: SparkSession, data_dir: str, as_of: date, *, positive: bool = False
) -> DataFrame:
    return close_series(read_table(spark, data_dir, "quotes"), as_of, positive=positive)


def read_history(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return clean_daily(read_table(spark, data_dir, "stored_daily"), as_of)
