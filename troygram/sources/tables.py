"""Read the input tables."""

import logging
from collections.abc import Sequence
from typing import Literal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from troygram import schemas
from troygram.settings import PRICE_COLUMNS
from troygram.sources.files import FileSystem

logger = logging.getLogger(__name__)


class UnreadableTableError(Exception):
    """Raised when a table is missing, is corrupt or lacks required columns."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def read_or_empty(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required_columns: Sequence[str],
    on_corrupt: Literal["raise", "empty"] = "raise",
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame with ``schema`` if the path is missing.

    ``on_corrupt`` applies when none of the table's files are readable. A partially corrupt table
    always fails at scan time, because skipping files would silently lose rows. A readable table
    that lacks any of ``required_columns`` fails immediately.
    """
    if not FileSystem(spark, path).exists(path):
        logger.warning("%s does not exist; reading it as empty", path)
        return empty_table(spark, schema)

    stored_columns = _stored_columns(spark, path)
    if not stored_columns:
        if on_corrupt == "raise":
            raise UnreadableTableError(f"no file of {path} can be opened")
        logger.warning("no file of %s can be opened; reading it as empty", path)
        return empty_table(spark, schema)

    missing = [name for name in required_columns if name not in stored_columns]
    if missing:
        raise UnreadableTableError(f"{path} lacks the columns {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def _stored_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from all readable Parquet footers, which Spark reads in parallel."""
    try:
        return (
            spark.read.options(mergeSchema=True, ignoreCorruptFiles=True)
            .parquet(path)
            .columns
        )
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return []
        raise


def read_sheets(spark: SparkSession, path: str, *, tolerant: bool = False) -> DataFrame:
    """Read the stored daily sheets.

    Raise if they are missing or unreadable. With ``tolerant``, return an empty DataFrame instead,
    so that a refresh backfills them.
    """
    if not (tolerant or FileSystem(spark, path).exists(path)):
        raise UnreadableTableError(f"{path} does not exist")
    required_columns = ["row_id", "symbol", "date_text", *PRICE_COLUMNS]
    on_corrupt = "empty" if tolerant else "raise"
    return read_or_empty(
        spark, path, schemas.STORED_DAILY, required_columns, on_corrupt
    )
