"""Read and upsert daily prices in a JDBC or SQLite database."""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from troygram.settings import PRICE_COLUMNS
from troygram.sources.files import FileSystem
from troygram.sources.jdbc import JdbcTable
from troygram.sources.sqlite import SqliteTable


class DatabaseTable(Protocol):
    """A database table keyed by symbol and date. Symbols are matched exactly."""

    def upsert(self, daily: DataFrame) -> None:
        """Upsert rows, creating the table if needed. Rows must be unique by symbol and date."""

    def read(self) -> DataFrame:
        """Read the table in parallel."""


def open_table(
    spark: SparkSession,
    url: str,
    name: str = "daily_prices",
    *,
    prices: Sequence[str] = PRICE_COLUMNS,
    properties: Mapping[str, str] | None = None,
    connections: int = 4,
) -> DatabaseTable:
    """Open the table ``name`` at a ``jdbc:...`` or ``sqlite:<file>`` URL.

    JDBC uses up to ``connections`` concurrent connections, each configured with ``properties``.
    """
    for identifier in (name, *prices):
        if not identifier.isidentifier():
            raise ValueError(f"not a plain SQL name: {identifier!r}")
    match url.split(":", 1):
        case ["jdbc", _]:
            return JdbcTable(spark, url, name, prices, properties or {}, connections)
        case ["sqlite", path]:
            return SqliteTable(spark, path, name, prices)
    raise ValueError("a database address starts with 'jdbc:' or 'sqlite:'")


def file_database(spark: SparkSession, directory: str) -> str:
    """Return the URL of a SQLite file in a directory shared by all executors."""
    path = FileSystem(spark, directory).mounted_path(directory)
    if path is None:
        raise ValueError(
            f"{directory} cannot hold a database file; give a JDBC address instead"
        )
    return f"sqlite:{path}/prices.db"
