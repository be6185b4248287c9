"""Read and upsert a daily price table on a database server over JDBC."""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troygram.runtime import cached

# Many databases ignore case or trailing spaces in string comparisons. Including a hash of the exact
# symbol in the key keeps such symbols distinct and balances parallel reads and merges.
_KEY = ("symbol_hash", "price_date", "symbol")
_PRICE_TYPE = "DOUBLE PRECISION"
# SQLSTATE class for rolled-back transactions, such as deadlock victims, which can be retried.
_SQLSTATE_ROLLBACK_CLASS = "40"
_MAX_ATTEMPTS = 5


def _quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


@dataclass(frozen=True)
class JdbcTable:
    """A daily price table at a JDBC URL. ``properties`` holds user, password and other options."""

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    prices: Sequence[str]
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4
    rows_per_merge: int = 1_000_000

    def upsert(self, daily: DataFrame) -> None:
        """Load a staging table from the executors, then merge it by symbol hash range.

        Each range is one transaction, so readers never see a partially loaded series. Task retries
        and repeated loads are idempotent. The symbol column is widened as needed.
        """
        staging = f"{self.name}_load_{uuid.uuid4().hex[:12]}"
        hashed = daily.withColumn("symbol_hash", F.hash("symbol")).select(
            *_KEY, *self.prices
        )
        with cached(
            hashed.repartition(self.connections, "symbol_hash", "price_date")
        ) as rows:
            n_rows, max_length = rows.agg(
                F.count("*"), F.max(F.octet_length("symbol"))
            ).first()
            column_defs = self._prepare(2 ** (max_length or 1).bit_length())
            self._transact(f"CREATE TABLE {staging} ({column_defs})")
            try:
                options = {"batchsize": "10000", **self.properties}
                rows.write.jdbc(self.url, staging, "append", options)
                self._transact(
                    f"CREATE INDEX {staging}_key ON {staging} ({_quote_identifiers(_KEY)})"
                )
                self._merge(staging, n_rows // self.rows_per_merge + 1)
            finally:
                self._transact(f"DROP TABLE {staging}")

    def read(self) -> DataFrame:
        """Read the table in parallel, with one symbol hash range per connection."""
        rows = self.spark.read.jdbc(
            self.url,
            self.name,
            column="symbol_hash",
            lowerBound=-(2**31),
            upperBound=2**31,
            numPartitions=self.connections,
            properties={"fetchsize": "10000", **self.properties},
        )
        return rows.select("symbol", "price_date", *self.prices)

    def _prepare(self, width: int) -> str:
        """Create the table or widen its symbol column as needed. Return the column definitions."""
        symbol_type = f"VARCHAR({width})"
        key_types = zip(_KEY, ("INTEGER", "DATE", symbol_type))
        column_defs = ", ".join(
            [f'"{column}" {sql_type} NOT NULL' for column, sql_type in key_types]
            + [f'"{price}" {_PRICE_TYPE}' for price in self.prices]
        )
        stored_width = self._symbol_width()
        if stored_width is None:
            self._transact(
                f"CREATE TABLE {self.name} ({column_defs}, PRIMARY KEY ({_quote_identifiers(_KEY)}))"
            )
        elif stored_width < width:
            self._transact(
                f'ALTER TABLE {self.name} ALTER "symbol" SET DATA TYPE {symbol_type}'
            )
        return column_defs

    def _merge(self, staging: str, n_ranges: int) -> None:
        columns = _quote_identifiers([*_KEY, *self.prices])
        key_match = " AND ".join(
            f'{staging}."{key}" = {self.name}."{key}"' for key in _KEY
        )
        is_staged = f"EXISTS (SELECT 1 FROM {staging} WHERE {key_match})"

        def merge_range(bounds: tuple[int, int]) -> None:
            in_range = f'"symbol_hash" BETWEEN {bounds[0]} AND {bounds[1] - 1}'
            self._transact(
                f"DELETE FROM {self.name} WHERE {in_range} AND {is_staged}",
                f"INSERT INTO {self.name} ({columns}) "
                f"SELECT DISTINCT {columns} FROM {staging} WHERE {in_range}",
            )

        boundaries = (
            2**32 * index // n_ranges - 2**31 for index in range(n_ranges + 1)
        )
        with ThreadPoolExecutor(self.connections) as pool:
            list(pool.map(merge_range, pairwise(boundaries)))

    def _symbol_width(self) -> int | None:
        """Return the width of the symbol column, or None if the table does not exist."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            name = (
                self.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.name
            )
            name = name.lower() if metadata.storesLowerCaseIdentifiers() else name
            result_set = metadata.getColumns(
                None, connection.getSchema(), name, "symbol"
            )
            return result_set.getInt("COLUMN_SIZE") if result_set.next() else None

    def _transact(self, *statements: str) -> None:
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            try:
                with self._connect() as connection:
                    for statement in statements:
                        connection.createStatement().executeUpdate(statement)
                    return connection.commit()
            except Py4JJavaError as error:
                sql_state = error.java_exception.getSQLState() or ""
                if not (
                    attempts_left and sql_state.startswith(_SQLSTATE_ROLLBACK_CLASS)
                ):
                    raise

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()
