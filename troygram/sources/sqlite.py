"""Read and upsert a daily price table in a SQLite file, for teams without a database server.

The file must be on a file system that supports locking and is mounted on every executor.
"""

import sqlite3
import sys
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from troygram.operators.calendar import sort_by_date

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# SQLite allows one writer at a time, so a task may have to wait for all the others.
_LOCK_WAIT_SECONDS = 3600
_ROWS_PER_FETCH = 50_000


@dataclass(frozen=True)
class SqliteTable:
    """A daily price table in the SQLite database at ``path``."""

    spark: SparkSession
    path: str
    name: str
    prices: Sequence[str]

    def upsert(self, daily: DataFrame) -> None:
        """Upsert each partition from its task. Task retries and repeated loads are idempotent."""
        price_defs = ", ".join(f"{price} REAL" for price in self.prices)
        with _connect(self.path) as connection:
            connection.execute(f"""CREATE TABLE IF NOT EXISTS {self.name} (
                    symbol TEXT NOT NULL, price_date DATE NOT NULL, {price_defs},
                    PRIMARY KEY (symbol, price_date))""")
        # Write in key order so each transaction touches few index pages.
        rows = sort_by_date(daily).selectExpr(
            "symbol", "string(price_date)", *self.prices
        )
        counts = rows.mapInArrow(
            partial(_upsert, self.path, self.name, self.prices), "n bigint"
        )
        counts.write.save(format="noop", mode="append")

    def read(self) -> DataFrame:
        """Read the table in parallel by rowid range, which avoids skew from uneven symbols."""
        with _connect(self.path) as connection:
            (max_rowid,) = connection.execute(
                f"SELECT max(rowid) FROM {self.name}"
            ).fetchone()
        price_defs = ", ".join(f"{price} double" for price in self.prices)
        schema = StructType.fromDDL(f"symbol string, price_date string, {price_defs}")
        fetch = partial(_fetch, self.path, self.name, to_arrow_schema(schema))
        rows = self.spark.range(1, (max_rowid or 0) + 1, _ROWS_PER_FETCH).mapInArrow(
            fetch, schema
        )
        return rows.selectExpr("symbol", "date(price_date) AS price_date", *self.prices)


def _connect(path: str) -> closing[sqlite3.Connection]:
    return closing(sqlite3.connect(path, timeout=_LOCK_WAIT_SECONDS))


def _upsert(
    path: str, table: str, prices: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Upsert a task's rows via a temp table, locking the database only for the final merge."""
    columns = ", ".join(["symbol", "price_date", *prices])
    placeholders = "?, ?" + ", ?" * len(prices)
    updates = ", ".join(f"{price} = excluded.{price}" for price in prices)
    with _connect(path) as connection:
        connection.execute(f"CREATE TEMP TABLE staged ({columns})")
        with connection:
            for batch in batches:
                rows = zip(*(column.to_pylist() for column in batch.columns))
                connection.executemany(
                    f"INSERT INTO temp.staged VALUES ({placeholders})", rows
                )
        with connection:
            connection.execute("BEGIN IMMEDIATE")
            cursor = connection.execute(
                f"""INSERT INTO main.{table} ({columns}) SELECT * FROM temp.staged WHERE true
                    ON CONFLICT (symbol, price_date) DO UPDATE SET {updates}"""
            )
        yield pa.record_batch({"n": [cursor.rowcount]})


def _fetch(
    path: str, table: str, schema: pa.Schema, first_ids: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    query = (
        f"SELECT {', '.join(schema.names)} FROM {table} WHERE rowid >= ? AND rowid < ?"
    )
    with _connect(path) as connection:
        for batch in first_ids:
            for start in batch["id"].to_pylist():
                if rows := connection.execute(
                    query, (start, start + _ROWS_PER_FETCH)
                ).fetchall():
                    yield pa.record_batch(list(zip(*rows)), schema=schema)
