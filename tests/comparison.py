"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from troygram.queries import sql
from troygram.schemas import INPUT_TABLES

# Unrounded sums and medians need a tolerance because their last digits depend on the order of
# floating-point operations. All other columns must match exactly.
INEXACT_COLUMNS = {
    "actual_usd",
    "baseline_usd",
    "carried_mean",
    "interpolated_mean",
    "local_median",
    "log_growth_per_year",
    "market_median",
    "mean_ratio",
    "observed_mean",
    "r_squared",
    "repaired_close",
    "season_index",
    "trend_close",
    "typical_move",
    "volatility",
}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def load_positive_closes(data_dir: str) -> pd.DataFrame:
    """Return positive daily closes ordered by symbol and date, computed without Spark."""
    columns = "symbol, price_date, close_usd"
    statement = (
        f"WITH {sql.POSITIVE_CLOSES_CTE} SELECT {columns} FROM closes ORDER BY ALL"
    )
    return run_sql(statement, data_dir).to_pandas()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order."""
    actual = _sort_table(df.toArrow())
    expected = _sort_table(run_sql(statement, data_dir))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        actual_values, expected_values = (
            table[name].drop_null().to_numpy() for table in (actual, expected)
        )
        if name in INEXACT_COLUMNS:
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=1e-9, atol=1e-10, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)
