import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads columns of a sample table as a list of tuples."""

    def read_columns(table_name: str, *columns: str) -> list[tuple]:
        table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        return list(zip(*(table[name].to_pylist() for name in columns)))

    return read_columns
