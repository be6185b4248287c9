import os
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.sessions import NO_BROADCAST, settings_changed, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory):
    """Return a directory containing the smallest sample tables plus edge-case rows."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def root(tmp_path):
    """Return a store root path that does not exist yet."""
    return str(tmp_path / "store")


@pytest.fixture(
    params=[{}, NO_BROADCAST], ids=["small sides broadcast", "nothing broadcast"]
)
def either_join(spark, request):
    """Run a test with broadcast joins enabled, then disabled to simulate large tables."""
    with settings_changed(spark, request.param):
        yield
