import os

import pytest

from meterworks.session import build_session
from tests import awkward_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session with task retries and a half-hour UTC offset to expose time zone dependencies."""
    settings = {
        "spark.driver.memory": "6g",
        # Tests are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("meterworks-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables with boundary values, malformed records and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build_table_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
