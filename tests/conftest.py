import os
from pathlib import Path

import pytest

from spokehouse.session import build_session
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "spokehouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run many short plans once each, so the optimising JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "scratch"),
            # A time zone with DST exposes unintended conversions of timezone-naive timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the directory of realistic sample tables, with enough trips to train the models."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Write small edge-case tables to a directory whose name contains glob characters."""
    tables_dir = tmp_path_factory.mktemp("awkward") / "tables [1]"
    return datasets.write_tables(tables_dir, datasets.generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return datasets.write_tables(tmp_path_factory.mktemp("empty") / "tables", {})


@pytest.fixture
def data_dir(request) -> str:
    """Return the directory of the data fixture that the test is parametrized with."""
    return request.getfixturevalue(request.param)
