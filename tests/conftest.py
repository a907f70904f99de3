import os
from pathlib import Path

import pytest

from jobloom.session import create_session
from jobloom.sources.warehouse import Warehouse
from tests.support import awkward
from tests.support.tables import write_tables

DEFAULT_TABLES = ["sf0.01", "awkward"]


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="a folder of TEST_DATA_DIR, or 'awkward[:seed]', to run on",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--tables", None) or DEFAULT_TABLES
        metafunc.parametrize("data_dir", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry failed tasks, as a cluster would.
    session = create_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    dataset, _, seed = request.param.partition(":")
    if dataset == "awkward":
        return write_tables(
            tmp_path_factory.mktemp("awkward"), **awkward.tables(int(seed or 0))
        )
    return _test_data_path(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return an empty warehouse that reads any seed tables written by the test from ``tmp_path / "seed"``."""
    return Warehouse(spark, str(tmp_path / "warehouse"), str(tmp_path / "seed"))
