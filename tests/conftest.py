import os

import pytest

from curbline.session import build_session
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Update the status store synchronously so stage data is stable while a test inspects it.
        "spark.appStateStore.asyncTracking.enable": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the 50,000-ticket sample."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the directory of the 500,000-ticket sample."""
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables with ties, nulls, duplicates and edge-case strings."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory with populated lookup tables and empty ticket, line and feed tables."""
    tables = {
        name: rows if not name.startswith("ticket") else []
        for name, rows in awkward.tables(seed=1).items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)


def _get_sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
