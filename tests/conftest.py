import os
from contextlib import contextmanager

import pytest

from stormcell.session import build_session
from tests import odd_tables

EDGE_CASE_ROWS = "odd-rows"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=f"sf0.01,{EDGE_CASE_ROWS}",
        help=f"folders in TEST_DATA_DIR to run the jobs on; {EDGE_CASE_ROWS} stands for the tables built by the tests",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    return build_session("stormcell tests", "local[*, 2]", settings)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd-tables"))


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def data_dir(request):
    if request.param == EDGE_CASE_ROWS:
        return request.getfixturevalue("odd_dir")
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def with_settings(spark):
    @contextmanager
    def override_settings(settings):
        original_settings = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)

    return override_settings


@pytest.fixture
def as_if_large(with_settings):
    """Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones."""
    with with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    ):
        yield
