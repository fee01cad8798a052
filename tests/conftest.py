import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from chalkline import build_session
from tests.support import edge as edge_case
from tests.support.messy import generate_messy_tables
from tests.support.settings import NO_BROADCAST, settings
from tests.support.tables import write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone far from UTC to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    with settings(spark, NO_BROADCAST):
        yield


@pytest.fixture
def many_tasks(spark) -> Iterator[None]:
    """Disable AQE coalescing so small inputs stay spread over shuffle partitions, as at scale."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="session")
def sample() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def edge(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("edge"), edge_case.TABLES)


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "messy", "empty"])
def any_source(request) -> str:
    return request.getfixturevalue(request.param)
