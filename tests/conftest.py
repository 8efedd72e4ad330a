import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from listenhouse.plans.setup import create_tables
from listenhouse.session import local_session
from listenhouse.sources.warehouse import FolderWarehouse
from tests import awkward
from tests.builders import write_dataset
from tests.settings import LARGE_DATA_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = local_session(os.cpu_count() or 2, conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(params=[{}, LARGE_DATA_CONF], ids=["small_plans", "large_plans"])
def either_size(request, spark) -> Iterator[None]:
    """Run a test twice: with the default config, and with one that forces large-data query plans."""
    with settings(spark, request.param):
        yield


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), files=3, **awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def no_data(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> FolderWarehouse:
    """Create a warehouse with the four star schema tables, all empty."""
    empty_warehouse = FolderWarehouse(spark, tmp_path / "warehouse")
    create_tables(empty_warehouse)
    return empty_warehouse


@pytest.fixture
def database(spark) -> str:
    """Create an empty database in the session catalog and return its name."""
    name = f"core_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name
