import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from routeshift import build_session, temporary_staging
from tests.odd_feed import write_edge_case_feed


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    dir_names = {
        "spark.sql.warehouse.dir": "warehouse",
        "spark.checkpoint.dir": "workspace",
    }
    session = build_session(
        "local[*]",
        {
            config_key: str(tmp_path_factory.mktemp(name))
            for config_key, name in dir_names.items()
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    with temporary_staging():
        yield session


def _sample_tables(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}/",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_tables("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _sample_tables("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_feed(tmp_path_factory.mktemp("odd-feed"), seed=7)
