import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import FileStreamSource
from wardflow.session import SHARED_DIR_CONFIG_KEY, build_session
from wardflow.sources.serving import ServingStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        SHARED_DIR_CONFIG_KEY: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Reduce JIT and codegen overhead: the suite runs thousands of tiny jobs dominated by compilation time.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    session = build_session("wardflow tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_warehouse() -> str:
    return _warehouse_path("sf0.001")


@pytest.fixture(scope="session")
def medium_warehouse() -> str:
    return _warehouse_path("sf0.01")


@pytest.fixture(scope="session")
def large_warehouse() -> str:
    return _warehouse_path("sf0.1")


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> ServingStore:
    return ServingStore.in_folder(spark, str(tmp_path / "store"))


@pytest.fixture
def feed(spark: SparkSession, tmp_path: Path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path)


def _warehouse_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"
