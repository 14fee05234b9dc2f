import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from centavo.session import build_session
from centavo.sources.warehouse import Warehouse
from tests.messy_data import Rows, generate_messy_tables, write_tables
from tests.support import NO_BROADCAST, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        # On tables this small, the JVM's optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # These two settings let all sessions share the codegen cache.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset (about 1,500 users and 30,000 transactions)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy() -> dict[str, Rows]:
    return generate_messy_tables()


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory, messy: dict[str, Rows]) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), messy)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, messy: dict[str, Rows]) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        {"state_regions": messy["state_regions"]},
        files=1,
    )


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.temporary(spark)


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, NO_BROADCAST):
        yield
