import os
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from blocktime.session import build_session, session_settings
from tests.built_tables import write_synthetic_tables
from tests.support import connect_duckdb


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a non-UTC session to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory at a scale factor large enough to train models."""
    return _sample_folder("sf0.01")


def _sample_folder(name: str) -> str:
    path = Path(os.environ["TEST_DATA_DIR"], name)
    if name == "odd" and not path.exists():
        pytest.skip("the sample data has no odd copy")
    return str(path)


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def full_dir(request: pytest.FixtureRequest) -> str:
    """Return the path to the full sample dataset or its variant with more nulls and duplicates."""
    return _sample_folder(request.param)


@pytest.fixture(scope="session", params=["built", "sf0.01", "odd"])
def data_dir(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Return the path to the synthetic dataset or one of the two sample datasets."""
    if request.param != "built":
        return _sample_folder(request.param)
    path = tmp_path_factory.mktemp("built")
    write_synthetic_tables(spark, path)
    return str(path)


@pytest.fixture
def sql(data_dir: str) -> Iterator[duckdb.DuckDBPyConnection]:
    """Yield a DuckDB connection to the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE coalescing so small shuffles keep multiple partitions, as they would at scale."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
