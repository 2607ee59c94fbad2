"""Shared Spark session and directory fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from farefence.operators.skew import BROADCAST_BYTES_SETTING, GROUP_ROWS_SETTING
from farefence.session import build_session, configure_session
from farefence.sources.outputs import OutputFolder
from tests import builders


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.host": "127.0.0.1",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=768m",
        # Keep parallelism low: test tables are tiny, and each extra partition writes another file.
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def splitting(spark: SparkSession) -> SparkSession:
    """Return a session with a low hot-key threshold and broadcasting disabled."""
    session = spark.newSession()
    configure_session(session)
    session.conf.set(GROUP_ROWS_SETTING, 40)
    session.conf.set(BROADCAST_BYTES_SETTING, 0)
    return session


@pytest.fixture(params=["spark", "splitting"])
def either(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the ``spark`` and ``splitting`` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables, with a third of the listings in one market."""
    return builders.write_tables(
        tmp_path_factory.mktemp("odd"), **builders.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark: SparkSession, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "out"))
