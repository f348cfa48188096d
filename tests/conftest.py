import os
from pathlib import Path
from uuid import uuid4

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from starsmith.warehouse import Warehouse
from tests.odd_rows import NULL_KEY_EXTRACTS, EDGE_CASE_EXTRACTS
from tests.support import NO_BROADCAST_CONF, session_settings, write_extracts

settings.register_profile(
    "spark",
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session with shuffle partition coalescing disabled and a time zone far from UTC."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .config("spark.sql.session.timeZone", "Pacific/Apia")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_without_broadcast(spark):
    """A second session with automatic broadcast joins disabled."""
    session = spark.newSession()
    for name, value in NO_BROADCAST_CONF.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=["broadcast", "shuffle"])
def join_mode(request, spark):
    """Run a test once with broadcast joins and once with shuffle joins."""
    with session_settings(
        spark, NO_BROADCAST_CONF if request.param == "shuffle" else {}
    ):
        yield request.param


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "warehouse"), f"test_{uuid4().hex[:8]}_")


@pytest.fixture(scope="session")
def samples():
    """The folder that holds the sample extracts at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_data(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("odd"), **EDGE_CASE_EXTRACTS)


@pytest.fixture(scope="session")
def null_key_data(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("null_keys"), **NULL_KEY_EXTRACTS)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"))
