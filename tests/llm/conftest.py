import pytest

from tests.support import session_settings


@pytest.fixture(autouse=True)
def few_partitions(spark, spark_without_broadcast):
    """Use three shuffle partitions, since each one adds a Python task to these tests."""
    conf = {"spark.sql.shuffle.partitions": "3"}
    with session_settings(spark, conf), session_settings(spark_without_broadcast, conf):
        yield
