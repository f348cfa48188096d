"""Spark session setup with defaults tuned for the warehouse. None of them affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Use a shuffled hash join when a dimension's partitions are small, to avoid sorting sales.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Order lines compress to about 10 bytes each, so 1 MB is enough to justify a task.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.parquet.compression.codec": "zstd",
    # No input comes from a file sink, and the metadata log lookup prints a stack trace per glob.
    "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true",
}


def start_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `conf` and `spark-submit` settings override `DEFAULT_SPARK_CONF`."""
    builder = (
        SparkSession.builder.appName("starsmith")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    builder = builder.master(master) if master else builder
    spark = builder.config(map=dict(conf or {})).getOrCreate()
    for key, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Clone the session with `conf` overrides, keeping them isolated from other threads."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **conf}.items():
        if value != inherited_conf.get(key) and (
            spark.conf.isModifiable(key) or key not in inherited_conf
        ):
            session.conf.set(key, value)
    return session
