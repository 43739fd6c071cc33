"""Create Spark sessions with the configuration that the jobs rely on."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    # Inputs that scale with data volume have no broadcast hint. Spark broadcasts them only below
    # the size threshold; otherwise it uses a shuffle join, where this splits skewed partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A small shuffle can still be expensive, e.g. writing one file per day for hundreds of days.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Use a timestamp type for which Parquet writes column statistics.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Spark's default; with dynamic allocation, few executors may be up when a job starts.
_MIN_CLUSTER_PARTITIONS = 200
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# In local mode, query planning, codegen and zeroing memory pages dominate the runtime.
_LOCAL_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def _get_deployment_conf(spark: SparkSession) -> dict[str, str]:
    """Return parallelism settings; clusters get RocksDB and more partitions for AQE to coalesce."""
    parallelism, conf = core_count(spark), {}
    if not is_local(spark):
        parallelism = max(4 * parallelism, _MIN_CLUSTER_PARTITIONS)
        conf["spark.sql.streaming.stateStore.providerClass"] = _ROCKSDB_STATE_STORE
    conf["spark.sql.shuffle.partitions"] = str(parallelism)
    conf["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(parallelism)
    return conf


def configure(spark: SparkSession) -> SparkSession:
    """Set the time zone to UTC so timestamps are not shifted, and apply defaults to unset keys."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in (_DEFAULT_CONF | _get_deployment_conf(spark)).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def core_count(spark: SparkSession) -> int:
    """Return the session's default parallelism."""
    return spark.sparkContext.defaultParallelism


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Passing it explicitly to ``repartition`` prevents AQE from coalescing small partitions that are
    about to be exploded into many rows.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def cluster_session(app_name: str = "docklane") -> SparkSession:
    """Get or create a session using the ``spark-submit`` configuration."""
    return configure(SparkSession.builder.appName(app_name).getOrCreate())


def local_session(
    cores: int, memory: str = "4g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local-mode session for development, tests and small datasets."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("docklane")
    conf = {**_LOCAL_CONF, "spark.driver.memory": memory, **(settings or {})}
    return configure(builder.config(map=conf).getOrCreate())
