"""Helpers for creating a Spark session and configuring an existing one."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# JSON may contain duplicate keys. Spark only allows them through this setting, which is read at query execution time.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
# The remaining settings are optional. They display timestamps in UTC and reduce planning overhead per micro-batch.
SESSION_SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session(name: str) -> SparkSession:
    """Create a session for the CLI. Master, memory and sizing are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(f"trunkwatch {name}")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def ensure_required_settings(spark: SparkSession) -> None:
    """Apply ``REQUIRED_SETTINGS`` to a session that was created without them."""
    for key, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: the shuffle partition count if explicitly set, otherwise the core count.

    A cluster may still be scaling up when a job starts, so Spark's default partition count is the minimum there.
    """
    conf_key = "spark.sql.shuffle.partitions"
    cores = spark.sparkContext.defaultParallelism
    if configured_partitions := spark.conf.get(conf_key, None):
        return int(configured_partitions)
    return cores if is_local(spark) else max(cores, int(spark.conf.get(conf_key)))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any that are already set on the session."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
