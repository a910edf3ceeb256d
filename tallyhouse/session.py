"""Spark session creation and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings improve performance and reduce console output. They do not affect results.
TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tallyhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a tuned session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**TUNING_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    tune_listing(spark)
    return spark


def get_listing_config(spark: SparkSession) -> dict[str, str]:
    """Return the config for listing many small files. Values already set take precedence."""
    defaults = {
        # Use two tasks per core instead of one per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * core_count(spark)
        ),
        # Avoid holding every file's block locations in memory.
        "spark.sql.sources.ignoreDataLocality": "true",
        # Directories and tables are re-listed on every read, so cached listings are never reused.
        "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
    }
    return {key: spark.conf.get(key, None) or value for key, value in defaults.items()}


def tune_listing(spark: SparkSession) -> None:
    """Apply the settings from ``get_listing_config`` for the rest of the session."""
    for key, value in get_listing_config(spark).items():
        spark.conf.set(key, value)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a ``with`` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_config_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting converted to bytes."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the application can run concurrently."""
    return spark.sparkContext.defaultParallelism
