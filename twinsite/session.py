"""Spark session defaults for the CLI. Library functions use the session supplied by the caller."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# A task that writes to more partition directories than this falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 32


def build_session(
    app_name: str = "twinsite", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the defaults above; master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply the given overrides. Jobs in the original session are not affected."""
    # Unlike newSession(), cloning preserves settings applied after startup, some of which cannot be set again.
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    return cloned_session


def with_concurrent_writers(spark: SparkSession) -> SparkSession:
    """Return a session that uses concurrent output file writers instead of sorting before a partitioned write."""
    return with_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
    )


def with_min_partitions(spark: SparkSession, min_partitions: int) -> SparkSession:
    """Return a session that targets at least ``min_partitions`` partitions for file scans and shuffles (best effort)."""
    defaults = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
        "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions"),
    }
    overrides = {
        name: str(min_partitions)
        for name, default in defaults.items()
        if int(spark.conf.get(name, default)) < min_partitions
    }
    return with_settings(spark, overrides) if overrides else spark
