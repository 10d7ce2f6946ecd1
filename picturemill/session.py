"""Spark session setup and the default configuration that the jobs rely on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parquet data is several times larger in memory, so raw file sizes would lead to oversized broadcasts.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Use hash joins to avoid sorting when shuffle statistics show that one side is small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Images are many small files; the default 4 MB open cost would pack only a few into each task.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # Accept JSON objects with duplicate keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Iterative jobs repeat their stages; the default codegen cache evicts entries before they can be reused.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of each column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Apply defaults to a session without overriding explicitly set values."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults to a session. Local mode defaults to one shuffle partition per core."""
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        set_defaults(
            spark, {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
        )
    return set_defaults(spark, RUNTIME_DEFAULTS)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``overrides``, isolating them from concurrent queries."""
    inherited = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    session = spark.newSession()
    for key, value in {**inherited, **overrides}.items():
        session.conf.set(key, value)
    return session


def build_session(
    app_name: str = "picturemill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
