"""Spark session setup for the CLI and for jobs that need their own configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder with the library's recommended options, none of which affect results.

    Master, memory, shuffle partitions and ``spark.checkpoint.dir`` are left to the deployment.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.parquet.compression.codec", "zstd")
        # The composite jobs run many stages with the same generated code, and replan after each stage.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with SQL config overrides. The original session, which may be shared, is not modified."""
    session = spark.newSession()
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if session.conf.isModifiable(key)
    }
    for key, value in (inherited_conf | dict(overrides)).items():
        session.conf.set(key, value)
    return session
