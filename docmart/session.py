"""Spark session setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every expression slows query planning for each batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # An import compiles more classes than the default codegen cache holds, and the next reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A single-session job does not need isolation, and generated code loads faster without it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def open_session(
    app_name: str = "docmart", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources are configured by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=_SETTINGS | (conf or {})).getOrCreate()
