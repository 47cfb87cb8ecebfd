"""SparkSession setup for the CLI and tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression dominates the cost of wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
JIT_METHOD_LIMIT_BYTES = 8000


def set_codegen_method_limit(spark: SparkSession) -> None:
    """Make Spark skip whole-stage codegen when a generated method is too large to JIT-compile.

    Planning is deferred until an action runs, so the setting stays on the session. A user-set value is preserved.
    """
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(METHOD_LIMIT_SETTING, JIT_METHOD_LIMIT_BYTES)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("riskframe").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
