"""SparkSession helpers with defaults tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Enlarge the codegen cache because iterative jobs reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "starsift", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured with ``DEFAULT_SPARK_CONF`` and any ``overrides``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(overrides or {})})
        .getOrCreate()
    )


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a new session with the configuration of ``spark`` plus ``overrides``, leaving ``spark`` unchanged."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    # Disable artifact isolation: with its own class loader, each cloned session would recompile all generated code.
    for key, value in {
        **spark.conf.getAll,
        "spark.sql.artifact.isolation.enabled": "false",
        **overrides,
    }.items():
        if initial_conf.get(key) != value:
            session.conf.set(key, value)
    return session
