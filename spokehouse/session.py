"""Helpers for creating a Spark session and inspecting its configuration."""

from pyspark.sql import SparkSession

# Let adaptive query execution (AQE) split skewed partitions, even if that adds a shuffle downstream.
_SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_SETTINGS = _SKEW_SETTINGS | {
    # Streaming and iterative jobs rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "spokehouse", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, memory and ``spark.checkpoint.dir`` come from the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def is_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether AQE is configured to handle skewed keys in shuffle joins."""
    return all(
        spark.conf.get(key).lower() == value for key, value in _SKEW_SETTINGS.items()
    )
