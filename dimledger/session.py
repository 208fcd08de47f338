"""SparkSession factory with recommended settings. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lets a task write the live and settled partitions concurrently, avoiding a sort by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Capturing the Python call site of every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "dimledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with RECOMMENDED_SETTINGS, overridden by `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )
