"""SparkSession setup for the CLI. The rest of the library uses the caller's session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression takes longer than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from spark-submit or ``settings``."""
    return (
        SparkSession.builder.appName("skytally")
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
