"""Build a SparkSession tuned for these jobs. None of the settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # One device can hold a third of all rows, so its skewed join partition is always worth splitting.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Telemetry compresses so well that even a small Parquet file is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # One export generates more classes than the default cache holds, and streaming reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``master`` defaults to the one passed to ``spark-submit``."""
    config = RECOMMENDED_CONFIG | dict(settings or {})
    builder = SparkSession.builder.appName("meterloom").config(map=config)
    return (builder.master(master) if master else builder).getOrCreate()
