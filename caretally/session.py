"""SparkSession builder with configuration tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Bucketed tables are written with one sorted file per bucket, so joins can skip the sort.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Upper-casing names is the most expensive per-row operation, and the JVM does it twice as fast as ICU.
    "spark.sql.icu.caseMappings.enabled": "false",
    # The daily run needs more generated classes at once than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression makes query plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Job results do not depend on the session or its time zone."""
    builder = SparkSession.builder.appName("caretally").config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
