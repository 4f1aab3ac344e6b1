"""SparkSession setup and the default configuration that the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Joins on entity IDs have hot keys. Split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Entity aggregations build many small sets. At Spark's default of 128 keys, nearly all of them
    # would fall back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
    # Number of partitions a task writes concurrently before it falls back to sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # Keep Arrow batches small: Python workers receive whole files and long strings, and hold
    # several copies of each batch in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Jobs have hundreds of stages, many of them repeated, which overflows the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every Column operation makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, using the master from spark-submit unless one is given."""
    builder = SparkSession.builder.appName("riskgraph")
    if master:
        builder = builder.master(master)
    return builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime defaults without overriding settings already set on the session."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
