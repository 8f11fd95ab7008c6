"""Spark sessions for the CLI and local development.

The library runs on any session and never modifies its configuration. Results don't depend on the
session time zone or ANSI mode; the settings here only affect performance and display.
"""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has Parquet statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Keeps all cores busy on inputs of a few megabytes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # By default, every task would zero out a 64 MiB memory page just to sort a few thousand rows.
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # On local disk, listing a year of daily partitions on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def cluster_session() -> SparkSession:
    """Get or create a session whose master and resources come from ``spark-submit``."""
    return SparkSession.builder.appName("tideledger").config(map=SETTINGS).getOrCreate()


def local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Get or create a local-mode session tuned for small inputs."""
    resource_settings = {
        "spark.sql.shuffle.partitions": cores,
        "spark.driver.memory": memory,
    }
    return (
        SparkSession.builder.appName("tideledger")
        .master(f"local[{cores}]")
        .config(map=SETTINGS | LOCAL_SETTINGS | resource_settings)
        .getOrCreate()
    )
