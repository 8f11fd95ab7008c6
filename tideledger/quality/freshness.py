"""Source freshness checks. A source that has stopped syncing still passes every other check."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideledger.jobs import job
from tideledger.operators.reshape import union_all
from tideledger.sources.literals import create_literal_df
from tideledger.sources.raw import RawLogs

HOUR = timedelta(hours=1)


def source_freshness(logs: RawLogs, stale_after: timedelta) -> DataFrame:
    """Return each source's last sync time, lag behind the freshest source, and longest gap between syncs.

    Timestamps are bucketed by clock hour, matching the sync interval, so the windows process at most
    one row per source and hour. A source with no rows is stale.
    """
    logs_by_source = logs.by_source()
    syncs_df = union_all(
        log_df.select(F.lit(source).alias("source"), "synced_at")
        for source, log_df in logs_by_source.items()
    )
    hourly_df = syncs_df.groupBy(
        "source", F.floor(F.unix_seconds("synced_at") / HOUR.seconds).alias("hour")
    ).agg(F.max("synced_at").alias("synced_at"))
    gaps_df = hourly_df.withColumn(
        "gap",
        F.col("hour")
        - F.lag("hour").over(Window.partitionBy("source").orderBy("hour")),
    )
    all_sources_df = create_literal_df(
        hourly_df.sparkSession,
        [(source,) for source in logs_by_source],
        "source string",
    )
    summary_df = (
        union_all([gaps_df, all_sources_df])
        .groupBy("source")
        .agg(
            F.max("synced_at").alias("last_synced_at"),
            F.max("hour").alias("hour"),
            F.max("gap").alias("longest_gap_hours"),
        )
    )
    hours_behind = F.max("hour").over(Window.partitionBy()) - F.col("hour")
    return summary_df.select(
        "source",
        "last_synced_at",
        hours_behind.alias("hours_behind"),
        "longest_gap_hours",
        F.coalesce(hours_behind > stale_after / HOUR, F.lit(True)).alias("is_stale"),
    )


@job
def check_source_freshness(
    spark: SparkSession, data_dir: str, stale_after_hours: int = 24
) -> DataFrame:
    """Report each source's last sync time and longest sync gap, flagging sources that lag behind the others."""
    return source_freshness(RawLogs.read(spark, data_dir), stale_after_hours * HOUR)
