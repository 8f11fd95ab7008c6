"""Response time and backlog reports by service category."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideledger.functions.times import epoch_day, utc_month
from tideledger.jobs import job
from tideledger.operators.reshape import explode_variants
from tideledger.operators.series import fill_gaps, with_running_total
from tideledger.sources.raw import EPOCH, read_raw, get_sync_date_range
from tideledger.staging.work_orders import (
    COMPLETED,
    IN_PROGRESS,
    dedupe_work_orders,
    turnaround_minutes,
)


def response_rollup(orders: DataFrame) -> DataFrame:
    """Compute mean turnaround and exact percentiles by category and month, by category, and overall.

    Percentiles come from a histogram of whole minutes, so no task has to hold all of a group's values.
    """
    group_cols = ["level", "service_category", "month"]
    category = F.col("service_category")
    month = F.col("completed_month")
    grouping_sets = explode_variants(
        {"level": "CATEGORY_MONTH", "service_category": category, "month": month},
        {"level": "CATEGORY", "service_category": category, "month": None},
        {"level": "ALL", "service_category": None, "month": None},
    )
    histogram = (
        orders.withColumns(
            {
                "completed_month": utc_month("completed_at_utc"),
                "minutes": turnaround_minutes(),
            }
        )
        .groupBy(category, month, "minutes")
        .agg(F.count("minutes").alias("orders"))
        .where(F.col("orders") > 0)
        .select(grouping_sets, "minutes", "orders")
        .groupBy(*group_cols, "minutes")
        .agg(F.sum("orders").alias("orders"))
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = (
            F.col("running_total") * 100 >= F.col("group_total") * percent
        )
        return (F.min(F.when(reaches_percentile, F.col("minutes"))) / 60).alias(
            f"p{percent}_hours"
        )

    mean_hours = (
        F.sum(F.col("minutes").cast("double") * F.col("orders")) / F.sum("orders") / 60
    )
    return (
        with_running_total(histogram, group_cols, "minutes", "orders")
        .groupBy(*group_cols)
        .agg(
            F.sum("orders").alias("jobs"),
            mean_hours.alias("avg_hours"),
            percentile(50),
            percentile(90),
        )
    )


def open_backlog(orders: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Count opened, closed and still-open orders per category and day between two UTC midnights.

    Orders are modeled as open and close events instead of one row per open day. Out-of-range events
    are clamped to the day before or after the period, included in the running sum, then filtered out.
    """
    first_day = (start - EPOCH).days
    last_day = (end - EPOCH).days - 1
    has_close_event = (F.col("status") == COMPLETED) & (
        F.col("completed_at_utc") >= F.col("created_at_utc")
    )
    has_open_event = has_close_event | (F.col("status") == IN_PROGRESS)
    events = explode_variants(
        {
            "day": F.when(has_open_event, epoch_day("created_at_utc")),
            "opened": 1,
            "closed": 0,
        },
        {
            "day": F.when(has_close_event, epoch_day("completed_at_utc")),
            "opened": 0,
            "closed": 1,
        },
    )
    daily_counts = (
        orders.select("service_category", events)
        .where(F.isnotnull("day"))
        .groupBy(
            "service_category",
            F.least(F.greatest("day", F.lit(first_day - 1)), F.lit(last_day + 1)).alias(
                "day"
            ),
        )
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    cumulative_window = Window.partitionBy("service_category").orderBy("day")
    return (
        fill_gaps(
            daily_counts, ["service_category"], "day", F.lit(first_day), F.lit(last_day)
        )
        .withColumn(
            "open_orders",
            F.sum(F.col("opened") - F.col("closed")).over(cumulative_window),
        )
        .where(F.col("day").between(first_day, last_day))
        .select(
            F.date_from_unix_date("day").alias("day"),
            "service_category",
            "opened",
            "closed",
            "open_orders",
        )
    )


@job
def category_response_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and p90 response time by category and month, by category, and overall."""
    return response_rollup(dedupe_work_orders(spark, data_dir))


@job
def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count work orders opened, closed and open at end of day, per category and day in the sync date range."""
    date_range = get_sync_date_range(read_raw(spark, data_dir, "raw_work_orders"))
    return open_backlog(dedupe_work_orders(spark, data_dir), *date_range)
