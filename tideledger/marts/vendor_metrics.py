"""Vendor utilization and response time metrics.

Every metric is a ratio of sums, so all of them share one aggregation, and a streaming job can
retract an order by subtracting its measures.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.functions.numbers import split_decimal, rounded_ratio
from tideledger.jobs import job
from tideledger.marts.metrics import Metric, unpivot_metrics, aggregate_by_dimension
from tideledger.staging.work_orders import (
    is_completed,
    read_work_orders,
    turnaround_minutes,
)


def order_measures() -> dict[str, Column]:
    """Return the additive measures that each current order contributes to its vendor's totals.

    Hours are summed as their original decimal values, so rounded results don't depend on row order.
    """
    hours = F.col("hours_spent")
    whole, fraction, overflow = split_decimal(hours)
    return {
        "jobs": F.lit(1),
        "jobs_with_hours": hours.isNotNull().cast("int"),
        "whole_hours": whole,
        "fractional_hours": fraction,
        "overflow_hours": overflow,
        "completed_jobs": is_completed().cast("int"),
        "timed_jobs": turnaround_minutes().isNotNull().cast("int"),
        "minutes": turnaround_minutes(),
    }


def vendor_totals(orders: DataFrame) -> DataFrame:
    """Sum ``order_measures`` over the current orders, grouped by exact vendor name."""
    return orders.groupBy("vendor_name").agg(
        *(F.sum(value).alias(name) for name, value in order_measures().items())
    )


def utilization_metrics() -> list[Metric]:
    """Define total hours, job count and hours per job for each vendor, over orders of any status."""
    group = "VENDOR_UTILIZATION"
    is_vendor = F.col("dimension_type") == "VENDOR"
    return [
        Metric(group, "TOTAL_BILLABLE_HOURS", "HOURS", _hours_per(F.lit(1)), is_vendor),
        Metric(group, "TOTAL_JOBS", "COUNT", F.col("jobs"), is_vendor),
        Metric(
            group,
            "UTILIZATION_HOURS_PER_JOB",
            "HOURS_PER_JOB",
            _hours_per(F.col("jobs")),
            is_vendor,
        ),
    ]


def response_metrics() -> list[Metric]:
    """Define mean turnaround and completed job count for vendors with completed jobs, plus the company-wide mean."""
    group = "VENDOR_RESPONSE_TIME"
    is_company = F.col("dimension_type") == "COMPANY"
    has_completed = ~is_company & (F.col("completed_jobs") > 0)
    mean_hours = rounded_ratio(F.col("minutes"), F.col("timed_jobs") * 60)
    return [
        Metric(
            group,
            "AVG_RESPONSE_TIME_HOURS",
            "HOURS",
            mean_hours,
            is_company | has_completed,
        ),
        Metric(
            group,
            "COMPLETED_JOB_COUNT",
            "COUNT",
            F.col("completed_jobs"),
            has_completed,
        ),
    ]


def vendor_metric_rows(totals: DataFrame, metrics: Sequence[Metric] = ()) -> DataFrame:
    """Build metric rows from ``vendor_totals``, allowing multiple rows per vendor. Defaults to all metrics."""
    aggregated = aggregate_by_dimension(totals, "VENDOR", "vendor_name")
    return unpivot_metrics(
        aggregated, metrics or utilization_metrics() + response_metrics()
    )


def turnarounds(orders: DataFrame) -> DataFrame:
    """Return completed orders with ``turnaround_minutes`` and ``turnaround_hours``, keeping negative durations."""
    completed = orders.where(is_completed()).withColumn(
        "turnaround_minutes", turnaround_minutes()
    )
    return completed.withColumn("turnaround_hours", F.col("turnaround_minutes") / 60)


@job
def work_order_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time from creation to completion for each completed order, in whole minutes and in hours."""
    return turnarounds(read_work_orders(spark, data_dir)).select(
        "work_order_id",
        "vendor_name",
        "created_at_utc",
        "completed_at_utc",
        "turnaround_minutes",
        "turnaround_hours",
    )


@job
def vendor_utilization_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billable hours, job count and hours per job for each vendor, as metric rows."""
    return vendor_metric_rows(
        vendor_totals(read_work_orders(spark, data_dir)), utilization_metrics()
    )


@job
def vendor_response_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean response time and completed job count per vendor, plus the company-wide mean, as metric rows."""
    return vendor_metric_rows(
        vendor_totals(read_work_orders(spark, data_dir)), response_metrics()
    )


def _hours_per(divisor: Column) -> Column:
    exact = rounded_ratio(F.col("whole_hours"), divisor, F.col("fractional_hours"))
    return F.when(
        F.col("jobs_with_hours") > 0,
        exact + F.coalesce(F.col("overflow_hours") / divisor, F.lit(0.0)),
    )
