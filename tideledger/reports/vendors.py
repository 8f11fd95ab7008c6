"""Vendor workload and response time reports: scorecard, monthly and daily views."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideledger.entities.vendors import cluster_names
from tideledger.functions.times import epoch_day, epoch_month, month_start
from tideledger.jobs import job
from tideledger.marts.vendor_metrics import vendor_metric_rows, vendor_totals
from tideledger.operators.joins import salted_join
from tideledger.operators.merge import is_keyed, load_all
from tideledger.operators.series import with_running_total
from tideledger.sources.raw import read_raw, get_sync_cutoff
from tideledger.sources.scratch import materialize
from tideledger.sources.tables import Table
from tideledger.sources.warehouse import Warehouse
from tideledger.staging.incremental import Coverage, days_before
from tideledger.staging.work_orders import (
    get_current_work_orders,
    is_completed,
    get_latest_reports,
    read_work_orders,
    turnaround_minutes,
)


def build_scorecard(kpis: DataFrame) -> DataFrame:
    """Pivot stored long-format KPIs to one row per vendor, ranked by response time. Ties share a rank."""

    def pivot_metric(name: str) -> Column:
        return F.max(F.when(F.col("metric_name") == name, F.col("metric_value")))

    def to_hundredths(hours_col: str) -> Column:
        return F.round(F.col(hours_col) * 100).cast("bigint")

    is_vendor = F.col("dimension_type") == "VENDOR"
    vendors = (
        kpis.where(is_vendor)
        .groupBy(F.col("dimension_value").alias("vendor_name"))
        .agg(
            pivot_metric("TOTAL_JOBS").cast("bigint").alias("total_jobs"),
            pivot_metric("TOTAL_BILLABLE_HOURS").alias("total_billable_hours"),
            pivot_metric("UTILIZATION_HOURS_PER_JOB").alias(
                "utilization_hours_per_job"
            ),
            F.coalesce(
                pivot_metric("COMPLETED_JOB_COUNT").cast("bigint"), F.lit(0)
            ).alias("completed_job_count"),
            pivot_metric("AVG_RESPONSE_TIME_HOURS").alias("avg_response_time_hours"),
        )
    )
    response_kpis = kpis.where(
        (F.col("metric_name") == "AVG_RESPONSE_TIME_HOURS")
        & F.isnotnull("metric_value")
    )
    company_avg = (
        response_kpis.where(F.col("dimension_type") == "COMPANY")
        .agg(F.max("metric_value"))
        .scalar()
    )
    tie_counts = (
        response_kpis.where(is_vendor)
        .groupBy(to_hundredths("metric_value").alias("step"))
        .count()
    )
    ranks = with_running_total(tie_counts, [], "step", "count").select(
        "step", (F.col("running_total") - F.col("count") + 1).alias("response_rank")
    )
    keyed_vendors = vendors.withColumn("step", to_hundredths("avg_response_time_hours"))
    response_gap = F.round(F.col("avg_response_time_hours") - company_avg, 2)
    return salted_join(keyed_vendors, ranks, ["step"], "vendor_name").select(
        *vendors.columns, response_gap.alias("response_gap_hours"), "response_rank"
    )


def metrics_by_canonical_name(orders: DataFrame) -> DataFrame:
    """Compute vendor metrics with spelling variants grouped under their canonical vendor name."""
    totals = materialize(vendor_totals(orders), "vendor-totals")
    name_mapping = cluster_names(totals.select("vendor_name", "jobs")).select(
        "vendor_name", "canonical_name"
    )
    canonical_totals = totals.join(name_mapping, "vendor_name", "left").withColumn(
        "vendor_name", F.coalesce("canonical_name", "vendor_name")
    )
    return vendor_metric_rows(canonical_totals.drop("canonical_name"))


def monthly_performance(orders: DataFrame) -> DataFrame:
    """Compute unrounded totals per vendor and creation month, with the month-over-month change in job count."""
    monthly_totals = orders.groupBy(
        "vendor_name", epoch_month("created_at_utc").alias("number")
    ).agg(
        F.count("*").alias("jobs"),
        F.sum("hours_spent").alias("billable_hours"),
        F.count_if(is_completed()).alias("completed_jobs"),
        (F.avg(turnaround_minutes()) / 60).alias("avg_response_hours"),
    )
    prev_month_window = (
        Window.partitionBy("vendor_name").orderBy("number").rangeBetween(-1, -1)
    )
    return monthly_totals.select(
        "vendor_name",
        month_start("number").alias("month"),
        "jobs",
        "billable_hours",
        (F.col("billable_hours") / F.col("jobs")).alias("hours_per_job"),
        "completed_jobs",
        "avg_response_hours",
        (
            F.col("jobs") - F.coalesce(F.sum("jobs").over(prev_month_window), F.lit(0))
        ).alias("jobs_change"),
    ).where(F.isnotnull("month"))


def rolling_response(orders: DataFrame) -> DataFrame:
    """Compute each vendor's 30-day rolling average response time for each day with completed orders."""
    daily_totals = (
        orders.groupBy("vendor_name", epoch_day("completed_at_utc").alias("day"))
        .agg(
            F.count(turnaround_minutes()).alias("day_jobs"),
            F.sum(turnaround_minutes()).alias("minutes"),
        )
        .where(F.col("day_jobs") > 0)
    )
    window_30d = Window.partitionBy("vendor_name").orderBy("day").rangeBetween(-29, 0)
    jobs_30d = F.sum("day_jobs").over(window_30d)
    return daily_totals.select(
        "vendor_name",
        F.date_from_unix_date("day").alias("completed_day"),
        "day_jobs",
        jobs_30d.alias("jobs_30d"),
        (F.sum("minutes").over(window_30d) / 60 / jobs_30d).alias(
            "avg_response_hours_30d"
        ),
    )


def vendor_activity(work_orders: Table, days: list[date]) -> DataFrame:
    """Aggregate job counts and hours per vendor for the given creation dates.

    If the table has one row per order, only the requested partitions are read. A table with the full
    report history needs a full scan, since an order's latest report may be in any partition.
    """
    orders = (
        work_orders.read(days)
        if is_keyed(work_orders)
        else get_latest_reports(work_orders.read())
    )
    return (
        orders.where(F.col("created_day").isin(days))
        .groupBy("created_day", "vendor_name")
        .agg(
            F.count("*").alias("jobs"),
            F.count_if(is_completed()).alias("completed_jobs"),
            F.sum("hours_spent").alias("billable_hours"),
        )
    )


@job
def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one dashboard row per vendor, comparing its response time with the company average."""
    return build_scorecard(
        materialize(
            vendor_metric_rows(vendor_totals(read_work_orders(spark, data_dir))), "kpis"
        )
    )


@job
def canonical_vendor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vendor utilization and response metrics, merging misspellings into the canonical name."""
    return metrics_by_canonical_name(read_work_orders(spark, data_dir))


@job
def vendor_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly utilization and response time for each vendor."""
    return monthly_performance(read_work_orders(spark, data_dir))


@job
def rolling_vendor_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's average response time over a rolling 30-day window."""
    return rolling_response(read_work_orders(spark, data_dir))


@job
def read_recent_vendor_days(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, days: int = 30
) -> DataFrame:
    """Read recent vendor activity from the work orders table, which is partitioned by creation date.

    If the table doesn't exist, the current orders are first loaded into a temporary warehouse.
    """
    table = Warehouse(spark, warehouse_dir)["work_orders"]
    if table.exists():
        coverage = Coverage.of(table)
        cutoff = coverage.run_time if coverage.source else get_sync_cutoff(table.read())
    else:
        raw_orders = read_raw(spark, data_dir, "raw_work_orders")
        table = load_all(
            Warehouse(spark)["work_orders"],
            get_current_work_orders(raw_orders),
            "work_order_id",
        )
        cutoff = get_sync_cutoff(raw_orders)
    return vendor_activity(table, days_before(cutoff, days))
