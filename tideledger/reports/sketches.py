"""Approximate vendor metrics from mergeable sketches, whose size is bounded regardless of row count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.functions.times import utc_month
from tideledger.jobs import job
from tideledger.sources.raw import read_raw
from tideledger.sources.warehouse import Warehouse
from tideledger.staging.work_orders import read_work_orders, turnaround_minutes

# 2^13 registers: at most 8 KiB per sketch, with a standard error of about 1.2%.
HLL_PRECISION = 13
# Limits the rank error of an approximate percentile to 0.1% of the row count.
PERCENTILE_ACCURACY = 1_000
PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def monthly_job_sketches(reports: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of work order IDs per vendor and sync month."""
    # Hash the IDs because the sketch would otherwise skip empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("work_order_id"), HLL_PRECISION)
    reports_with_id = reports.where(F.isnotnull("work_order_id"))
    return reports_with_id.groupBy(
        "vendor_name", utc_month("synced_at").alias("month")
    ).agg(sketch.alias("sketch"))


def roll_up_job_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct work orders per vendor and month, per vendor, and overall."""
    level = F.when(F.grouping("month") == 0, "VENDOR_MONTH").when(
        F.grouping("vendor_name") == 0, "VENDOR"
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.rollup("vendor_name", "month")
        .agg(level.otherwise("ALL").alias("level"), estimate.alias("approx_jobs"))
        .select("level", "vendor_name", "month", "approx_jobs")
    )


def response_percentiles(orders: DataFrame) -> DataFrame:
    """Compute approximate turnaround percentiles and exact job counts per vendor and company-wide."""
    estimates = F.percentile_approx(
        "hours", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    level = F.when(F.grouping("vendor_name") == 0, "VENDOR").otherwise("COMPANY")
    percentiles = (
        F.col("estimates")[index].alias(name) for index, name in enumerate(PERCENTILES)
    )
    return (
        orders.select("vendor_name", (turnaround_minutes() / 60).alias("hours"))
        .rollup("vendor_name")
        .agg(
            level.alias("level"),
            F.count("hours").alias("jobs"),
            estimates.alias("estimates"),
        )
        .where(F.col("jobs") > 0)
        .select("level", "vendor_name", "jobs", *percentiles)
    )


@job
def approx_vendor_job_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store a sketch per vendor and month from the report log, then roll them up to estimate distinct jobs."""
    sketches = monthly_job_sketches(read_raw(spark, data_dir, "raw_work_orders"))
    return roll_up_job_sketches(
        Warehouse(spark, warehouse_dir)["vendor_job_sketches"].replace(sketches).read()
    )


@job
def approx_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 response times per vendor and company-wide."""
    return response_percentiles(read_work_orders(spark, data_dir))
