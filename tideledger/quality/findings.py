"""Report the rows and values that fail checks so they can be fixed at the source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.functions.numbers import parse_currency, parse_double
from tideledger.functions.text import normalize_text, is_blank
from tideledger.functions.times import parse_instant
from tideledger.jobs import job
from tideledger.operators.reshape import explode_variants, union_all
from tideledger.quality.rules import has_invalid_status, timestamp_error_reason
from tideledger.sources.raw import read_raw
from tideledger.sources.scratch import materialize
from tideledger.staging.work_orders import (
    COMPLETED,
    UNKNOWN_CATEGORY,
    clean_work_orders,
    dedupe_work_orders,
)

# The parser for each raw string column that staging converts.
PARSERS = {
    "raw_bookings": {"slip_fee": parse_currency},
    "raw_work_orders": {
        "hours_spent": parse_double,
        "created_at": parse_instant,
        "completed_at": parse_instant,
    },
}


def find_duplicate_keys(log_df: DataFrame, key: str) -> DataFrame:
    """Return keys that occur in more than one row. ``versions == 1`` means the rows are exact duplicates."""
    return (
        log_df.where(F.isnotnull(key))
        .groupBy(key)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("record_id").alias("versions"),
            *_sync_time_bounds(),
        )
        .where(F.col("row_count") > 1)
        .withColumn(key, F.col(key).cast("string"))
        .withColumnRenamed(key, "key_value")
    )


def summarize_unmapped_service_types(orders_df: DataFrame) -> DataFrame:
    """Summarize 'Unknown' orders by service type: jobs, vendors, billable hours and share of all orders."""
    is_unknown = F.col("service_category") == UNKNOWN_CATEGORY
    # Keep mapped orders as one extra group so the same pass also yields the total order count.
    summary_df = orders_df.groupBy(
        is_unknown.alias("is_unknown"),
        F.when(is_unknown, normalize_text("raw_service_type")).alias("match_key"),
    ).agg(
        F.count("*").alias("jobs"),
        F.count_distinct("vendor_name").alias("vendors"),
        F.sum("hours_spent").alias("billable_hours"),
    )
    summary_df = materialize(summary_df, "service-types")
    total_jobs = summary_df.agg(F.sum("jobs")).scalar()
    return (
        summary_df.where("is_unknown")
        .drop("is_unknown")
        .withColumn("job_share", F.col("jobs") / total_jobs)
    )


@job
def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IDs that violate uniqueness in staging, distinguishing exact duplicates from conflicting versions."""
    return union_all(
        find_duplicate_keys(read_raw(spark, data_dir, f"raw_{table}"), key).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, key in (("bookings", "booking_id"), ("work_orders", "work_order_id"))
    )


@job
def check_accepted_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid work order statuses with their row and vendor counts."""
    return (
        clean_work_orders(read_raw(spark, data_dir, "raw_work_orders"))
        .where(has_invalid_status())
        .groupBy("status")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("vendor_name").alias("vendors"),
            F.min("work_order_id").alias("example_work_order_id"),
        )
    )


@job
def check_completion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completed work order records whose timestamps are missing or out of order."""
    has_valid_timestamps = F.coalesce(
        F.col("completed_at_utc") >= F.col("created_at_utc"), F.lit(False)
    )
    return (
        clean_work_orders(read_raw(spark, data_dir, "raw_work_orders"))
        .where((F.col("status") == COMPLETED) & ~has_valid_timestamps)
        .withColumn("problem", timestamp_error_reason())
        .select(
            "record_id",
            "work_order_id",
            "vendor_name",
            "created_at_utc",
            "completed_at_utc",
            "problem",
        )
    )


@job
def unreadable_raw_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the non-blank raw fees, hours and timestamps that fail to parse and become null in staging."""
    parse_failure_dfs = []
    for table, parsers in PARSERS.items():
        variants = (
            {
                "column_name": name,
                "raw_value": F.when(
                    parse(name).isNull() & ~is_blank(name), F.col(name)
                ),
            }
            for name, parse in parsers.items()
        )
        parse_failure_dfs.append(
            read_raw(spark, data_dir, table).select(
                "record_id", "synced_at", explode_variants(*variants)
            )
        )
    return (
        union_all(parse_failure_dfs)
        .where(F.isnotnull("raw_value"))
        .groupBy("column_name", "raw_value")
        .agg(F.count_distinct("record_id").alias("records"), *_sync_time_bounds())
    )


@job
def unmapped_service_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report service types that default to 'Unknown', with their work volume, as candidates for the lookup table."""
    return summarize_unmapped_service_types(dedupe_work_orders(spark, data_dir))


def _sync_time_bounds() -> tuple[Column, Column]:
    return F.min("synced_at").alias("first_synced_at"), F.max("synced_at").alias(
        "last_synced_at"
    )
