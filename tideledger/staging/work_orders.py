"""Clean vendor work order reports and deduplicate them, keeping the latest report for each order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.functions.numbers import parse_double
from tideledger.functions.text import normalize_text
from tideledger.functions.times import parse_instant, whole_minutes_between
from tideledger.jobs import job
from tideledger.operators.joins import Lookup
from tideledger.operators.ranking import Deduplicator, best_per_key
from tideledger.sources.category_lookup import read_service_categories
from tideledger.sources.raw import read_raw
from tideledger.sources.warehouse import Warehouse
from tideledger.staging.versions import newest_first, with_run_timestamp

COMPLETED = "COMPLETED"
IN_PROGRESS = "IN PROGRESS"
UNKNOWN_CATEGORY = "Unknown"

WORK_ORDER_COLUMNS = (
    "work_order_id",
    "record_id",
    "vendor_name",
    "raw_service_type",
    "service_category",
    "hours_spent",
    "status",
    "created_at_utc",
    "completed_at_utc",
    "synced_at",
)


def clean_work_orders(raw: DataFrame) -> DataFrame:
    """Parse hours, uppercase the status and convert timestamps to UTC. Extra source columns are passed through."""
    cleaned = raw.withColumns(
        {
            "hours_spent": parse_double("hours_spent"),
            "status": F.upper("status"),
            "created_at_utc": parse_instant("created_at"),
            "completed_at_utc": parse_instant("completed_at"),
        }
    )
    return _reorder_staging_columns(cleaned.drop("created_at", "completed_at"))


def categorize(orders: DataFrame, categories: Lookup) -> DataFrame:
    """Add each order's ``service_category``, defaulting to 'Unknown' for service types missing from the lookup."""
    joined = categories.join_to(
        orders.withColumn("match_key", normalize_text("raw_service_type")), "record_id"
    )
    category = F.coalesce("service_category", F.lit(UNKNOWN_CATEGORY))
    return _reorder_staging_columns(
        joined.withColumn("service_category", category).drop("match_key")
    )


def get_latest_reports(
    reports: DataFrame, choose: Deduplicator = best_per_key
) -> DataFrame:
    """Return the latest synced report for each non-null work_order_id. Accepts raw or staged reports."""
    return choose(
        reports.where(F.isnotnull("work_order_id")), ["work_order_id"], newest_first()
    )


def get_current_work_orders(
    raw: DataFrame, choose: Deduplicator = best_per_key
) -> DataFrame:
    """Return one cleaned row per order. Deduplicates first to avoid parsing superseded reports."""
    return clean_work_orders(get_latest_reports(raw, choose))


def read_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current work orders without their category, for jobs that don't need the lookup."""
    return get_current_work_orders(read_raw(spark, data_dir, "raw_work_orders"))


def is_completed() -> Column:
    """Return whether a cleaned order has status COMPLETED and a completion timestamp. Never null."""
    return F.col("status").eqNullSafe(COMPLETED) & F.isnotnull("completed_at_utc")


def turnaround_minutes() -> Column:
    """Return whole minutes from creation to completion; null unless the order is completed and has both timestamps."""
    return F.when(
        F.col("status") == COMPLETED,
        whole_minutes_between("created_at_utc", "completed_at_utc"),
    )


@job
def stage_work_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fully refresh the staged work orders: clean every report and store it by created day and vendor."""
    cleaned = clean_work_orders(read_raw(spark, data_dir, "raw_work_orders"))
    staged = with_run_timestamp(
        categorize(cleaned, read_service_categories(spark, data_dir))
    )
    return (
        Warehouse(spark, warehouse_dir)["work_orders"]
        .replace(staged)
        .read()
        .select(*WORK_ORDER_COLUMNS)
    )


@job
def dedupe_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the report log to one cleaned, categorized row per order, keeping the latest report."""
    return categorize(
        read_work_orders(spark, data_dir), read_service_categories(spark, data_dir)
    )


def _reorder_staging_columns(orders: DataFrame) -> DataFrame:
    input_columns = orders.columns
    known_columns = [name for name in WORK_ORDER_COLUMNS if name in input_columns]
    return orders.select(
        *known_columns, *(name for name in input_columns if name not in known_columns)
    )
