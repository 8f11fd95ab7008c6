"""Data quality rules that each warehouse table must pass before the next layer is built."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.entities.boats import build_boat_dimension
from tideledger.entities.owners import build_owner_dimension
from tideledger.jobs import job
from tideledger.marts.kpis import kpis_from_logs
from tideledger.marts.metrics import METRIC_KEY
from tideledger.quality.checks import (
    Check,
    accepted_values,
    not_null,
    run_checks,
    unique,
)
from tideledger.sources.category_lookup import read_service_categories
from tideledger.sources.raw import RawLogs, read_raw
from tideledger.sources.scratch import materialize
from tideledger.staging.bookings import clean_bookings, dedupe_bookings
from tideledger.staging.versions import SYNC_ORDER, with_run_timestamp
from tideledger.staging.work_orders import (
    COMPLETED,
    IN_PROGRESS,
    categorize,
    clean_work_orders,
)

REQUIRED_IN_BOOKINGS = ("booking_id", "customer_full_name", "hull_id", "slip_fee")
REQUIRED_IN_WORK_ORDERS = (
    "work_order_id",
    "vendor_name",
    "hours_spent",
    "created_at_utc",
)
STATUSES = (COMPLETED, IN_PROGRESS)

# The labels that dashboards expect in each column of the KPI table.
KPI_LABELS = {
    "metric_group": ("REVENUE", "VENDOR_UTILIZATION", "VENDOR_RESPONSE_TIME"),
    "dimension_type": ("COMPANY", "VENDOR", "OWNER"),
    "metric_name": (
        "ACTIVE_MRR",
        "ARR",
        "TOTAL_JOBS",
        "TOTAL_BILLABLE_HOURS",
        "UTILIZATION_HOURS_PER_JOB",
        "COMPLETED_JOB_COUNT",
        "AVG_RESPONSE_TIME_HOURS",
    ),
    "unit": ("USD", "HOURS", "HOURS_PER_JOB", "COUNT"),
}


def has_invalid_status() -> Column:
    """Return whether a cleaned report's status is outside the accepted values. Null statuses pass."""
    return F.coalesce(~F.col("status").isin(*STATUSES), F.lit(False))


def timestamp_error_reason() -> Column:
    """Return an error code for a completed report with invalid timestamps, or null otherwise."""
    reason = (
        F.when(F.isnull("completed_at_utc"), "NO_COMPLETION_TIME")
        .when(F.isnull("created_at_utc"), "NO_CREATION_TIME")
        .when(F.col("completed_at_utc") < F.col("created_at_utc"), "REVERSED")
    )
    return F.when(F.col("status") == COMPLETED, reason)


def booking_checks() -> list[Check]:
    """Return the not-null and uniqueness checks for staged bookings."""
    return [*map(not_null, REQUIRED_IN_BOOKINGS), unique("booking_id")]


def work_order_checks() -> list[Check]:
    """Return the not-null, uniqueness, status and completion timestamp checks for staged work orders."""
    return [
        *map(not_null, (*REQUIRED_IN_WORK_ORDERS, "service_category")),
        unique("work_order_id"),
        accepted_values("status", STATUSES),
        Check(
            "completed_has_time",
            "completed_at_utc",
            timestamp_error_reason() == "NO_COMPLETION_TIME",
        ),
        Check(
            "completed_valid_times",
            "completed_at_utc",
            timestamp_error_reason().isNotNull(),
        ),
    ]


def owner_checks() -> list[Check]:
    """Return checks that every owner has a name and a unique, non-null ID."""
    return [not_null("owner_id"), not_null("owner_name"), unique("owner_id")]


def boat_checks() -> list[Check]:
    """Return checks that boat IDs and hull IDs are non-null and unique."""
    return [
        not_null("boat_id"),
        not_null("hull_id"),
        unique("boat_id"),
        unique("hull_id"),
    ]


def kpi_checks() -> list[Check]:
    """Return the not-null, uniqueness and accepted-values checks for the KPI table."""
    return [
        *map(
            not_null,
            ("metric_id", *METRIC_KEY, "metric_value", "unit", "calculated_at"),
        ),
        unique("metric_id"),
        *(accepted_values(column, labels) for column, labels in KPI_LABELS.items()),
    ]


CHECKS: dict[str, Callable[[], list[Check]]] = {
    "bookings": booking_checks,
    "work_orders": work_order_checks,
    "owners": owner_checks,
    "boats": boat_checks,
    "kpis": kpi_checks,
}


def check_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run the checks for the named warehouse tables. Failures are reported, not raised."""
    return run_checks({name: (df, CHECKS[name]()) for name, df in tables.items()})


@job
def validate_staging_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures per check for the fully refreshed bookings and work orders."""
    bookings = clean_bookings(read_raw(spark, data_dir, "raw_bookings"))
    reports = clean_work_orders(read_raw(spark, data_dir, "raw_work_orders"))
    work_orders = categorize(reports, read_service_categories(spark, data_dir))
    return check_tables({"bookings": bookings, "work_orders": work_orders})


@job
def validate_intermediate_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures per check for the owner and boat dimensions."""
    bookings = materialize(
        dedupe_bookings(spark, data_dir).drop("slip_fee", "marina_code", *SYNC_ORDER),
        "bookings",
    )
    return check_tables(
        {
            "owners": build_owner_dimension(bookings),
            "boats": build_boat_dimension(bookings),
        }
    )


@job
def validate_mart_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures per check for the KPI table."""
    kpis = kpis_from_logs(RawLogs.read(spark, data_dir))
    return check_tables({"kpis": with_run_timestamp(kpis, column="calculated_at")})
