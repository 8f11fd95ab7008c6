"""Star schema fact tables. Each is written with its dimensions and checked for referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.entities.boats import boat_id, build_boat_dimension
from tideledger.entities.owners import (
    assign_owners,
    build_owner_dimension,
    with_identity,
)
from tideledger.entities.vendors import vendor_id, vendor_records
from tideledger.functions.times import utc_day
from tideledger.jobs import job
from tideledger.operators.concurrency import run_concurrently
from tideledger.operators.sequences import detect_state_changes
from tideledger.quality.relationships import Relationship, require_referential_integrity
from tideledger.sources.scratch import materialize
from tideledger.sources.warehouse import Warehouse
from tideledger.staging.bookings import dedupe_bookings
from tideledger.staging.subscriptions import is_active, read_subscription_events
from tideledger.staging.versions import SYNC_ORDER, newest_first
from tideledger.staging.work_orders import dedupe_work_orders, turnaround_minutes


def work_order_facts(orders: DataFrame) -> DataFrame:
    """Return one fact row per current work order, with a foreign key to its vendor."""
    return orders.select(
        "work_order_id",
        vendor_id().alias("vendor_id"),
        "service_category",
        "status",
        utc_day("created_at_utc").alias("created_day"),
        utc_day("completed_at_utc").alias("completed_day"),
        "hours_spent",
        (turnaround_minutes() / 60).alias("turnaround_hours"),
    )


def booking_facts(bookings_with_identity: DataFrame) -> DataFrame:
    """Return one fact row per current booking, with foreign keys to its owner and, if it has a hull id, its boat."""
    return booking_facts_from_assigned(assign_owners(bookings_with_identity))


def booking_facts_from_assigned(bookings_with_owners: DataFrame) -> DataFrame:
    """Build ``booking_facts`` from bookings whose owners are already assigned."""
    return bookings_with_owners.select(
        "booking_id",
        "owner_id",
        F.when(F.col("hull_id") != "", boat_id()).alias("boat_id"),
        "marina_code",
        "slip_fee",
        utc_day("synced_at").alias("synced_day"),
    )


def subscription_periods(events: DataFrame) -> DataFrame:
    """Build each subscription's SCD Type 2 history of plan, amount and active status; the last period is open-ended."""
    states = events.where(
        F.isnotnull("sub_id") & F.isnotnull("event_timestamp")
    ).select(
        "sub_id",
        *SYNC_ORDER,
        F.col("event_timestamp").alias("position"),
        F.struct("plan_name", "mrr_amount", is_active().alias("is_active")).alias(
            "state"
        ),
        F.lit(1).alias("weight"),
    )
    return detect_state_changes(states, "sub_id", newest_first()).select(
        "sub_id",
        F.col("position").alias("valid_from"),
        F.col("next_position").alias("valid_to"),
        "state.*",
    )


@job
def build_work_order_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the work order fact table and vendor dimension; fail if a fact references a missing vendor."""
    warehouse = Warehouse(spark, warehouse_dir)
    orders = materialize(
        dedupe_work_orders(spark, data_dir).drop("raw_service_type", *SYNC_ORDER),
        "orders",
    )
    facts, vendors = run_concurrently(
        spark,
        lambda: warehouse["work_order_facts"].replace(work_order_facts(orders)).read(),
        lambda: warehouse["vendors"].replace(vendor_records(orders)).read(),
    )
    require_referential_integrity(
        Relationship(
            "work_order_vendor", facts.select("vendor_id"), vendors.select("vendor_id")
        )
    )
    return facts.drop("created_month")


@job
def build_booking_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the booking fact table and its dimensions; fail if a fact references a missing owner or boat."""
    warehouse = Warehouse(spark, warehouse_dir)
    bookings = materialize(with_identity(dedupe_bookings(spark, data_dir)), "bookings")
    facts, owners, boats = run_concurrently(
        spark,
        lambda: warehouse["booking_facts"].replace(booking_facts(bookings)).read(),
        lambda: warehouse["owners"].replace(build_owner_dimension(bookings)).read(),
        lambda: warehouse["boats"].replace(build_boat_dimension(bookings)).read(),
    )
    require_referential_integrity(
        Relationship(
            "booking_owner", facts.select("owner_id"), owners.select("owner_id")
        ),
        Relationship("booking_boat", facts.select("boat_id"), boats.select("boat_id")),
    )
    return facts.drop("synced_month")


@job
def subscription_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the subscription log into contiguous validity periods for point-in-time queries."""
    return subscription_periods(read_subscription_events(spark, data_dir))
