"""Referential integrity checks for foreign keys with no matching parent record."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.entities.boats import build_boat_dimension
from tideledger.entities.owners import build_owner_dimension
from tideledger.functions.text import normalize_text
from tideledger.jobs import job
from tideledger.operators.reshape import union_all
from tideledger.sources.literals import create_literal_df
from tideledger.sources.raw import RawLogs, read_raw
from tideledger.sources.scratch import materialize
from tideledger.staging.bookings import get_current_bookings
from tideledger.staging.subscriptions import get_latest_events
from tideledger.staging.work_orders import get_latest_reports


class OrphanRowsError(Exception):
    """Raised when a table references keys that are missing from its dimension."""


@dataclass(frozen=True)
class Relationship:
    """A foreign key constraint: every non-null value in single-column ``children`` must exist in ``parents``."""

    name: str
    children: DataFrame
    parents: DataFrame

    def values(self) -> DataFrame:
        """Return the union of child and parent keys as strings, with an ``is_child`` flag."""
        child_keys = self.children.toDF("value").withColumn("is_child", F.lit(True))
        all_keys = child_keys.union(
            self.parents.toDF("value").withColumn("is_child", F.lit(False))
        )
        return all_keys.select(
            F.lit(self.name).alias("relationship"),
            F.col("value").cast("string"),
            "is_child",
        )


def count_orphans(*relationships: Relationship) -> DataFrame:
    """Count the checked child rows, orphan rows and distinct orphan keys for each relationship.

    Child and parent rows are aggregated by key instead of joined, which avoids skew from hot keys.
    """
    key_counts = (
        union_all(relationship.values() for relationship in relationships)
        .groupBy("relationship", "value")
        .agg(
            F.count_if("is_child").alias("child_rows"),
            F.bool_and("is_child").alias("is_orphan"),
        )
        .where(F.isnotnull("value"))
    )
    zero_counts = create_literal_df(
        key_counts.sparkSession,
        [(relationship.name, 0, False) for relationship in relationships],
        "relationship string, child_rows bigint, is_orphan boolean",
    )
    return (
        union_all([key_counts, zero_counts])
        .groupBy("relationship")
        .agg(
            F.sum("child_rows").alias("checked_rows"),
            F.sum(F.when(F.col("is_orphan"), F.col("child_rows")).otherwise(0)).alias(
                "orphan_rows"
            ),
            F.count_if("is_orphan").alias("orphan_values"),
        )
        .withColumn("passed", F.col("orphan_rows") == 0)
    )


def require_referential_integrity(*relationships: Relationship) -> None:
    """Raise ``OrphanRowsError`` if any relationship has orphan rows."""
    violations = count_orphans(*relationships).where(~F.col("passed")).collect()
    if violations:
        raise OrphanRowsError(
            ", ".join(
                f"{row.relationship}: {row.orphan_rows} rows" for row in violations
            )
        )


@job
def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bookings, boats, subscriptions and work orders whose parent record is missing."""
    logs = RawLogs.read(spark, data_dir)
    bookings = get_current_bookings(logs.bookings).drop(
        "slip_fee", "marina_code", "record_id", "synced_at"
    )
    bookings = materialize(bookings, "bookings")
    owners = materialize(
        build_owner_dimension(bookings).select("hull_id", "owner_email"), "owners"
    )
    hull_ids = build_boat_dimension(bookings).select("hull_id")
    return count_orphans(
        Relationship("booking_boat", bookings.select("hull_id"), hull_ids),
        Relationship("boat_owner", hull_ids, owners.select("hull_id")),
        Relationship(
            "subscription_owner",
            get_latest_events(logs.subscriptions).select(F.lower("customer_email")),
            owners.select(F.lower("owner_email")),
        ),
        Relationship(
            "work_order_service",
            get_latest_reports(logs.work_orders).select(
                normalize_text("raw_service_type")
            ),
            read_raw(spark, data_dir, "service_category_map").select(
                normalize_text("raw_service_type")
            ),
        ),
    )
