"""Explicit schemas and readers for the raw tables landed by the sync."""

from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.operators.ranking import Deduplicator, best_in_files, best_per_key

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

SCHEMAS = {
    "raw_bookings": (
        "record_id bigint, booking_id bigint, customer_full_name string, raw_contact string, "
        "boat_name string, hull_id string, slip_fee string, marina_code string, synced_at timestamp"
    ),
    "raw_work_orders": (
        "record_id bigint, work_order_id string, vendor_name string, raw_service_type string, "
        "hours_spent string, status string, created_at string, completed_at string, synced_at timestamp"
    ),
    "raw_subscription_events": (
        "record_id bigint, sub_id string, customer_email string, plan_name string, "
        "mrr_amount decimal(18,2), event_type string, event_timestamp timestamp, synced_at timestamp"
    ),
    "sync_feed": "record_id bigint, stream_name string, payload string, synced_at timestamp",
    "service_category_map": "raw_service_type string, standard_category string",
    "revised_category_map": "raw_service_type string, standard_category string",
    "erasure_requests": "request_id bigint, raw_contact string",
    "service_type_reviews": "review_id bigint, raw_service_type string, reviewed_category string",
    "owner_pair_reviews": "review_id bigint, booking_id_a bigint, booking_id_b bigint, same_owner boolean",
}


def read_raw(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def synced_before(log_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the records synced strictly before ``cutoff``."""
    return log_df.where(F.col("synced_at") < F.lit(cutoff))


def synced_since(log_df: DataFrame, start: datetime) -> DataFrame:
    """Return the records synced at or after ``start``. Predicate pushdown skips older files and row groups."""
    return log_df.where(F.col("synced_at") >= F.lit(start))


def get_sync_date_range(*logs: DataFrame) -> tuple[datetime, datetime]:
    """Return the ``[start, end)`` range of whole UTC days that covers the logs' sync timestamps.

    Empty logs default to 1970-01-01, so downstream jobs complete with empty results.
    """
    sync_times = reduce(
        DataFrame.union, (log_df.select("synced_at") for log_df in logs)
    )
    bounds = sync_times.agg(
        F.unix_seconds(F.min("synced_at")), F.unix_seconds(F.max("synced_at"))
    ).first()
    first_day, last_day = ((seconds or 0) // 86_400 for seconds in bounds)
    return EPOCH + timedelta(days=first_day), EPOCH + timedelta(days=last_day + 1)


def get_sync_cutoff(*logs: DataFrame) -> datetime:
    """Return the first UTC midnight after the latest sync, the reference time for lookback windows."""
    return get_sync_date_range(*logs)[1]


@dataclass(frozen=True)
class RawLogs:
    """The three append-only logs from which the warehouse is built.

    ``choose`` is the deduplication strategy. Use ``best_in_files`` only for logs read directly from files.
    """

    bookings: DataFrame
    work_orders: DataFrame
    subscriptions: DataFrame
    choose: Deduplicator = best_per_key

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RawLogs":
        return cls(
            read_raw(spark, data_dir, "raw_bookings"),
            read_raw(spark, data_dir, "raw_work_orders"),
            read_raw(spark, data_dir, "raw_subscription_events"),
            best_in_files,
        )

    def by_source(self) -> dict[str, DataFrame]:
        return {
            "bookings": self.bookings,
            "work_orders": self.work_orders,
            "subscriptions": self.subscriptions,
        }

    def by_table(self) -> dict[str, DataFrame]:
        return {
            "raw_bookings": self.bookings,
            "raw_work_orders": self.work_orders,
            "raw_subscription_events": self.subscriptions,
        }

    def horizon(self) -> datetime:
        """Return the first UTC midnight after the latest sync across all logs."""
        return get_sync_cutoff(self.bookings, self.work_orders, self.subscriptions)

    def as_of(self, cutoff: datetime) -> "RawLogs":
        """Return a point-in-time view with only the records synced before ``cutoff``."""
        return replace(
            self,
            **{
                source: synced_before(log_df, cutoff)
                for source, log_df in self.by_source().items()
            },
        )
