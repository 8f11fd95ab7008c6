"""The warehouse directory and the physical layout of its tables."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tideledger.functions.times import utc_day, utc_month
from tideledger.sources.files import Folder
from tideledger.sources.scratch import scratch_path
from tideledger.sources.tables import TableLayout, Table

# Logs are appended in time order, so no shuffle is needed and file statistics enable data skipping by day.
_SYNC_LOG_LAYOUT = TableLayout(
    "synced_month", lambda: utc_month("synced_at"), cluster_by=("synced_at",)
)
_CREATED_MONTH_LAYOUT = TableLayout(
    "created_month",
    lambda: F.trunc("created_day", "month"),
    cluster_by=("created_day",),
)
_VALIDATED_LAYOUT = TableLayout("verdict")
_METRICS_LAYOUT = TableLayout(
    gather_by=("metric_group", "dimension_type"),
    cluster_by=("metric_group", "dimension_type"),
)

# Tables not listed here use the default layout: unpartitioned, unsorted Parquet.
LAYOUTS = {
    # Each load targets one daily partition, so no shuffle is needed: each task writes one file, sorted by marina.
    "bookings": TableLayout(
        "loaded_day", lambda: utc_day("loaded_at"), cluster_by=("marina_code",)
    ),
    "work_orders": TableLayout(
        "created_day",
        lambda: utc_day("created_at_utc"),
        gather_by=("created_day",),
        cluster_by=("vendor_name",),
    ),
    "work_order_facts": _CREATED_MONTH_LAYOUT,
    "booking_facts": TableLayout(
        "synced_month",
        lambda: F.trunc("synced_day", "month"),
        cluster_by=("synced_day",),
    ),
    "kpis": _METRICS_LAYOUT,
    "published_kpis": _METRICS_LAYOUT,
    "live_vendor_kpis": _METRICS_LAYOUT,
    "raw_bookings": _SYNC_LOG_LAYOUT,
    "raw_work_orders": _SYNC_LOG_LAYOUT,
    "raw_subscription_events": _SYNC_LOG_LAYOUT,
    "rejected_records": _SYNC_LOG_LAYOUT,
    "input_bookings": _SYNC_LOG_LAYOUT,
    "input_work_orders": _SYNC_LOG_LAYOUT,
    "input_subscriptions": _SYNC_LOG_LAYOUT,
    "synced_work_orders": _SYNC_LOG_LAYOUT,
    "screened_bookings": _VALIDATED_LAYOUT,
    "screened_work_orders": _VALIDATED_LAYOUT,
    "screened_subscriptions": _VALIDATED_LAYOUT,
    "check_results": TableLayout("layer"),
    "owner_components": TableLayout("kind"),
    "subscription_ledger": TableLayout(
        "batch_id", cluster_by=("sub_id",), page_rows=1_000
    ),
    "owner_mrr": TableLayout("batch_id", cluster_by=("owner_id",), page_rows=1_000),
    "work_order_ledger": TableLayout(
        "batch_id", cluster_by=("work_order_id",), page_rows=1_000
    ),
    "status_ledger": TableLayout(
        "batch_id", cluster_by=("work_order_id",), page_rows=1_000
    ),
    "status_changes": _SYNC_LOG_LAYOUT,
    "uncounted_reports": _SYNC_LOG_LAYOUT,
    "on_time_reports": TableLayout("created_day", gather_by=("created_day",)),
    "vendor_daily_jobs": _CREATED_MONTH_LAYOUT,
}


class Warehouse:
    """A directory of tables. Defaults to a temporary directory that is deleted when the application exits."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        layouts: Mapping[str, TableLayout] = LAYOUTS,
    ):
        self.spark = spark
        self.layouts = layouts
        self.folder = (folder or scratch_path(spark, "warehouse")).rstrip("/")
        self._tables: dict[str, Table] = {}

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark,
                f"{self.folder}/{name}",
                self.layouts.get(name, TableLayout()),
            )
        return self._tables[name]

    def table_names(self) -> list[str]:
        """List the tables that have a committed version."""
        return [
            name
            for name in Folder(self.spark, self.folder).names()
            if self[name].exists()
        ]

    def register_views(self) -> None:
        """Register the current version of each table as a temp view of the same name for ``spark.sql``."""
        for name in self.table_names():
            self[name].read().createOrReplaceTempView(name)

    def stream_checkpoint(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location, stored alongside its output tables."""
        return f"{self.folder}/_streams/{job_name}"
