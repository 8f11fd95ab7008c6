"""Reports built from the stored warehouse layers, without cleaning the raw logs again."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.entities.owners import assign_owners, with_identity
from tideledger.entities.vendors import vendor_records
from tideledger.jobs import job
from tideledger.marts.facts import booking_facts_from_assigned, work_order_facts
from tideledger.operators.concurrency import run_concurrently
from tideledger.operators.reshape import union_all
from tideledger.plans.build import (
    get_last_build_time,
    read_stored_bookings,
    read_stored_work_orders,
)
from tideledger.plans.runs import backfill_warehouse
from tideledger.quality.relationships import Relationship, require_referential_integrity
from tideledger.reports.bookings import (
    ownership_periods,
    summarize_assigned_owners,
    summarize_marinas,
)
from tideledger.reports.categories import response_rollup
from tideledger.reports.revenue import explain_unmatched, rank_owners, summarize_plans
from tideledger.reports.vendors import (
    monthly_performance,
    rolling_response,
    build_scorecard,
    vendor_activity,
)
from tideledger.sources.raw import synced_before
from tideledger.sources.scratch import materialize
from tideledger.sources.warehouse import Warehouse
from tideledger.staging.incremental import days_before
from tideledger.staging.subscriptions import read_subscription_events


class StoredLayers:
    """Report inputs: the warehouse tables and subscription events as of the last build."""

    def __init__(self, warehouse: Warehouse, events: DataFrame):
        self.warehouse = warehouse
        self.built_at = get_last_build_time(warehouse)
        self.events = synced_before(events, self.built_at)

    @cached_property
    def bookings(self) -> DataFrame:
        return with_identity(read_stored_bookings(self.warehouse))

    @cached_property
    def assigned(self) -> DataFrame:
        """Bookings with owners assigned, pruned to the columns that reports use."""
        report_cols = (
            "customer_full_name",
            "customer_email",
            "hull_id",
            "marina_code",
            "slip_fee",
            "synced_at",
        )
        return assign_owners(self.bookings).select(
            "booking_id", "owner_key", "owner_id", *report_cols
        )

    @cached_property
    def orders(self) -> DataFrame:
        return read_stored_work_orders(self.warehouse)

    def read(self, table: str) -> DataFrame:
        return self.warehouse[table].read()


@dataclass(frozen=True)
class Report:
    """A report definition. If ``table`` is set, it is stored and ``control_column`` is summed as a control total."""

    rows: Callable[[StoredLayers], DataFrame]
    table: str | None = None
    control_column: str | None = None


REPORTS = {
    "build_vendor_dimension": Report(
        lambda layers: vendor_records(layers.orders), "vendors", "jobs"
    ),
    "build_work_order_facts": Report(
        lambda layers: work_order_facts(layers.orders),
        "work_order_facts",
        "turnaround_hours",
    ),
    "build_booking_facts": Report(
        lambda layers: booking_facts_from_assigned(layers.assigned),
        "booking_facts",
        "slip_fee",
    ),
    "owner_overview": Report(
        lambda layers: summarize_assigned_owners(layers.assigned, layers.events),
        "owner_overview",
        "active_mrr",
    ),
    "marina_fee_summary": Report(
        lambda layers: summarize_marinas(booking_facts_from_assigned(layers.assigned)),
        "marina_fee_summary",
        "owners",
    ),
    "revenue_by_plan": Report(
        lambda layers: summarize_plans(layers.events), "revenue_by_plan", "arr"
    ),
    "vendor_scorecard": Report(
        lambda layers: build_scorecard(layers.read("kpis")),
        "vendor_scorecard",
        "completed_job_count",
    ),
    "vendor_monthly_performance": Report(
        lambda layers: monthly_performance(layers.orders),
        "vendor_monthly_performance",
        "billable_hours",
    ),
    "category_response_rollup": Report(
        lambda layers: response_rollup(layers.orders),
        "category_response_rollup",
        "p90_hours",
    ),
    "read_recent_vendor_days": Report(
        lambda layers: vendor_activity(
            layers.warehouse["work_orders"], days_before(layers.built_at, 30)
        ),
        "recent_vendor_days",
        "completed_jobs",
    ),
    "rolling_vendor_response": Report(lambda layers: rolling_response(layers.orders)),
    "boat_ownership_history": Report(lambda layers: ownership_periods(layers.bookings)),
    "top_owners_by_revenue": Report(
        lambda layers: rank_owners(layers.events, layers.read("owners"), 100)
    ),
    "unmatched_revenue": Report(
        lambda layers: explain_unmatched(
            layers.events, layers.read("owners"), layers.bookings
        )
    ),
}
STORED_REPORTS = {name: report for name, report in REPORTS.items() if report.table}
_OWNER_DEPENDENT_REPORTS = {
    "build_booking_facts",
    "owner_overview",
    "marina_fee_summary",
}

# Each entry is (fact table, foreign key, referenced dimension table).
_STAR_SCHEMA_FOREIGN_KEYS = (
    ("work_order_facts", "vendor_id", "vendors"),
    ("booking_facts", "owner_id", "owners"),
    ("booking_facts", "boat_id", "boats"),
)


def store_reports(layers: StoredLayers, *report_names: str) -> None:
    """Overwrite the named reports' tables. Owner assignment is computed once and shared across reports."""
    if len(_OWNER_DEPENDENT_REPORTS.intersection(report_names)) > 1:
        layers.assigned = materialize(layers.assigned, "assigned-bookings")

    def write_report(report: Report) -> None:
        layers.warehouse[report.table].replace(report.rows(layers))

    run_concurrently(
        layers.warehouse.spark,
        *(partial(write_report, STORED_REPORTS[name]) for name in report_names),
    )


def refresh_reports(layers: StoredLayers) -> DataFrame:
    """Write the star schema and dashboard reports, and return each table's ``row_count`` and ``control_total``.

    Raises ``OrphanRowsError`` if a fact table references a key that is missing from its dimension.
    """
    store_reports(layers, *STORED_REPORTS)
    require_referential_integrity(
        *(
            Relationship(
                f"{fact_table}.{key}",
                layers.read(fact_table).select(key),
                layers.read(dim_table).select(key),
            )
            for fact_table, key, dim_table in _STAR_SCHEMA_FOREIGN_KEYS
        )
    )
    return union_all(
        layers.read(report.table).select(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(report.control_column).cast("double"), F.lit(0.0)).alias(
                "control_total"
            ),
        )
        for name, report in STORED_REPORTS.items()
    )


@job
def refresh_reports_from_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the star schema and dashboard reports from the stored layers, backfilling the layers if missing."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse["kpis"].exists():
        backfill_warehouse(spark, data_dir, warehouse.folder)
    return refresh_reports(
        StoredLayers(warehouse, read_subscription_events(spark, data_dir))
    )
