"""The executive KPI table, combining revenue, vendor utilization and vendor response time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.entities.owners import build_owner_dimension
from tideledger.jobs import job
from tideledger.marts.metrics import METRIC_KEY, with_metric_id
from tideledger.marts.revenue import revenue_metric_rows
from tideledger.marts.vendor_metrics import vendor_metric_rows, vendor_totals
from tideledger.operators.reshape import union_all
from tideledger.sources.raw import RawLogs
from tideledger.sources.warehouse import Warehouse
from tideledger.staging.bookings import get_current_bookings
from tideledger.staging.versions import with_run_timestamp
from tideledger.staging.work_orders import get_current_work_orders

KPI_SCHEMA = (
    "metric_id string, metric_group string, dimension_type string, dimension_value string, "
    "metric_name string, metric_value double, unit string"
)


def executive_kpis(
    events: DataFrame, owners: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute all metric rows from subscription events, the owner dimension and the current work orders."""
    metrics = revenue_metric_rows(events, owners).union(
        vendor_metric_rows(vendor_totals(orders))
    )
    return with_metric_id(metrics)


def kpis_from_logs(logs: RawLogs) -> DataFrame:
    """Compute the KPI rows directly from the raw logs, scanning each log once."""
    owners = build_owner_dimension(get_current_bookings(logs.bookings))
    return executive_kpis(
        logs.subscriptions, owners, get_current_work_orders(logs.work_orders)
    )


def metric_changes(old_kpis: DataFrame, new_kpis: DataFrame) -> DataFrame:
    """Return the metrics that were ADDED, REMOVED or CHANGED between two KPI tables."""
    combined = union_all(
        kpis.select(
            *METRIC_KEY,
            F.lit(True).alias(f"in_{side}"),
            F.col("metric_value").alias(f"{side}_value"),
        )
        for side, kpis in (("old", old_kpis), ("new", new_kpis))
    )
    paired = combined.groupBy(*METRIC_KEY).agg(
        *(
            F.max(name).alias(name)
            for name in ("in_old", "in_new", "old_value", "new_value")
        )
    )
    change_type = (
        F.when(F.isnull("in_old"), "ADDED")
        .when(F.isnull("in_new"), "REMOVED")
        .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "CHANGED")
    )
    difference = F.round(F.col("new_value") - F.col("old_value"), 2)
    return paired.where(change_type.isNotNull()).select(
        *METRIC_KEY,
        change_type.alias("change_type"),
        "old_value",
        "new_value",
        difference.alias("difference"),
    )


@job
def build_executive_kpis(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the KPI table from the raw logs, with one row per metric and dimension value."""
    kpis = with_run_timestamp(
        kpis_from_logs(RawLogs.read(spark, data_dir)), column="calculated_at"
    )
    return (
        Warehouse(spark, warehouse_dir)["kpis"]
        .replace(kpis)
        .read()
        .drop("calculated_at")
    )


@job
def kpi_changes_between_runs(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Diff the current KPIs against the KPIs as of ``days`` days before the last sync."""
    logs = RawLogs.read(spark, data_dir)
    baseline_logs = logs.as_of(logs.horizon() - timedelta(days=days))
    return metric_changes(kpis_from_logs(baseline_logs), kpis_from_logs(logs))
