"""Streaming revenue and vendor KPIs that handle arbitrarily late and out-of-order records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tideledger.entities.owners import build_owners
from tideledger.functions.numbers import MONEY
from tideledger.jobs import job
from tideledger.marts.metrics import with_metric_id
from tideledger.marts.revenue import (
    UNMATCHED,
    annualized,
    billing_email,
    owners_by_email,
)
from tideledger.marts.vendor_metrics import order_measures, vendor_metric_rows
from tideledger.operators.joins import Lookup
from tideledger.operators.ranking import best_per_key
from tideledger.sources.scratch import materialize
from tideledger.sources.warehouse import Warehouse
from tideledger.staging.subscriptions import EVENT_ORDER, is_active
from tideledger.staging.versions import SYNC_ORDER
from tideledger.staging.work_orders import get_current_work_orders
from tideledger.streaming.batches import batch_mark, batch_writer, has_batch, replay
from tideledger.streaming.ledger import (
    StateTable,
    extract_new_versions,
    compute_changelog,
    signed_amount,
    sum_by_group,
)


def track_owner_mrr(
    events: DataFrame, warehouse: Warehouse, owners: DataFrame
) -> DataStreamWriter:
    """Write each owner's active MRR to ``owner_mrr`` whenever it changes; read it with ``live_owner_mrr``.

    Retractions apply to the owner the amount was attributed to, even if ``owners`` has changed since.
    """
    versions = events.select(
        "sub_id",
        *EVENT_ORDER,
        billing_email(),
        "mrr_amount",
        is_active().alias("is_active"),
    )
    owner_lookup = Lookup(owners_by_email(owners).drop("owner_name"), ["email"])
    state = StateTable(warehouse["subscription_ledger"], "sub_id")
    totals = StateTable(warehouse["owner_mrr"], "owner_id")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if has_batch(state.table, batch_id):
            return
        latest = best_per_key(batch, ["sub_id"], [F.desc(name) for name in EVENT_ORDER])
        attributed = (
            owner_lookup.join_to(latest, "record_id")
            .fillna(UNMATCHED, "owner_id")
            .drop("email")
        )
        changelog = compute_changelog(state, attributed, EVENT_ORDER)
        deltas = materialize(_owner_totals(changelog), "changes")
        totals.record(
            sum_by_group(deltas.unionByName(totals.rows_for(deltas)), "owner_id"),
            batch_id,
        )
        state.record(extract_new_versions(changelog), batch_id)

    return batch_writer(versions, warehouse, "owner_mrr", process_batch)


def live_owner_mrr(warehouse: Warehouse) -> DataFrame:
    """Return the subscription count, MRR and ARR of each owner with active subscriptions, as of the last batch."""
    totals = (
        StateTable(warehouse["owner_mrr"], "owner_id")
        .current()
        .where("active_subscriptions > 0")
    )
    owner_mrr = totals.withColumn(
        "active_mrr", F.when(F.col("priced") > 0, F.col("active_mrr"))
    )
    return owner_mrr.select(
        "owner_id", "active_subscriptions", "active_mrr", annualized().alias("arr")
    )


def recompute_owner_mrr(warehouse: Warehouse) -> None:
    """Rebuild the owner totals from the subscription state table. The stream must not be running."""
    state = StateTable(warehouse["subscription_ledger"], "sub_id")
    metadata = state.table.version().marks
    totals = _owner_totals(state.current().withColumn("sign", F.lit(1)))
    warehouse["owner_mrr"].replace(
        totals.withColumn("batch_id", F.lit(metadata["batch_id"])), metadata
    )


def track_vendor_kpis(reports: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain utilization and response metrics in ``live_vendor_kpis`` from each order's latest report."""
    measures = order_measures()
    state = StateTable(warehouse["work_order_ledger"], "work_order_id")
    totals = warehouse["vendor_totals"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if has_batch(state.table, batch_id):
            return
        versions = get_current_work_orders(batch).select(
            "work_order_id",
            *SYNC_ORDER,
            "vendor_name",
            *(expr.alias(name) for name, expr in measures.items()),
        )
        changelog = compute_changelog(state, versions, SYNC_ORDER)
        if not has_batch(totals, batch_id):
            # Subtracting very large floats would leave rounding error in the total, so each outlier
            # value gets its own row, which is dropped once fully retracted.
            deltas = changelog.select(
                "vendor_name",
                F.col("overflow_hours").alias("outlier"),
                *(signed_amount(F.col(name)).alias(name) for name in measures),
            )
            updated = sum_by_group(
                deltas.unionByName(totals.read()) if totals.exists() else deltas,
                "vendor_name",
                "outlier",
            )
            totals.replace(updated.where("jobs > 0"), batch_mark(batch_id))
        warehouse["live_vendor_kpis"].replace(
            with_metric_id(vendor_metric_rows(totals.read().drop("outlier")))
        )
        state.record(extract_new_versions(changelog), batch_id)

    return batch_writer(reports, warehouse, "vendor_kpis", process_batch)


@job
def stream_owner_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the subscription events as a stream and return each owner's active recurring revenue."""
    build_writer = partial(track_owner_mrr, owners=build_owners(spark, data_dir))
    return live_owner_mrr(
        replay(spark, data_dir, "raw_subscription_events", build_writer)
    )


@job
def stream_vendor_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reports as a stream and return the vendor utilization and response KPIs."""
    return replay(spark, data_dir, "raw_work_orders", track_vendor_kpis)[
        "live_vendor_kpis"
    ].read()


def _owner_totals(changelog: DataFrame) -> DataFrame:
    deltas = changelog.where("is_active").select(
        "owner_id",
        F.col("sign").alias("active_subscriptions"),
        signed_amount(F.isnotnull("mrr_amount").cast("int")).alias("priced"),
        signed_amount(F.col("mrr_amount")).cast(MONEY).alias("active_mrr"),
    )
    return sum_by_group(deltas, "owner_id")
