"""Apply erasure requests to every stored layer. The input files are never modified.

The records to erase are identified from the stored bookings and events. Those tables are updated
after their downstream copies, and derived tables are always rebuilt, so an interrupted erasure
can be rerun with the same result.
"""

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.entities.boats import build_boat_dimension
from tideledger.entities.linked_owners import store_components
from tideledger.entities.owners import (
    assign_owners,
    build_owner_dimension,
    materialize_identities,
)
from tideledger.functions.identity import contact_email, contact_phone
from tideledger.functions.text import normalize_text, null_if_empty
from tideledger.jobs import job
from tideledger.learning.owner_matching import build_learned_owner_dimension
from tideledger.marts.handover import TableExporter
from tideledger.marts.kpis import executive_kpis, kpis_from_logs
from tideledger.marts.metrics import METRIC_KEY
from tideledger.operators.concurrency import run_concurrently
from tideledger.operators.joins import Lookup
from tideledger.operators.reshape import union_all
from tideledger.plans.build import (
    FullBuild,
    get_last_build_time,
    read_stored_bookings,
    read_stored_work_orders,
)
from tideledger.plans.delivery import vacuum_expired_versions, hand_over
from tideledger.quality.quarantine import read_valid_logs
from tideledger.reports.stored import STORED_REPORTS, StoredLayers, store_reports
from tideledger.sources.raw import read_raw
from tideledger.sources.scratch import materialize, short_lived_scratch
from tideledger.sources.tables import Table
from tideledger.sources.warehouse import Warehouse
from tideledger.staging.versions import with_run_timestamp
from tideledger.streaming.live_kpis import recompute_owner_mrr

logger = logging.getLogger(__name__)

# Tables that can hold booking-level or event-level rows. In each tuple, the source of the other tables comes last.
BOOKING_TABLES = (
    "learned_booking_owners",
    "screened_bookings",
    "input_bookings",
    "raw_bookings",
    "bookings",
)
EVENT_LOGS = (
    "screened_subscriptions",
    "input_subscriptions",
    "raw_subscription_events",
)
_REPORTS = (
    "build_booking_facts",
    "owner_overview",
    "marina_fee_summary",
    "revenue_by_plan",
)
_DERIVED_TABLES = (
    *(
        "boats",
        "owners",
        "kpis",
        "published_kpis",
        "owner_components",
        "learned_owners",
        "owner_mrr",
    ),
    *(STORED_REPORTS[name].table for name in _REPORTS),
)

# A lookup of values to erase, and the join key expression that matches a table's rows against it.
ErasureCriterion = tuple[Lookup, Column]


def erase_owners(
    warehouse: Warehouse, requests_df: DataFrame, events_df: DataFrame | None = None
) -> list[str]:
    """Erase the owners matching each request's ``raw_contact``, including all their contacts and subscriptions.

    ``events_df`` is the subscription log, required for the KPIs only if the warehouse has no copy of it.
    Returns the superseded folders that may still contain erased rows: they were written by an earlier
    process, and this process deletes only its own. The erasure is complete once they are removed.
    """
    stored_tables = warehouse.table_names()
    event_tables = [name for name in EVENT_LOGS if name in stored_tables]
    if not event_tables and events_df is None:
        raise ValueError(
            "the warehouse has no copy of the subscription events, so they must be given"
        )
    with short_lived_scratch(warehouse.spark):
        booking_ids, contacts = _find_bookings_to_erase(
            read_stored_bookings(warehouse), requests_df
        )
        by_email = (
            contacts,
            F.when(
                F.col("customer_email").contains("@"), normalize_text("customer_email")
            ),
        )
        all_events_df = (
            union_all(warehouse[name].read() for name in event_tables)
            if event_tables
            else events_df
        )
        matched_events_df = _flag_erased_rows(
            all_events_df.select("sub_id", "customer_email", "record_id"), [by_email]
        ).where("is_erased")
        by_subscription = (
            _build_erasure_lookup(matched_events_df.select("sub_id")),
            F.col("sub_id"),
        )

        if "subscription_ledger" in stored_tables:
            _delete_erased_rows(warehouse["subscription_ledger"], [by_subscription])
        for name in event_tables:
            _delete_erased_rows(warehouse[name], [by_email, by_subscription])
        events_df = (
            warehouse[event_tables[-1]].read()
            if event_tables
            else _exclude_erased_rows(events_df, [by_email, by_subscription])
        )
        for table in (
            warehouse[name] for name in BOOKING_TABLES if name in stored_tables
        ):
            _delete_erased_rows(
                table,
                [
                    (booking_ids, F.col("booking_id").cast("string")),
                    (contacts, _email_or_phone(table.read())),
                ],
            )
        _rebuild_derived_tables(warehouse, events_df, stored_tables)
    affected_tables = [
        *BOOKING_TABLES,
        *EVENT_LOGS,
        "subscription_ledger",
        *_DERIVED_TABLES,
    ]
    return vacuum_expired_versions(warehouse, timedelta(0), affected_tables)


@job
def erase_owner_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the erasure requests, building the warehouse first if needed, and return its KPIs and row counts."""
    build = FullBuild.from_folders(spark, data_dir, warehouse_dir)
    warehouse = build.warehouse
    missing_logs = {
        name: log_df
        for name, log_df in build.logs.by_table().items()
        if not warehouse[name].exists()
    }
    steps = [
        partial(warehouse[name].replace, log_df)
        for name, log_df in missing_logs.items()
    ]
    if not warehouse["kpis"].exists():
        steps.append(replace(build, run_time=build.logs.horizon()).build_all)
    run_concurrently(spark, *steps)

    if remaining_paths := erase_owners(
        warehouse, read_raw(spark, data_dir, "erasure_requests")
    ):
        logger.warning(
            "to complete the erasure, remove these replaced folders: %s",
            ", ".join(remaining_paths),
        )
    row_count_dfs = (
        warehouse[name]
        .read()
        .select(
            *map(F.lit, ("ERASURE", "TABLE", name, "ROWS_LEFT", F.count("*"), "COUNT"))
        )
        for name in (
            "raw_bookings",
            "raw_subscription_events",
            "bookings",
            "boats",
            "owners",
        )
    )
    kpis_df = warehouse["kpis"].read().select(*METRIC_KEY, "metric_value", "unit")
    return union_all([kpis_df, *(df.toDF(*kpis_df.columns) for df in row_count_dfs)])


def _email_or_phone(df: DataFrame) -> Column:
    """Return the email, falling back to the phone number, for either the raw or the staged schema."""
    if "raw_contact" in df.columns:
        return F.coalesce(
            contact_email("raw_contact"), null_if_empty(contact_phone("raw_contact"))
        )
    return F.coalesce("customer_email", null_if_empty("customer_phone"))


def _find_bookings_to_erase(
    bookings_df: DataFrame, requests_df: DataFrame
) -> tuple[Lookup, Lookup]:
    """Return ID and contact lookups for bookings with a requested contact and all other bookings of the same owners."""
    requested_contacts = _build_erasure_lookup(
        requests_df.select(_email_or_phone(requests_df))
    )
    assigned_df = assign_owners(materialize_identities(bookings_df)).select(
        "booking_id", "contact", "owner_id"
    )
    assigned_df = materialize(assigned_df, "owners")
    by_contact = (requested_contacts, F.col("contact"))
    owner_ids = _build_erasure_lookup(
        _flag_erased_rows(assigned_df, [by_contact])
        .where("is_erased")
        .select("owner_id")
    )
    to_erase_df = _flag_erased_rows(
        assigned_df, [by_contact, (owner_ids, F.col("owner_id"))]
    ).where("is_erased")
    contacts_df = to_erase_df.select("contact").union(
        requested_contacts.rows.select("value")
    )
    return _build_erasure_lookup(
        to_erase_df.select("booking_id")
    ), _build_erasure_lookup(contacts_df)


def _build_erasure_lookup(values_df: DataFrame) -> Lookup:
    distinct_df = (
        values_df.toDF("value").dropna().distinct().withColumn("is_listed", F.lit(True))
    )
    return Lookup(materialize(distinct_df, "erased"), ["value"])


def _flag_erased_rows(df: DataFrame, criteria: list[ErasureCriterion]) -> DataFrame:
    """Add an ``is_erased`` column that is true for rows matching any criterion."""
    id_col = "record_id" if "record_id" in df.columns else "booking_id"
    flagged_df = df.withColumn("is_erased", F.lit(False))
    for lookup, join_key in criteria:
        is_erased = (F.col("is_erased") | F.isnotnull("is_listed")).alias("is_erased")
        flagged_df = lookup.join_to(
            flagged_df.withColumn("value", join_key), id_col
        ).select(*df.columns, is_erased)
    return flagged_df


def _exclude_erased_rows(df: DataFrame, criteria: list[ErasureCriterion]) -> DataFrame:
    return _flag_erased_rows(df, criteria).where("NOT is_erased").drop("is_erased")


def _delete_erased_rows(table: Table, criteria: list[ErasureCriterion]) -> None:
    """Delete matching rows by rewriting the affected partitions, or the whole table if it is unpartitioned."""
    if not table.layout.partition_by:
        table.replace(
            _exclude_erased_rows(table.read(), criteria), table.version().marks
        )
    elif affected_partitions := table.partitions_of(
        _flag_erased_rows(table.read(), criteria).where("is_erased")
    ):
        table.replace_partitions(
            _exclude_erased_rows(table.read(affected_partitions), criteria),
            affected_partitions,
        )


def _rebuild_derived_tables(
    warehouse: Warehouse, events_df: DataFrame, stored_tables: list[str]
) -> None:
    """Rebuild every stored table derived from bookings or events."""
    built_at = get_last_build_time(warehouse)
    bookings_df = read_stored_bookings(warehouse)

    def build_kpis() -> DataFrame:
        kpis_df = executive_kpis(
            events_df, warehouse["owners"].read(), read_stored_work_orders(warehouse)
        )
        return with_run_timestamp(kpis_df, built_at, "calculated_at")

    builders: dict[str, Callable[[], DataFrame]] = {
        "boats": lambda: build_boat_dimension(bookings_df),
        "owners": lambda: build_owner_dimension(bookings_df),
        "kpis": build_kpis,
        "published_kpis": lambda: with_run_timestamp(
            kpis_from_logs(read_valid_logs(warehouse)), built_at, "calculated_at"
        ),
        "learned_owners": lambda: build_learned_owner_dimension(
            warehouse["learned_booking_owners"].read()
        ),
    }
    for name, builder in builders.items():
        if name in stored_tables:
            warehouse[name].replace(builder())
    if "owner_components" in stored_tables:
        table = warehouse["owner_components"]
        store_components(
            table, bookings_df, datetime.fromisoformat(table.version().marks["batch"])
        )
    if "owner_mrr" in stored_tables:
        recompute_owner_mrr(warehouse)
    if reports := [
        name for name in _REPORTS if STORED_REPORTS[name].table in stored_tables
    ]:
        store_reports(StoredLayers(warehouse, events_df), *reports)
    if TableExporter(warehouse).exists():
        hand_over(warehouse)
