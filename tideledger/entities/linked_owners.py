"""Transitive owner resolution: connected components over shared contacts and hull-name keys.

The graph's nodes are the match keys, and each booking is an edge between its two keys. A contact
with a million bookings is therefore a single node, and bookings are never joined pairwise.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.entities.owners import hull_name_key, with_identity
from tideledger.jobs import job
from tideledger.operators.components import with_component
from tideledger.operators.joins import (
    Lookup,
    salted_join,
    with_group_aggregates,
    with_group_totals,
)
from tideledger.operators.reshape import explode_variants, union_all
from tideledger.sources.literals import create_literal_df
from tideledger.sources.raw import (
    read_raw,
    get_sync_cutoff,
    synced_before,
    synced_since,
)
from tideledger.sources.scratch import materialize
from tideledger.sources.tables import Table
from tideledger.sources.warehouse import Warehouse
from tideledger.staging.bookings import get_current_bookings, dedupe_bookings

# A contact used with more names than this is a placeholder, such as a front desk's, not a personal one.
MAX_NAMES_PER_CONTACT = 10

_RENAMES_SCHEMA = "stored_id string, old_component_id string, component_id string"


def build_booking_links(identities: DataFrame) -> DataFrame:
    """Return each ``booking_id`` with its ``contact_link`` and ``hull_link``, prefixed to avoid collisions."""
    return identities.select(
        "booking_id",
        F.concat(F.lit("c"), "contact").alias("contact_link"),
        F.concat(F.lit("h"), hull_name_key()).alias("hull_link"),
    )


def nullify_placeholder_contacts(
    identities: DataFrame, max_names: int = MAX_NAMES_PER_CONTACT
) -> DataFrame:
    """Set contacts to null if they are used with more than ``max_names`` distinct name keys."""
    name_counts = identities.groupBy("contact").agg(
        F.count_distinct("name_key").alias("names")
    )
    placeholders = Lookup(
        materialize(name_counts.where(F.col("names") > max_names), "stand-ins"),
        ["contact"],
    )
    flagged = placeholders.join_to(identities, "booking_id")
    return flagged.withColumn(
        "contact", F.when(F.isnull("names"), F.col("contact"))
    ).drop("names")


def label_components(links: DataFrame, keep_links: bool = True) -> DataFrame:
    """Materialize the output of ``build_booking_links`` and label each row with its connected ``component``.

    Each match key uses its lowest booking_id as its node id. That is much shorter than the key, and
    immediately merges the many contacts and hulls that first appear in the same booking. ``links``
    is read more than once.
    """
    for link_col, node_col in (
        ("contact_link", "contact_node"),
        ("hull_link", "hull_node"),
    ):
        links = links.withColumn("value", F.coalesce(link_col, _booking_id_link()))
        links = with_group_aggregates(
            links, "value", "booking_id", **{node_col: F.min("booking_id")}
        ).drop("value")
        links = materialize(links if keep_links else links.drop(link_col), "links")
    nodes = ("contact_node", "hull_node")
    return with_component(
        links.drop("hull_node"), "contact_node", links.select(*nodes), "booking_id"
    ).drop(*nodes)


def owner_components(links: DataFrame) -> DataFrame:
    """Add ``component_id`` (the lowest booking_id in the row's component) and ``component_size``."""
    aggregates = {"component_id": F.min("booking_id"), "component_size": F.count("*")}
    return with_group_totals(
        label_components(links), "component", "booking_id", **aggregates
    ).drop("component")


def store_components(
    table: Table, bookings: DataFrame, synced_until: datetime
) -> Table:
    """Compute the components of all bookings and overwrite the table with them."""
    batch_id = synced_until.astimezone(UTC).isoformat()
    resolved = owner_components(build_booking_links(with_identity(bookings)))
    return table.replace(
        _build_table_rows(
            resolved, create_literal_df(table.spark, [], _RENAMES_SCHEMA), batch_id
        ),
        {"batch": batch_id},
    )


def add_to_components(
    table: Table, bookings: DataFrame, synced_until: datetime
) -> Table:
    """Add a batch's new bookings to the stored components, merging any components they connect.

    Each booking is written once, with its component id at that time (``stored_id``). A second, small
    partition maps stored ids that have since been merged or renamed to their current ids. Only the new
    bookings and the affected components, each contracted to one node, are resolved. ``synced_until``
    identifies the batch, which makes reapplying it idempotent.
    """
    if not table.exists():
        return store_components(table, bookings, synced_until)
    batch_id = synced_until.astimezone(UTC).isoformat()
    links = materialize(build_booking_links(with_identity(bookings)), "batch-links")
    affected = materialize(
        _find_affected_components(table, links), "touched-components"
    )
    new_links = materialize(
        links.join(affected, _booking_id_link() == F.col("link"), "left_anti"),
        "new-links",
    )
    if table.version().marks.get("batch") == batch_id and new_links.isEmpty():
        return table
    # Links only match within the same column, so a component's own node must appear in both.
    link = F.col("link")
    node = F.concat(F.lit("s"), "before")
    is_hull = link.startswith("h")
    edge = {
        "contact_link": F.when(is_hull, node).otherwise(link),
        "hull_link": F.when(is_hull, link).otherwise(node),
    }
    edges = explode_variants(edge, {"contact_link": node, "hull_link": node})
    contracted = affected.select(F.col("before").alias("booking_id"), edges, "before")
    resolved = materialize(
        owner_components(union_all([new_links, contracted])), "merged-components"
    )
    merges = (
        resolved.where(F.col("before") != F.col("component_id"))
        .select("before", "component_id")
        .distinct()
    )
    rows = _build_table_rows(
        resolved.where(F.isnull("before")),
        _apply_merges_to_renames(table, merges),
        batch_id,
    )
    return table.replace_partitions(rows, ["renames"], {"batch": batch_id})


def read_components(table: Table) -> DataFrame:
    """Return each booking's ``component_id`` and its ``old_component_id`` from before the last batch, if any."""
    bookings = Lookup(_read_renames(table), ["stored_id"]).join_to(
        _read_stored_bookings(table), "booking_id"
    )
    from_earlier_batch = F.col("batch") != table.version().marks["batch"]
    return bookings.select(
        "booking_id",
        F.when(from_earlier_batch, F.coalesce("old_component_id", "stored_id")).alias(
            "old_component_id"
        ),
        F.coalesce("component_id", "stored_id").alias("component_id"),
    )


@job
def resolve_owners_transitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's owner component, identified by its lowest booking_id, and the component size."""
    links = build_booking_links(with_identity(dedupe_bookings(spark, data_dir)))
    return owner_components(links).select(
        "booking_id", "component_id", "component_size"
    )


@job
def extend_owner_components(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, days: int = 30
) -> DataFrame:
    """Initialize the components as of ``days`` days ago if needed, then add later bookings incrementally."""
    raw = read_raw(spark, data_dir, "raw_bookings")
    synced_until = get_sync_cutoff(raw)
    cutoff = synced_until - timedelta(days=days)
    table = Warehouse(spark, warehouse_dir)["owner_components"]
    if not table.exists():
        store_components(
            table, get_current_bookings(synced_before(raw, cutoff)), cutoff
        )
    batch_start = min(cutoff, datetime.fromisoformat(table.version().marks["batch"]))
    return read_components(
        add_to_components(
            table, get_current_bookings(synced_since(raw, batch_start)), synced_until
        )
    )


def _booking_id_link() -> Column:
    return F.concat(F.lit("b"), "booking_id")


def _build_table_rows(
    new_bookings: DataFrame, renames: DataFrame, batch_id: str
) -> DataFrame:
    bookings = new_bookings.select(
        "booking_id",
        "contact_link",
        "hull_link",
        F.col("component_id").alias("stored_id"),
    )
    bookings = bookings.withColumns(
        {"batch": F.lit(batch_id), "kind": F.lit("bookings")}
    )
    return union_all([bookings, renames.withColumn("kind", F.lit("renames"))])


def _read_stored_bookings(table: Table) -> DataFrame:
    return table.read(["bookings"]).drop("old_component_id", "component_id")


def _read_renames(table: Table) -> DataFrame:
    return table.read(["renames"]).select(
        "stored_id", "old_component_id", "component_id"
    )


def _find_affected_components(table: Table, links: DataFrame) -> DataFrame:
    """Return each already stored id, contact and hull ``link`` in the batch, with its prior component as ``before``."""
    link = F.explode(
        F.array_compact(F.array(_booking_id_link(), "contact_link", "hull_link"))
    ).alias("link")
    stored_links = _read_stored_bookings(table).select("booking_id", "stored_id", link)
    matched_links = Lookup(links.select(link).distinct(), ["link"]).join_to(
        stored_links, "booking_id", "left_semi"
    )
    matched_links = materialize(
        matched_links.select("link", "stored_id").distinct(), "touched-links"
    )
    remapped = salted_join(matched_links, _read_renames(table), ["stored_id"], "link")
    return remapped.select(
        "link", F.coalesce("component_id", "stored_id").alias("before")
    ).distinct()


def _apply_merges_to_renames(table: Table, merges: DataFrame) -> DataFrame:
    """Return the stored id mapping after merging each ``before`` component into its ``component_id``."""
    existing_renames = _read_renames(table).select(
        "stored_id", F.col("component_id").alias("before")
    )
    remapped = salted_join(existing_renames, merges, ["before"], "stored_id")
    return union_all(
        [remapped, merges.withColumn("stored_id", F.col("before"))]
    ).select(
        "stored_id",
        F.col("before").alias("old_component_id"),
        F.coalesce("component_id", "before").alias("component_id"),
    )
