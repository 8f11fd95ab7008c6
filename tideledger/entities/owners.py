"""Rule-based owner resolution.

Bookings that share an email or a phone belong to one owner, keyed by their lowest booking_id. A
booking with no shared contact falls back to its hull id and name. Matching is not transitive;
see ``linked_owners`` for transitive resolution.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.entities.boats import name_sort_key
from tideledger.functions.identity import name_key
from tideledger.functions.text import null_if_empty
from tideledger.jobs import job
from tideledger.operators.joins import salted_join
from tideledger.sources.raw import read_raw, get_sync_cutoff, synced_before
from tideledger.sources.scratch import materialize
from tideledger.sources.warehouse import Warehouse
from tideledger.staging.bookings import get_current_bookings, dedupe_bookings


def with_identity(bookings: DataFrame) -> DataFrame:
    """Add the match keys to cleaned bookings: ``contact`` (email, falling back to phone) and ``name_key``."""
    contact = F.coalesce("customer_email", null_if_empty("customer_phone"))
    return bookings.withColumns(
        {"contact": contact, "name_key": name_key("customer_full_name")}
    )


def materialize_identities(bookings: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize each booking's match keys and ``extra_cols`` for jobs that read them more than once."""
    identities = with_identity(bookings).select(
        "booking_id", "contact", "name_key", "hull_id", *extra_cols
    )
    return materialize(identities, "identities")


def contact_type(contact: str = "contact") -> Column:
    """Classify a normalized, non-null contact as EMAIL or PHONE."""
    return F.when(F.col(contact).contains("@"), "EMAIL").otherwise("PHONE")


def hull_name_key() -> Column:
    """Concatenate hull id and name key into a composite key; null if either is null."""
    return F.concat("hull_id", F.lit("|"), "name_key")


def assign_owners(identities: DataFrame) -> DataFrame:
    """Add each booking's ``match_rule``, ``owner_key`` and ``owner_id``."""
    shared_contacts = (
        identities.groupBy("contact")
        .agg(F.min("booking_id").alias("first_booking"), F.count("*").alias("bookings"))
        .where(F.col("bookings") > 1)
        .drop("bookings")
    )
    match_rule = (
        F.when(F.isnotnull("first_booking"), contact_type())
        .when(hull_name_key().isNotNull(), "HULL_NAME")
        .otherwise("NONE")
    )
    owner_key = F.coalesce("first_booking", hull_name_key())
    return (
        salted_join(identities, shared_contacts, ["contact"], "booking_id")
        .withColumns(
            {
                "match_rule": match_rule,
                "owner_key": owner_key,
                "owner_id": F.md5(owner_key),
            }
        )
        .drop("first_booking")
    )


def build_owner_dimension(bookings: DataFrame) -> DataFrame:
    """Build the owner dimension with each owner's longest name and maximum email, phone and hull id.

    Uses two aggregations and no join. The first groups by contact. A contact used only once keeps
    its booking's values, which the second then merges by hull id and name.
    """
    candidates = with_identity(bookings).select(
        "booking_id",
        "contact",
        hull_name_key().alias("fallback"),
        name_sort_key("customer_full_name").alias("candidate"),
        F.col("customer_email").alias("owner_email"),
        null_if_empty("customer_phone").alias("owner_phone"),
        "hull_id",
    )
    max_cols = ("owner_email", "owner_phone", "hull_id")
    aggregates = [
        F.min("candidate").alias("candidate"),
        *(F.max(name).alias(name) for name in max_cols),
    ]
    owner_key = F.when(F.count("contact") > 1, F.min("booking_id")).otherwise(
        F.min("fallback")
    )
    return (
        candidates.groupBy(
            "contact",
            F.when(F.isnull("contact"), F.col("fallback")).alias("without_contact"),
        )
        .agg(owner_key.alias("owner_key"), *aggregates)
        .where(F.isnotnull("owner_key"))
        .groupBy("owner_key")
        .agg(*aggregates)
        .select(
            F.md5("owner_key").alias("owner_id"),
            F.col("candidate.name").alias("owner_name"),
            *max_cols
        )
    )


def find_owner_id_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the old and new owner id pairs for bookings whose owner changed between two builds.

    Both inputs must have ``booking_id`` and ``owner_id``, and ``new`` must contain every booking in ``old``.
    """
    old_ids = old.select("booking_id", F.col("owner_id").alias("old_owner_id"))
    new_ids = materialize(
        new.select("booking_id", F.col("owner_id").alias("new_owner_id")), "owner-ids"
    )
    changes = (
        old_ids.join(new_ids, "booking_id")
        .where(~F.col("old_owner_id").eqNullSafe(F.col("new_owner_id")))
        .groupBy("old_owner_id", "new_owner_id")
        .agg(F.count("*").alias("bookings"))
    )
    active_ids = new_ids.select(
        F.col("new_owner_id").alias("old_owner_id"), F.lit(True).alias("in_use")
    ).distinct()
    flagged = salted_join(
        materialize(changes, "owner-moves"),
        active_ids,
        ["old_owner_id"],
        "new_owner_id",
    )
    return flagged.select(
        *changes.columns, F.isnotnull("in_use").alias("old_id_survives")
    )


@job
def assign_booking_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's owner and match rule: EMAIL, PHONE, HULL_NAME or NONE."""
    assigned = assign_owners(materialize_identities(dedupe_bookings(spark, data_dir)))
    return assigned.select(
        "booking_id", "contact", "name_key", "match_rule", "owner_key", "owner_id"
    )


@job
def build_owners(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the owner table from the current bookings."""
    owners = build_owner_dimension(dedupe_bookings(spark, data_dir))
    return Warehouse(spark, warehouse_dir)["owners"].replace(owners).read()


@job
def owner_id_changes(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Return the owner id changes caused by bookings synced in the last ``days`` days."""
    raw = read_raw(spark, data_dir, "raw_bookings")
    identities = materialize_identities(get_current_bookings(raw), "synced_at")
    # A booking's first version is immutable, so the previous build's bookings are a subset of the current ones.
    previous_identities = synced_before(
        identities, get_sync_cutoff(raw) - timedelta(days=days)
    )
    return find_owner_id_changes(
        assign_owners(previous_identities), assign_owners(identities)
    )
