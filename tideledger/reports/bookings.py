"""Booking reports by owner, marina and boat."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideledger.entities.boats import MIN_HULL_LENGTH, boat_id, name_sort_key
from tideledger.entities.linked_owners import nullify_placeholder_contacts
from tideledger.entities.owners import (
    assign_owners,
    materialize_identities,
    with_identity,
)
from tideledger.functions.identity import name_words
from tideledger.functions.numbers import MONEY, money_or_zero, money_sum
from tideledger.functions.text import null_if_empty
from tideledger.functions.times import utc_day
from tideledger.jobs import job
from tideledger.marts.facts import booking_facts
from tideledger.marts.revenue import revenue_by_email
from tideledger.operators.reshape import explode_variants, union_all
from tideledger.sources.literals import create_literal_df
from tideledger.sources.scratch import materialize
from tideledger.staging.bookings import dedupe_bookings
from tideledger.staging.subscriptions import read_subscription_events


def summarize_owners(identities: DataFrame, events: DataFrame) -> DataFrame:
    """Summarize bookings and subscriptions per owner, aggregating each separately to avoid join fan-out."""
    return summarize_assigned_owners(assign_owners(identities), events)


def summarize_assigned_owners(
    assigned_bookings: DataFrame, events: DataFrame
) -> DataFrame:
    """Like ``summarize_owners``, but for bookings with owners already assigned."""
    booking_totals = (
        assigned_bookings.groupBy("owner_key")
        .agg(
            F.min(name_sort_key("customer_full_name"))["name"].alias("owner_name"),
            F.max("customer_email").alias("owner_email"),
            F.count("*").alias("bookings"),
            F.count_distinct(null_if_empty("hull_id")).alias("boats"),
            F.count_distinct(null_if_empty("marina_code")).alias("marinas"),
            money_or_zero(money_sum(F.col("slip_fee").cast(MONEY))).alias("slip_fees"),
        )
        .where(F.isnotnull("owner_key"))
        .withColumn("owner_id", F.md5("owner_key"))
    )
    # Use owner_id as the join key when the email is null, so null keys don't all shuffle to one partition.
    join_condition = (
        F.coalesce("owner_email", "owner_id") == F.col("email")
    ) & F.isnotnull("owner_email")
    return booking_totals.join(revenue_by_email(events), join_condition, "left").select(
        "owner_id",
        "owner_name",
        "bookings",
        "boats",
        "marinas",
        "slip_fees",
        F.coalesce("subscriptions", F.lit(0)).alias("active_subscriptions"),
        money_or_zero("active_mrr").alias("active_mrr"),
    )


def summarize_marinas(facts: DataFrame) -> DataFrame:
    """Aggregate booking facts per marina and company-wide. The company row is present even for empty input."""
    grouping_sets = explode_variants(
        {"level": "MARINA", "marina_code": F.col("marina_code")},
        {"level": "COMPANY", "marina_code": None},
    )
    expanded_facts = facts.select(
        grouping_sets, "owner_id", "boat_id", F.col("slip_fee").cast(MONEY)
    )
    company_placeholder = create_literal_df(
        facts.sparkSession, [("COMPANY",)], "level string"
    )
    return (
        union_all([expanded_facts.withColumn("booking", F.lit(1)), company_placeholder])
        .groupBy("level", "marina_code")
        .agg(
            F.count("booking").alias("bookings"),
            F.count_distinct("owner_id").alias("owners"),
            F.count_distinct("boat_id").alias("boats"),
            money_sum("slip_fee").alias("total_fees"),
            F.try_divide(F.sum("slip_fee").cast("double"), F.count("slip_fee")).alias(
                "avg_fee"
            ),
        )
    )


def ownership_periods(identities: DataFrame) -> DataFrame:
    """Return each boat's ownership periods, labeled with the most complete name from the period's first day.

    Ownership changes on a day if none of the boat's previous customers book it on or after that day.
    Customers are matched on any name token, their initial plus a surname prefix or suffix, or a
    non-placeholder contact. This keeps typos, 'Last, First' ordering and alternating customers
    from counting as a sale. Bookings without a name are excluded.
    """
    name_tokens = F.col("name")
    initial = F.left(F.get(name_tokens, 0), F.lit(1))
    surname = F.try_element_at(name_tokens, F.lit(-1))
    affix_keys = (
        F.concat(initial, F.lit(tag), extract_affix(surname, F.lit(3)))
        for tag, extract_affix in (("<", F.left), (">", F.right))
    )
    match_keys = F.concat(
        F.filter(name_tokens, lambda token: F.length(token) > 1),
        F.array_compact(F.array("contact", *affix_keys)),
    )
    observation = F.struct(
        utc_day("synced_at").alias("day"),
        name_sort_key("customer_full_name").alias("candidate"),
    )
    # Aggregate to one row per boat and day, so each window partition is bounded by the number of days.
    activity_intervals = (
        nullify_placeholder_contacts(identities)
        .where(F.length("hull_id") >= MIN_HULL_LENGTH)
        .withColumn("name", name_words("customer_full_name"))
        .select(
            "hull_id",
            observation.alias("sighting"),
            F.explode(F.when(F.size(name_tokens) > 0, match_keys)).alias("clue"),
        )
        .groupBy("hull_id", "clue")
        .agg(F.min("sighting").alias("first"), F.max("sighting.day").alias("last_day"))
        .groupBy("hull_id", F.col("first.day").alias("day"))
        .agg(
            F.min("first.candidate").alias("candidate"),
            F.max("last_day").alias("last_day"),
        )
    )
    boat_window = Window.partitionBy("hull_id").orderBy("day")
    prior_last_seen = F.max("last_day").over(
        boat_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    period_starts = activity_intervals.withColumn("until", prior_last_seen).where(
        "until IS NULL OR until < day"
    )
    return period_starts.select(
        boat_id().alias("boat_id"),
        "hull_id",
        F.row_number().over(boat_window).cast("bigint").alias("period_no"),
        F.col("candidate.name").alias("owner_name"),
        F.col("day").alias("valid_from"),
        F.lead("day").over(boat_window).alias("valid_to"),
    )


@job
def boat_ownership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each boat's owners with their effective dates. Multiple periods indicate an ownership change."""
    return ownership_periods(
        materialize_identities(
            dedupe_bookings(spark, data_dir), "customer_full_name", "synced_at"
        )
    )


@job
def owner_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per owner with bookings, boats, marinas, slip fees and active recurring revenue."""
    identities = materialize(
        with_identity(dedupe_bookings(spark, data_dir)).drop("boat_name"), "bookings"
    )
    return summarize_owners(identities, read_subscription_events(spark, data_dir))


@job
def marina_fee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bookings, distinct owners and boats, and slip fees per marina and company-wide."""
    identities = materialize_identities(
        dedupe_bookings(spark, data_dir), "marina_code", "slip_fee", "synced_at"
    )
    return summarize_marinas(booking_facts(identities))
