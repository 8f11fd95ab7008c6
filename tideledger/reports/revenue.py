"""Recurring revenue by owner and plan, with diagnostics for revenue not matched to an owner."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideledger.entities.linked_owners import (
    build_booking_links,
    label_components,
    nullify_placeholder_contacts,
)
from tideledger.entities.owners import build_owner_dimension, materialize_identities
from tideledger.functions.numbers import money_sum
from tideledger.functions.text import normalize_text, null_if_empty, strip
from tideledger.jobs import job
from tideledger.marts.revenue import (
    UNMATCHED,
    annualized,
    revenue_by_email,
    revenue_with_owners,
)
from tideledger.operators.joins import salted_join
from tideledger.operators.reshape import union_all
from tideledger.operators.similarity import similar_texts
from tideledger.sources.scratch import materialize
from tideledger.staging.bookings import dedupe_bookings
from tideledger.staging.subscriptions import get_latest_events, read_subscription_events


def rank_owners(events: DataFrame, owners: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` owners by active MRR, with their share of total MRR (matched and unmatched)."""
    revenue = materialize(
        revenue_with_owners(events, owners).drop("email"), "owner-revenue"
    )
    total_mrr = revenue.agg(F.sum("active_mrr").cast("double")).scalar()
    order_by = (F.desc("active_mrr"), "owner_id")
    top_owners = (
        revenue.where(F.isnotnull("owner_id") & F.isnotnull("active_mrr"))
        .orderBy(*order_by)
        .limit(count)
    )
    # This unpartitioned window only processes the top owners.
    rank_window = Window.orderBy(*order_by)
    return top_owners.select(
        F.row_number().over(rank_window).alias("position"),
        "owner_id",
        "owner_name",
        "subscriptions",
        "active_mrr",
        F.try_divide(F.col("active_mrr").cast("double"), total_mrr).alias("share"),
        F.try_divide(
            F.sum("active_mrr").over(rank_window).cast("double"), total_mrr
        ).alias("running_share"),
    )


def summarize_plans(events: DataFrame) -> DataFrame:
    """Aggregate subscriptions and revenue by latest plan name, ignoring case and surrounding whitespace."""
    active_mrr = F.when(F.col("is_active"), F.col("mrr_amount"))
    plan_totals = (
        get_latest_events(events)
        .groupBy(normalize_text("plan_name").alias("plan"))
        .agg(
            F.count_if("is_active").alias("active_subscriptions"),
            F.count_if(~F.col("is_active")).alias("inactive_subscriptions"),
            money_sum(active_mrr).alias("active_mrr"),
            F.count(active_mrr).alias("priced"),
        )
    )
    avg_mrr = F.try_divide(F.col("active_mrr").cast("double"), "priced")
    return plan_totals.withColumns({"arr": annualized(), "avg_mrr": avg_mrr}).drop(
        "priced"
    )


def explain_unmatched(
    events: DataFrame, owners: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Return unmatched revenue and its ``reason`` for each trimmed billing email.

    Billing, owner and booking emails are unioned and compared in one aggregation. Owner emails are
    already trimmed, so a subscription matches if and only if an owner has its ``email_key`` and the
    billing email has no surrounding whitespace.
    """
    email_revenue = revenue_by_email(events).withColumn(
        "email_key", null_if_empty(strip("email"))
    )
    all_emails = union_all(
        [
            email_revenue.withColumn("is_padded", F.col("email") != F.col("email_key")),
            owners.select(
                F.col("owner_email").alias("email_key"), F.lit(True).alias("is_owned")
            ).dropna(),
            bookings.select(
                F.col("customer_email").alias("email_key"),
                F.lit(True).alias("is_booked"),
            ),
        ]
    )
    has_owner = F.count("is_owned") > 0
    reason = (
        F.when(F.isnull("email_key"), "NO_EMAIL")
        .when(has_owner, "PADDED")
        .when(F.count("is_booked") > 0, "LOST_IN_RESOLUTION")
        .otherwise("NEVER_BOOKED")
    )
    unmatched_sums = (
        F.when(has_owner, F.sum(F.when(F.col("is_padded"), F.col(name))))
        .otherwise(F.sum(name))
        .alias(name)
        for name in ("subscriptions", "active_mrr")
    )
    return (
        all_emails.groupBy("email_key")
        .agg(reason.alias("reason"), *unmatched_sums)
        .where("subscriptions > 0")
    )


def suggest_owners(
    unmatched: DataFrame, owners: DataFrame, threshold: float
) -> DataFrame:
    """Fuzzy match each unmatched ``email_key`` to all owner emails with trigram similarity >= ``threshold``."""
    owner_emails = owners.select("owner_email", "owner_id").dropna()
    similar_pairs = similar_texts(
        unmatched.select("email_key"), owner_emails.select("owner_email"), threshold
    )
    similar_pairs = materialize(
        similar_pairs.toDF("email_key", "owner_email", "similarity"), "similar-emails"
    )
    suggestions = salted_join(
        similar_pairs, owner_emails, ["owner_email"], "email_key", "inner"
    )
    return suggestions.select("email_key", "owner_id", "owner_email", "similarity")


def revenue_by_component(events: DataFrame, identities: DataFrame) -> DataFrame:
    """Aggregate active revenue per connected component of bookings, matching on any of its emails."""
    labeled_bookings = label_components(
        build_booking_links(nullify_placeholder_contacts(identities))
    )
    components = labeled_bookings.groupBy("component").agg(
        F.min("booking_id").alias("first"), F.count("*").alias("size")
    )
    emails = labeled_bookings.select(
        F.substr("contact_link", F.lit(2)).alias("email"), "component"
    )
    return (
        revenue_by_email(events)
        .join(emails.where(F.col("email").contains("@")).distinct(), "email", "left")
        .groupBy("component")
        .agg(
            F.sum("subscriptions").alias("subscriptions"),
            money_sum("active_mrr").alias("active_mrr"),
        )
        .join(components, "component", "left")
        .select(
            F.coalesce("first", F.lit(UNMATCHED)).alias("component_id"),
            F.coalesce("size", F.lit(0)).alias("bookings"),
            "subscriptions",
            "active_mrr",
        )
    )


@job
def top_owners_by_revenue(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the top owners by active recurring revenue, with their share of the company total."""
    owners = build_owner_dimension(dedupe_bookings(spark, data_dir))
    return rank_owners(read_subscription_events(spark, data_dir), owners, count)


@job
def revenue_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active and inactive subscription counts, MRR and ARR for each plan."""
    return summarize_plans(read_subscription_events(spark, data_dir))


@job
def unmatched_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down UNMATCHED revenue by billing email, with the reason no owner was matched."""
    bookings = _materialize_contacts(spark, data_dir)
    return explain_unmatched(
        read_subscription_events(spark, data_dir),
        build_owner_dimension(bookings),
        bookings,
    )


@job
def approx_unmatched_email_matches(
    spark: SparkSession, data_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Suggest owners for unmatched revenue by fuzzy matching billing emails to owner emails."""
    bookings = _materialize_contacts(spark, data_dir)
    owners = materialize(
        build_owner_dimension(bookings).select("owner_id", "owner_email"), "owners"
    )
    unmatched = explain_unmatched(
        read_subscription_events(spark, data_dir), owners, bookings
    )
    return suggest_owners(unmatched, owners, threshold)


@job
def revenue_by_transitive_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum active revenue per transitively linked owner, ignoring placeholder contacts to avoid false merges."""
    identities = materialize_identities(dedupe_bookings(spark, data_dir))
    return revenue_by_component(read_subscription_events(spark, data_dir), identities)


def _materialize_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the booking columns used for owner resolution, for jobs that need both owners and bookings."""
    columns = (
        "booking_id",
        "customer_full_name",
        "customer_email",
        "customer_phone",
        "hull_id",
    )
    return materialize(dedupe_bookings(spark, data_dir).select(*columns), "bookings")
