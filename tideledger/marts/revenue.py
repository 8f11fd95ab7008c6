"""Recurring revenue from active subscriptions, attributed to owners by billing email."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.entities.owners import build_owner_dimension
from tideledger.functions.numbers import MONEY, money_sum
from tideledger.jobs import job
from tideledger.marts.metrics import Metric, unpivot_metrics, aggregate_by_dimension
from tideledger.operators.joins import salted_join
from tideledger.sources.scratch import materialize
from tideledger.staging.bookings import dedupe_bookings
from tideledger.staging.subscriptions import (
    active_subscriptions,
    read_subscription_events,
)

UNMATCHED = "UNMATCHED"


def annualized(mrr_col: str = "active_mrr") -> Column:
    """Convert monthly recurring revenue (MRR) to annual recurring revenue (ARR)."""
    return (F.col(mrr_col) * 12).cast(MONEY)


def billing_email() -> Column:
    """Return the subscription email as the owner join key: lowercased, but not trimmed."""
    return F.lower("customer_email").alias("email")


def owners_by_email(owners: DataFrame) -> DataFrame:
    """Return ``email``, ``owner_id`` and ``owner_name`` for owners with an email. Emails are unique."""
    with_email = owners.where(F.isnotnull("owner_email"))
    return with_email.select(
        F.lower("owner_email").alias("email"), "owner_id", "owner_name"
    )


def revenue_by_email(events: DataFrame) -> DataFrame:
    """Aggregate the active ``subscriptions`` count and ``active_mrr`` per billing ``email``.

    Aggregating before any join avoids skew: a fleet that pays for a third of all subscriptions becomes one row.
    """
    by_email = active_subscriptions(events).groupBy(billing_email())
    return by_email.agg(
        F.count("*").alias("subscriptions"), money_sum("mrr_amount").alias("active_mrr")
    )


def revenue_with_owners(events: DataFrame, owners: DataFrame) -> DataFrame:
    """Left join ``revenue_by_email`` to owners on email. Each owner has at most one row."""
    return revenue_by_email(events).join(owners_by_email(owners), "email", "left")


def attribute_subscriptions(events: DataFrame, owners: DataFrame) -> DataFrame:
    """Left join active subscriptions to their owners, without dropping or duplicating any subscription."""
    output_cols = ("sub_id", "customer_email", "plan_name", "mrr_amount")
    active = materialize(
        active_subscriptions(events).select(*output_cols, billing_email()),
        "subscriptions",
    )
    attributed = salted_join(active, owners_by_email(owners), ["email"], "sub_id")
    return attributed.select(*output_cols, "owner_id", "owner_name")


def revenue_metric_rows(events: DataFrame, owners: DataFrame) -> DataFrame:
    """Compute ACTIVE_MRR and ARR for the company, each paying owner and 'UNMATCHED'."""
    owner = F.coalesce("owner_id", F.lit(UNMATCHED)).alias("owner")
    totals = aggregate_by_dimension(
        revenue_with_owners(events, owners).select(owner, "active_mrr"),
        "OWNER",
        "owner",
    )
    mrr_metric = Metric("REVENUE", "ACTIVE_MRR", "USD", F.col("active_mrr"))
    return unpivot_metrics(
        totals, [mrr_metric, Metric("REVENUE", "ARR", "USD", annualized())]
    )


@job
def attribute_active_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each active subscription to its resolved owner, keeping unmatched subscriptions."""
    owners = build_owner_dimension(dedupe_bookings(spark, data_dir))
    return attribute_subscriptions(read_subscription_events(spark, data_dir), owners)


@job
def revenue_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and annual recurring revenue, company-wide and per owner, as metric rows."""
    owners = build_owner_dimension(dedupe_bookings(spark, data_dir))
    return revenue_metric_rows(read_subscription_events(spark, data_dir), owners)
