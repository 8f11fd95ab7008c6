"""Derive each subscription's current state from its latest event."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.jobs import job
from tideledger.operators.ranking import Deduplicator, best_per_key
from tideledger.sources.raw import read_raw
from tideledger.staging.versions import SYNC_ORDER

# Event types that end a subscription. Values are lowercased but not trimmed before comparison.
ENDING_EVENTS = ("canceled", "cancelled", "churn", "churned")
# Events are ordered by event time; a null timestamp sorts as the oldest.
EVENT_ORDER = ("event_timestamp", *SYNC_ORDER)


def is_active() -> Column:
    """Return whether the subscription is active after an event; false if the event type is null."""
    return F.coalesce(~F.lower("event_type").isin(*ENDING_EVENTS), F.lit(False))


def get_latest_events(
    events: DataFrame,
    per: Sequence[str] = ("sub_id",),
    choose: Deduplicator = best_per_key,
) -> DataFrame:
    """Return the latest event for each subscription, with ``is_active``. Null ids are grouped as one subscription."""
    latest = choose(events, per, [F.desc(name) for name in EVENT_ORDER])
    return latest.withColumn("is_active", is_active())


def active_subscriptions(
    events: DataFrame, choose: Deduplicator = best_per_key
) -> DataFrame:
    """Return the latest event for each active subscription."""
    return get_latest_events(events, choose=choose).where("is_active")


def read_subscription_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "raw_subscription_events")


@job
def latest_subscription_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event log to the latest event per subscription, with an ``is_active`` flag."""
    return get_latest_events(read_subscription_events(spark, data_dir)).select(
        "sub_id",
        "record_id",
        "customer_email",
        "plan_name",
        "mrr_amount",
        "event_type",
        "event_timestamp",
        "is_active",
    )
