"""Predict which active subscriptions will churn within a time horizon.

Training uses historical snapshots: subscriptions that were active one, two and three horizons before the
cutoff are labelled by their state one horizon later. No data after the cutoff leaks into the model.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideledger.functions.numbers import money_or_zero
from tideledger.functions.text import normalize_text
from tideledger.functions.times import DAY_MICROS, micros_between
from tideledger.jobs import job
from tideledger.learning.training import OddsModel
from tideledger.sources.raw import get_sync_cutoff
from tideledger.sources.scratch import materialize
from tideledger.staging.subscriptions import (
    EVENT_ORDER,
    is_active,
    get_latest_events,
    read_subscription_events,
)

TRAINING_SNAPSHOTS = 3
CHURN_FEATURES = (
    "plan",
    "last_event",
    "failed_payments",
    "downgrades",
    "events",
    "quiet_weeks",
)


def build_snapshots(events: DataFrame, snapshot_times: Sequence[datetime]) -> DataFrame:
    """Return each subscription's state and ``CHURN_FEATURES`` at each ``as_of`` time after its first event."""
    event_type = normalize_text("event_type")
    latest = F.max(F.struct(*EVENT_ORDER, "event_type", "plan_name", "mrr_amount"))
    aggregated = (
        events.where(
            F.isnotnull("sub_id")
            & (F.col("event_timestamp") < F.lit(max(snapshot_times)))
        )
        .drop("customer_email")
        .distinct()
        .withColumn("as_of", F.explode(F.lit(list(snapshot_times))))
        .where(F.col("event_timestamp") < F.col("as_of"))
        .groupBy("sub_id", "as_of")
        .agg(
            latest.alias("latest"),
            _to_capped_category(F.count_if(event_type == "payment_failed"), 3).alias(
                "failed_payments"
            ),
            _to_capped_category(F.count_if(event_type == "downgraded"), 2).alias(
                "downgrades"
            ),
            _to_capped_category(F.log2(F.count("*")), 3).alias("events"),
        )
    )
    inactive_weeks = _to_capped_category(
        micros_between("event_timestamp", "as_of") / (7 * DAY_MICROS), 6
    )
    return (
        aggregated.select("*", "latest.*")
        .withColumns(
            {
                "plan": normalize_text("plan_name"),
                "last_event": event_type,
                "quiet_weeks": inactive_weeks,
            }
        )
        .select(
            "sub_id",
            "as_of",
            "mrr_amount",
            is_active().alias("is_active"),
            *CHURN_FEATURES
        )
    )


def predict_churn(events: DataFrame, cutoff: datetime, horizon: timedelta) -> DataFrame:
    """Return the subscriptions active at the cutoff, with their plan, MRR and ``churn_probability``."""
    snapshot_times = [
        cutoff - horizon * offset for offset in range(TRAINING_SNAPSHOTS + 1)
    ]
    is_active_next = F.lead("is_active").over(
        Window.partitionBy("sub_id").orderBy("as_of")
    )
    snapshots = build_snapshots(events, snapshot_times).withColumn(
        "is_gone_next", ~is_active_next
    )
    active = materialize(snapshots.where("is_active"), "subscription-snapshots")
    model = OddsModel.fit(
        active.where(F.isnotnull("is_gone_next")),
        CHURN_FEATURES,
        "is_gone_next",
        prior_weight=5.0,
    )
    scored = model.with_probability(
        active.where(F.col("as_of") == F.lit(cutoff)), "churn_probability"
    )
    scored = scored.fillna(model.base_rate, "churn_probability")
    return scored.select("sub_id", "plan", "mrr_amount", "churn_probability")


@job
def predict_subscription_churn(
    spark: SparkSession, data_dir: str, days: int = 60
) -> DataFrame:
    """Backtest the model: predict churn as of ``days`` before the last sync and join the actual outcomes."""
    events = read_subscription_events(spark, data_dir)
    horizon = timedelta(days=days)
    predictions = predict_churn(events, get_sync_cutoff(events) - horizon, horizon)
    outcomes = get_latest_events(events).select(
        "sub_id", (~F.col("is_active")).alias("churned")
    )
    return predictions.join(outcomes, "sub_id").select(
        "sub_id", "mrr_amount", "churned", "churn_probability"
    )


@job
def revenue_at_risk(spark: SparkSession, data_dir: str, days: int = 60) -> DataFrame:
    """Forecast cancellations and lost MRR per plan as of ``days`` after the last sync."""
    events = read_subscription_events(spark, data_dir)
    predictions = predict_churn(events, get_sync_cutoff(events), timedelta(days=days))
    return predictions.groupBy("plan").agg(
        F.count("*").alias("active_subscriptions"),
        money_or_zero(F.sum("mrr_amount")).alias("active_mrr"),
        F.round(F.sum("churn_probability"), 2).alias("expected_cancellations"),
        money_or_zero(F.sum(F.col("mrr_amount") * F.col("churn_probability"))).alias(
            "expected_lost_mrr"
        ),
    )


def _to_capped_category(value: Column, max_bucket: int) -> Column:
    """Bucket a non-negative number into a string category from '0' to ``max_bucket``, capping larger values."""
    return F.least(F.floor(value), F.lit(max_bucket)).cast("string")
