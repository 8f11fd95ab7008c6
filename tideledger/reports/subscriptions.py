"""Recurring revenue over time.

Instead of expanding subscriptions to one row per month, each month with events produces a delta
from the subscription's previous state. Running sums of those deltas give the month-end totals.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideledger.functions.numbers import MONEY, money_or_zero
from tideledger.functions.times import epoch_month, month_start
from tideledger.jobs import job
from tideledger.operators.series import fill_gaps
from tideledger.staging.subscriptions import get_latest_events, read_subscription_events


def month_end_states(events: DataFrame) -> DataFrame:
    """Return the month-end state and previous state for each subscription and month with events.

    ``active`` is 0 or 1, and ``mrr`` is the month-end MRR (0 if inactive). Events are deduplicated
    first, so the window processes one row per subscription and month regardless of event volume.
    """
    dated_events = events.where(F.isnotnull("event_timestamp")).withColumn(
        "month", epoch_month("event_timestamp")
    )
    active = F.col("is_active").cast("int")
    mrr = F.coalesce(F.when(F.col("is_active"), F.col("mrr_amount")), F.lit(0))
    subscription_window = Window.partitionBy("sub_id").orderBy("month")
    return get_latest_events(dated_events, per=["sub_id", "month"]).select(
        "month",
        F.first("month").over(subscription_window).alias("cohort"),
        active.alias("active"),
        mrr.alias("mrr"),
        F.lag(active, default=0).over(subscription_window).alias("active_before"),
        F.lag(mrr, default=0).over(subscription_window).alias("mrr_before"),
    )


def mrr_movements(events: DataFrame) -> DataFrame:
    """Compute opening, started, expansion, contraction, ended and closing MRR per calendar month."""

    def sum_for_transition(from_state: int, to_state: int, amount: Column) -> Column:
        matches_transition = (F.col("active_before") == from_state) & (
            F.col("active") == to_state
        )
        return money_or_zero(F.sum(F.when(matches_transition, amount)))

    mrr_delta = F.col("mrr") - F.col("mrr_before")
    movements = {
        "started_mrr": sum_for_transition(0, 1, F.col("mrr")),
        "expansion_mrr": sum_for_transition(1, 1, F.greatest(mrr_delta, F.lit(0))),
        "contraction_mrr": sum_for_transition(1, 1, F.greatest(-mrr_delta, F.lit(0))),
        "ended_mrr": sum_for_transition(1, 0, F.col("mrr_before")),
    }
    monthly_changes = (
        month_end_states(events)
        .groupBy("month")
        .agg(
            *_net_changes(), *(amount.alias(name) for name, amount in movements.items())
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    cumulative_window = Window.orderBy("month")
    return fill_gaps(monthly_changes, [], "month").select(
        month_start("month").alias("month"),
        F.sum("active_change").over(cumulative_window).alias("active_subscriptions"),
        money_or_zero(
            F.sum("mrr_change").over(
                cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("opening_mrr"),
        *movements,
        F.sum("mrr_change").over(cumulative_window).cast(MONEY).alias("closing_mrr"),
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute monthly active subscriptions, MRR and retention for each cohort (month of first event)."""
    cohort_changes = (
        month_end_states(events.where(F.isnotnull("sub_id")))
        .groupBy("cohort", "month")
        .agg(
            *_net_changes(),
            F.count_if(F.col("month") == F.col("cohort")).alias("joined"),
        )
    )
    last_month = (
        events.where(F.isnotnull("sub_id"))
        .agg(epoch_month(F.max("event_timestamp")))
        .scalar()
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("month")
    cohort_size = F.sum("joined").over(cumulative_window)
    active_count = F.sum("active_change").over(cumulative_window)
    return fill_gaps(cohort_changes, ["cohort"], "month", last=last_month).select(
        month_start("cohort").alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        cohort_size.alias("cohort_size"),
        active_count.alias("active_subscriptions"),
        F.sum("mrr_change").over(cumulative_window).cast(MONEY).alias("active_mrr"),
        (active_count / cohort_size).alias("retention"),
    )


@job
def month_end_mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end MRR, with each month's change split into starts, expansion, contraction and churn."""
    return mrr_movements(read_subscription_events(spark, data_dir))


@job
def subscription_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active subscription counts and MRR over time for each monthly signup cohort."""
    return cohort_retention(read_subscription_events(spark, data_dir))


def _net_changes() -> list[Column]:
    return [
        F.sum(F.col(name) - F.col(f"{name}_before")).alias(f"{name}_change")
        for name in ("active", "mrr")
    ]
