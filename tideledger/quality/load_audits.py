"""Audit the data lost to the load rules: dropped rows, ignored corrections and missed updates."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.functions.numbers import MONEY, integer_divide
from tideledger.functions.times import DAY_MICROS, micros_between, utc_day
from tideledger.jobs import job
from tideledger.operators.ranking import best_per_key
from tideledger.operators.reshape import explode_variants, union_all
from tideledger.operators.series import with_running_total
from tideledger.sources.raw import RawLogs, read_raw, get_sync_cutoff
from tideledger.staging.bookings import cleaned_values, get_first_versions
from tideledger.staging.incremental import (
    LOOKBACK,
    get_final_run_times,
    within_lookback,
)
from tideledger.staging.subscriptions import get_latest_events
from tideledger.staging.versions import SYNC_ORDER, newest_first
from tideledger.staging.work_orders import (
    clean_work_orders,
    get_latest_reports,
    read_work_orders,
)


def reconcile_row_counts(
    log_df: DataFrame, deduped_df: DataFrame, key: str
) -> DataFrame:
    """Break down each sync day's raw row count into duplicate, retained, null-key and superseded rows."""
    synced_day = utc_day("synced_at").alias("synced_day")
    records_df = log_df.groupBy(
        synced_day, "record_id", F.isnull(key).alias("has_no_id")
    ).agg(F.count("*").alias("rows"))
    raw_counts_df = records_df.groupBy("synced_day").agg(
        F.sum("rows").alias("raw_rows"),
        F.count("*").alias("records"),
        F.count_if("has_no_id").alias("no_id"),
    )
    deduped_counts_df = deduped_df.groupBy(synced_day).agg(
        F.count("*").alias("kept"), F.count_if(F.isnull(key)).alias("kept_no_id")
    )
    dropped_null_keys = F.col("no_id") - F.col("kept_no_id")
    return (
        raw_counts_df.join(deduped_counts_df, "synced_day", "left")
        .fillna(0)
        .select(
            "synced_day",
            "raw_rows",
            (F.col("raw_rows") - F.col("records")).alias("copy_rows"),
            F.col("kept").alias("kept_rows"),
            dropped_null_keys.alias("no_id_rows"),
            (F.col("records") - F.col("kept") - dropped_null_keys).alias(
                "replaced_rows"
            ),
        )
    )


def find_ignored_corrections(raw_df: DataFrame) -> DataFrame:
    """Return the cleaned values that differ between each booking's first (retained) and latest versions."""
    version = F.struct(
        *SYNC_ORDER,
        *(name for name in raw_df.columns if name not in (*SYNC_ORDER, "booking_id"))
    )
    corrected_df = (
        raw_df.where(F.isnotnull("booking_id"))
        .groupBy("booking_id")
        .agg(F.min(version).alias("kept"), F.max(version).alias("newest"))
        .where(F.col("kept.record_id") != F.col("newest.record_id"))
    )

    def get_cleaned_strings(version_col: str) -> dict[str, Column]:
        values = cleaned_values(F.col(version_col).getField)
        return values | {"slip_fee": values["slip_fee"].cast(MONEY).cast("string")}

    first_values = get_cleaned_strings("kept")
    latest_values = get_cleaned_strings("newest")
    variants = (
        {
            "column_name": name,
            "kept_value": first_values[name],
            "newest_value": latest_values[name],
        }
        for name in first_values
    )
    comparison_df = corrected_df.select(
        F.col("booking_id").cast("string"),
        explode_variants(*variants),
        F.col("newest.synced_at").alias("newest_synced_at"),
    )
    return comparison_df.where(~F.col("kept_value").eqNullSafe(F.col("newest_value")))


def find_missed_reports(
    raw_df: DataFrame, run_times: Sequence[datetime], lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Find orders that merges at ``run_times`` (ascending) would leave MISSING or STALE, without running the merges.

    A report is loaded if it is the latest for its order at the next run, and that run is either the initial
    load or has the order in its lookback window. Later windows start later, so they cannot pick it up.
    """
    next_run = F.coalesce(
        *(F.when(F.col("synced_at") < F.lit(time), F.lit(time)) for time in run_times)
    )
    reports_df = raw_df.where(F.isnotnull("work_order_id")).withColumn(
        "next_run", next_run
    )
    candidates_df = clean_work_orders(
        best_per_key(reports_df, ["work_order_id", "next_run"], newest_first())
    )
    is_loaded = (F.col("next_run") == F.lit(run_times[0])) | within_lookback(
        "next_run", lookback
    )
    report = F.struct(*SYNC_ORDER, "status", "created_at_utc")
    return (
        candidates_df.groupBy("work_order_id")
        .agg(
            F.max(F.when(is_loaded, report)).alias("stored"),
            F.max(report).alias("latest"),
        )
        .where(~F.col("stored.record_id").eqNullSafe(F.col("latest.record_id")))
        .select(
            "work_order_id",
            F.when(F.isnull("stored"), "MISSING").otherwise("STALE").alias("problem"),
            F.col("stored.record_id").alias("stored_record_id"),
            F.col("stored.status").alias("stored_status"),
            F.col("latest.record_id").alias("latest_record_id"),
            F.col("latest.status").alias("latest_status"),
            "latest.created_at_utc",
        )
    )


def arrival_lags(orders_df: DataFrame) -> DataFrame:
    """Count orders by the lag from creation to the arrival of their latest report, rounded up to whole days."""
    lag_days = integer_divide(
        micros_between("created_at_utc", "synced_at") + (DAY_MICROS - 1), DAY_MICROS
    )
    lag_counts_df = (
        orders_df.select(lag_days.alias("lag"))
        .groupBy(F.greatest("lag", F.lit(0)).alias("lag_days"))
        .agg(F.count("lag").alias("orders"))
        .where(F.col("orders") > 0)
    )
    covered_share = F.col("running_total") / F.col("group_total")
    cumulative_df = with_running_total(lag_counts_df, [], "lag_days", "orders")
    return cumulative_df.select(
        "lag_days", "orders", covered_share.alias("covered_share")
    )


@job
def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and deduplicated row counts for each source and sync day."""
    logs = RawLogs.read(spark, data_dir)
    reconciliations = {
        "bookings": reconcile_row_counts(
            logs.bookings, get_first_versions(logs.bookings), "booking_id"
        ),
        "work_orders": reconcile_row_counts(
            logs.work_orders, get_latest_reports(logs.work_orders), "work_order_id"
        ),
        "subscriptions": reconcile_row_counts(
            logs.subscriptions, get_latest_events(logs.subscriptions), "sub_id"
        ),
    }
    return union_all(
        df.select(F.lit(source).alias("source"), "*")
        for source, df in reconciliations.items()
    )


@job
def ignored_booking_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report booking corrections that the insert-only load ignores, one row per changed column."""
    return find_ignored_corrections(read_raw(spark, data_dir, "raw_bookings"))


@job
def lookback_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report work orders that differ between the incremental load and a full refresh."""
    raw_df = read_raw(spark, data_dir, "raw_work_orders")
    return find_missed_reports(raw_df, get_final_run_times(get_sync_cutoff(raw_df)))


@job
def work_order_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of orders that each lookback window length would capture in their final state."""
    return arrival_lags(read_work_orders(spark, data_dir))
