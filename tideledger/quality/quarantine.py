"""Quarantine records that would fail data quality checks so that valid records can still be processed.

Validation runs after deduplication, with no fallback to another version if the selected one is
quarantined. Records keep their raw values so they can be corrected. Each source is written once,
partitioned by ``verdict``, so every validated record lands in exactly one partition.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.jobs import job
from tideledger.operators.concurrency import run_concurrently
from tideledger.operators.ranking import Deduplicator, best_in_files, best_per_key
from tideledger.operators.reshape import union_all
from tideledger.quality.rules import (
    REQUIRED_IN_BOOKINGS,
    REQUIRED_IN_WORK_ORDERS,
    has_invalid_status,
    timestamp_error_reason,
)
from tideledger.sources.raw import RawLogs
from tideledger.sources.warehouse import Warehouse
from tideledger.staging.bookings import clean_bookings
from tideledger.staging.subscriptions import active_subscriptions
from tideledger.staging.versions import SYNC_ORDER, newest_first
from tideledger.staging.work_orders import clean_work_orders

VALIDATED_SOURCES = ("bookings", "work_orders", "subscriptions")
CLEAN, QUARANTINED = "clean", "quarantined"


def validate_booking_records(
    raw_df: DataFrame, deduplicate: Deduplicator = best_per_key
) -> DataFrame:
    """Validate the first version of each booking, plus every record with a null ID."""
    violations = {name: F.isnull(name) for name in REQUIRED_IN_BOOKINGS}
    return _apply_validation_rules(
        _candidates(raw_df, "booking_id", list(SYNC_ORDER), deduplicate),
        clean_bookings,
        violations,
    )


def validate_work_order_records(
    raw_df: DataFrame, deduplicate: Deduplicator = best_per_key
) -> DataFrame:
    """Validate the latest report for each work order, plus every record with a null ID."""
    return _apply_validation_rules(
        _candidates(raw_df, "work_order_id", newest_first(), deduplicate),
        clean_work_orders,
        work_order_violations(),
    )


def validate_subscription_records(
    events: DataFrame, deduplicate: Deduplicator = best_per_key
) -> DataFrame:
    """Validate the latest event for each active subscription."""
    active_df = active_subscriptions(events, deduplicate).drop("is_active")
    return _apply_validation_rules(
        active_df, lambda df: df, {"mrr_amount": F.isnull("mrr_amount")}
    )


def work_order_violations() -> dict[str, Column]:
    """Return the row-level failure conditions for cleaned work order reports, keyed by rule name."""
    null_checks = {name: F.isnull(name) for name in REQUIRED_IN_WORK_ORDERS}
    return null_checks | {
        "bad_status": has_invalid_status(),
        "bad_times": timestamp_error_reason().isNotNull(),
    }


def validate_and_quarantine_logs(logs: RawLogs, warehouse: Warehouse) -> RawLogs:
    """Write each source's valid and quarantined records, and return the valid ones as raw logs."""
    validated_by_source = {
        "bookings": validate_booking_records(logs.bookings, logs.choose),
        "work_orders": validate_work_order_records(logs.work_orders, logs.choose),
        "subscriptions": validate_subscription_records(logs.subscriptions, logs.choose),
    }
    write_tasks = (
        partial(warehouse[f"screened_{source}"].replace, df)
        for source, df in validated_by_source.items()
    )
    run_concurrently(warehouse.spark, *write_tasks)
    return read_valid_logs(warehouse)


def read_valid_logs(warehouse: Warehouse) -> RawLogs:
    """Read the records that passed the latest validation run as raw logs."""
    logs = (
        warehouse[f"screened_{source}"].read([CLEAN]).drop("reasons", "verdict")
        for source in VALIDATED_SOURCES
    )
    return RawLogs(*logs, best_in_files)


@job
def quarantine_staged_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split every source into valid and quarantined records, and return the latter with failure reasons."""
    warehouse = Warehouse(spark, warehouse_dir)
    validate_and_quarantine_logs(RawLogs.read(spark, data_dir), warehouse)
    return union_all(
        warehouse[f"screened_{source}"]
        .read([QUARANTINED])
        .select(F.lit(source).alias("source"), "record_id", "reasons")
        for source in VALIDATED_SOURCES
    )


def _candidates(
    raw_df: DataFrame, key: str, order_by: list, deduplicate: Deduplicator
) -> DataFrame:
    """Deduplicate by ``key``, falling back to ``record_id`` where the key is null."""
    with_fallback_key = raw_df.withColumn(
        "_keyless_record", F.when(F.isnull(key), F.col("record_id"))
    )
    return deduplicate(with_fallback_key, [key, "_keyless_record"], order_by).drop(
        "_keyless_record"
    )


def _apply_validation_rules(
    raw_df: DataFrame,
    clean: Callable[[DataFrame], DataFrame],
    violations: Mapping[str, Column],
) -> DataFrame:
    """Validate the cleaned rows and return their raw values with failure ``reasons`` and a ``verdict``."""
    reasons = F.concat_ws(
        ",", *(F.when(violations[name], name) for name in sorted(violations))
    )
    validated_df = clean(raw_df.withColumn("_raw", F.struct(*raw_df.columns))).select(
        "_raw.*", reasons.alias("reasons")
    )
    return validated_df.withColumn(
        "verdict", F.when(F.col("reasons") == "", CLEAN).otherwise(QUARANTINED)
    )
