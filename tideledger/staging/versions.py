"""Helpers for ordering record versions and adding load timestamps."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYNC_ORDER = ("synced_at", "record_id")


def newest_first() -> list[Column]:
    """Return sort expressions for descending sync time, breaking ties by descending record_id."""
    return [F.desc(name) for name in SYNC_ORDER]


def with_run_timestamp(
    df: DataFrame, run_time: datetime | None = None, column: str = "loaded_at"
) -> DataFrame:
    """Add the run timestamp (default: now) as a literal, so retried tasks write the same value."""
    return df.withColumn(column, F.lit(run_time or datetime.now(UTC)))
