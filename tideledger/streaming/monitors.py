"""Streaming monitors for work order reports: daily job counts, status changes and data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tideledger.functions.times import utc_day
from tideledger.jobs import job
from tideledger.operators.concurrency import run_concurrently
from tideledger.operators.ranking import best_per_key
from tideledger.operators.sequences import detect_state_changes
from tideledger.quality.quarantine import work_order_violations
from tideledger.sources.scratch import materialize
from tideledger.sources.tables import Table
from tideledger.sources.warehouse import Warehouse
from tideledger.staging.incremental import within_lookback
from tideledger.staging.versions import SYNC_ORDER
from tideledger.staging.work_orders import clean_work_orders
from tideledger.streaming.batches import batch_mark, batch_writer, has_batch, replay
from tideledger.streaming.ledger import StateTable

# Maps each validation rule to the output column that counts its violations.
VIOLATION_COLUMNS = {
    "work_order_id": "null_id",
    "vendor_name": "null_vendor",
    "hours_spent": "null_hours",
    "created_at_utc": "null_created",
    "bad_status": "bad_status",
    "bad_times": "bad_times",
}


def count_daily_jobs(reports: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain exact counts in ``vendor_daily_jobs``, routing late and invalid reports to ``uncounted_reports``.

    Lateness is based on each report's own sync time. With a watermark, a single future-dated report
    could make all others late. Each batch recomputes counts only for the affected created days.
    """
    is_on_time = F.coalesce(
        F.isnotnull("work_order_id") & within_lookback("synced_at"), F.lit(False)
    )
    on_time_table = warehouse["on_time_reports"]

    def write_rejected(batch: DataFrame, batch_id: int) -> None:
        _append_idempotently(
            warehouse["uncounted_reports"],
            batch.where(~is_on_time).distinct(),
            batch_id,
        )

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        on_time = batch.where(is_on_time).select(
            "vendor_name",
            "work_order_id",
            "record_id",
            utc_day("created_at_utc").alias("created_day"),
        )
        _append_idempotently(on_time_table, on_time, batch_id)
        _recompute_daily_counts(
            warehouse["vendor_daily_jobs"],
            on_time_table,
            on_time_table.partitions_of(on_time),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned = materialize(clean_work_orders(batch), "reports")
        run_concurrently(
            warehouse.spark,
            lambda: write_rejected(cleaned, batch_id),
            lambda: update_counts(cleaned, batch_id),
        )

    return batch_writer(reports, warehouse, "vendor_daily_jobs", process_batch)


def emit_status_changes(reports: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append to ``status_changes`` when an order first appears or changes status.

    The only state needed is each order's last change. Batches must arrive in sync order; an
    out-of-order batch fails the stream to avoid assigning incorrect change numbers.
    """
    table = warehouse["status_changes"]
    state = StateTable(warehouse["status_ledger"], "work_order_id")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if has_batch(state.table, batch_id):
            return
        metadata = {"synced_until": _require_sync_order(state.table, batch)}
        incoming = batch.withColumn("change_no", F.lit(1))
        previous_events = _status_events(state.rows_for(incoming), is_new=False)
        events = materialize(
            _status_events(incoming, is_new=True).union(previous_events),
            "status-events",
        )
        transitions = detect_state_changes(
            events, "work_order_id", prefer=["is_new"]
        ).where("is_new")
        status_changes = transitions.select(
            "work_order_id",
            F.col("change_no").cast("int"),
            "position.record_id",
            F.col("previous_state.status").alias("previous_status"),
            "state.status",
            "position.synced_at",
        )
        status_changes = materialize(status_changes, "status-changes")
        _append_idempotently(table, status_changes, batch_id)
        state.record(
            best_per_key(status_changes, ["work_order_id"], [F.desc("change_no")]),
            batch_id,
            metadata,
        )

    cleaned = clean_work_orders(reports.where(F.isnotnull("work_order_id")))
    return batch_writer(
        cleaned.select("work_order_id", "status", *SYNC_ORDER),
        warehouse,
        "status_changes",
        process_batch,
    )


def monitor_quality(reports: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain rule violation counts per sync day in ``report_quality``. The state is one row per day."""
    violations = work_order_violations()
    daily_counts = (
        clean_work_orders(reports)
        .groupBy(utc_day("synced_at").alias("synced_day"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(violations[rule]).alias(column)
                for rule, column in VIOLATION_COLUMNS.items()
            ),
            F.count_if(F.greatest(*violations.values())).alias("failing_rows"),
        )
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        warehouse["report_quality"].replace(batch)

    return batch_writer(
        daily_counts, warehouse, "report_quality", process_batch
    ).outputMode("complete")


@job
def stream_vendor_daily_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reports as a stream and return on-time job counts per vendor and created day."""
    warehouse = replay(spark, data_dir, "raw_work_orders", count_daily_jobs)
    return warehouse["vendor_daily_jobs"].read().drop("created_month")


@job
def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reports as a stream and return every order's numbered status changes."""
    warehouse = replay(spark, data_dir, "raw_work_orders", emit_status_changes)
    return warehouse["status_changes"].read().drop("synced_month")


@job
def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reports as a stream and return row-level violation counts per sync day."""
    return replay(spark, data_dir, "raw_work_orders", monitor_quality)[
        "report_quality"
    ].read()


def _append_idempotently(table: Table, df: DataFrame, batch_id: int) -> None:
    if not has_batch(table, batch_id):
        table.append(df, batch_mark(batch_id))


def _recompute_daily_counts(
    counts_table: Table, on_time_table: Table, days: list[str]
) -> None:
    daily_counts = (
        on_time_table.read(days)
        .groupBy("vendor_name", "created_day")
        .agg(
            F.count_distinct("work_order_id").alias("jobs"),
            F.count_distinct("record_id").alias("reports"),
        )
    )
    months = {f"{day[:-2]}01" for day in days}
    if counts_table.exists():
        unchanged_counts = counts_table.read(months).where(
            ~F.col("created_day").cast("string").isin(days)
        )
        daily_counts = daily_counts.union(
            unchanged_counts.select(*daily_counts.columns)
        )
    counts_table.replace_partitions(daily_counts, months)


def _status_events(df: DataFrame, is_new: bool) -> DataFrame:
    return df.select(
        "work_order_id",
        F.struct(*SYNC_ORDER).alias("position"),
        F.struct("status").alias("state"),
        F.col("change_no").alias("weight"),
        F.lit(is_new).alias("is_new"),
    )


def _require_sync_order(table: Table, batch: DataFrame) -> int | None:
    """Return the new sync time high-water mark in microseconds; raise if the batch starts at or before the old one."""
    high_water_mark = table.version().marks.get("synced_until")
    batch_min, batch_max = batch.agg(
        F.unix_micros(F.min("synced_at")), F.unix_micros(F.max("synced_at"))
    ).first()
    if batch_min is None:
        return high_water_mark
    if high_water_mark is not None and batch_min <= high_water_mark:
        raise ValueError(
            "status changes need reports in sync order, with each sync in one batch"
        )
    return batch_max
