"""Incremental loads and backfills for the staging tables.

Bookings are insert-only. Work orders are upserted only if created within the lookback window, so
late-arriving reports for older orders require a backfill or a full refresh. If a table holds all
raw rows, as it does after a full build, the next run reloads it with one row per id.
"""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.functions.times import micros_between, parse_instant, utc_day
from tideledger.jobs import job
from tideledger.operators.joins import Lookup, semi_join
from tideledger.operators.merge import insert_new, is_keyed, load_all, upsert
from tideledger.operators.ranking import Deduplicator, best_per_key
from tideledger.operators.reshape import union_all
from tideledger.sources.category_lookup import read_service_categories
from tideledger.sources.raw import (
    EPOCH,
    read_raw,
    get_sync_cutoff,
    synced_before,
    synced_since,
)
from tideledger.sources.scratch import materialize
from tideledger.sources.tables import CommitMetadata, Table
from tideledger.sources.warehouse import Warehouse
from tideledger.staging.bookings import get_current_bookings
from tideledger.staging.versions import newest_first, with_run_timestamp
from tideledger.staging.work_orders import (
    WORK_ORDER_COLUMNS,
    categorize,
    get_current_work_orders,
    get_latest_reports,
)

LOOKBACK = timedelta(days=3)

_MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)


@dataclass(frozen=True)
class Coverage:
    """Incremental load progress for ``source``, stored in the work order table's commit metadata.

    As of the last ``run_time``, all orders created at or after ``current_since`` were up to date. All
    reports synced before ``complete_until`` have been processed. ``longest_gap`` is the longest range
    of creation times between one run and the start of the next run's lookback window.
    """

    source: str | None = None
    run_time: datetime = _MIN_TIMESTAMP
    current_since: datetime = _MIN_TIMESTAMP
    complete_until: datetime = _MIN_TIMESTAMP
    longest_gap: timedelta = timedelta(0)

    @classmethod
    def of(cls, table: Table) -> "Coverage":
        metadata = table.version().marks
        if "source" not in metadata:
            return cls()
        timestamps = (
            datetime.fromisoformat(metadata[name])
            for name in ("run_time", "current_since", "complete_until")
        )
        return cls(
            metadata["source"],
            *timestamps,
            timedelta(microseconds=metadata["longest_gap_micros"]),
        )

    def after(self, source: str, run_time: datetime, start: datetime) -> "Coverage":
        """Return the coverage after a run whose lookback window begins at ``start``."""
        if source != self.source:
            return Coverage(source, run_time, start)
        return Coverage(
            source,
            run_time,
            start,
            self.complete_until,
            max(self.longest_gap, start - self.run_time),
        )

    def marks(self) -> CommitMetadata:
        return {
            "source": self.source,
            "run_time": self.run_time.isoformat(),
            "current_since": self.current_since.isoformat(),
            "complete_until": self.complete_until.isoformat(),
            "longest_gap_micros": self.longest_gap // timedelta(microseconds=1),
        }


def get_final_run_times(cutoff: datetime) -> list[datetime]:
    """Return three run times, two days apart, ending at the sync cutoff so the last run sees all records."""
    return [cutoff - timedelta(days=days) for days in (4, 2, 0)]


def days_before(cutoff: datetime, num_days: int) -> list[date]:
    """Return the ``num_days`` dates before ``cutoff``, a UTC midnight, in ascending order."""
    return [
        (cutoff - timedelta(days=offset)).date() for offset in range(num_days, 0, -1)
    ]


def within_lookback(timestamp_col: str, lookback: timedelta = LOOKBACK) -> Column:
    """Return whether a cleaned order was created at most ``lookback`` before ``timestamp_col``."""
    return micros_between("created_at_utc", timestamp_col) <= lookback // timedelta(
        microseconds=1
    )


def load_new_bookings(
    table: Table,
    raw: DataFrame,
    run_time: datetime,
    full_refresh: bool = False,
    choose: Deduplicator = best_per_key,
) -> Table:
    """Run one incremental load, inserting the first version of each booking not yet in the table.

    Each run records its log row count. If the count up to the previous run time is unchanged, those
    rows are skipped; if rows have arrived with an earlier sync time, the whole log is reprocessed.
    A run earlier than the table's last run is a no-op.
    """
    visible = synced_before(raw, run_time)
    needs_full_load = full_refresh or not is_keyed(table)
    last_run = {} if needs_full_load else table.version().marks
    watermark = datetime.fromisoformat(last_run.get("seen_until", run_time.isoformat()))
    if run_time < watermark:
        return table
    is_before_watermark = F.col("synced_at") < F.lit(watermark)
    earlier_count, visible_count = visible.agg(
        F.count_if(is_before_watermark), F.count("*")
    ).first()
    if earlier_count == last_run.get("seen_rows"):
        candidates = get_current_bookings(visible.where(~is_before_watermark))
    else:
        candidates = get_current_bookings(visible, choose)

    load = load_all if needs_full_load else insert_new
    metadata = {"seen_until": run_time.isoformat(), "seen_rows": visible_count}
    return load(table, with_run_timestamp(candidates, run_time), "booking_id", metadata)


def merge_work_orders(
    table: Table,
    raw: DataFrame,
    categories: Lookup,
    run_time: datetime,
    lookback: timedelta = LOOKBACK,
    full_refresh: bool = False,
    source: str = "raw",
    choose: Deduplicator = best_per_key,
) -> Table:
    """Run one incremental load, upserting orders whose latest report has a creation time in the lookback window.

    Only reports synced since the window start or the last run, whichever is earlier, are read.
    Future-dated orders reported before then were loaded by the last run and are read from the table.
    The whole log is scanned if the window extends further back than before, or if ``source`` names a
    different subset of the log. A run earlier than the table's last run is a no-op.
    """
    visible = synced_before(raw, run_time)
    start = run_time - lookback
    if full_refresh or not is_keyed(table):
        orders = with_run_timestamp(
            categorize(get_current_work_orders(visible, choose), categories), run_time
        )
        return load_all(
            table,
            orders,
            "work_order_id",
            Coverage(source, run_time, _MIN_TIMESTAMP, run_time).marks(),
        )
    coverage = Coverage.of(table)
    if run_time < coverage.run_time:
        return table

    if source == coverage.source and start >= coverage.current_since:
        incoming = get_current_work_orders(
            synced_since(visible, min(start, coverage.run_time))
        )
        last_loaded = table.read(_day_partitions_since(table, start)).where(
            F.col("loaded_at") >= F.lit(coverage.run_time)
        )
        orders = get_latest_reports(
            union_all([incoming, _drop_load_metadata(last_loaded)])
        )
    else:
        orders = get_current_work_orders(visible, choose)
    updates = with_run_timestamp(
        categorize(orders.where(F.col("created_at_utc") >= F.lit(start)), categories),
        run_time,
    )
    return upsert(
        table,
        updates,
        "work_order_id",
        newest_first(),
        coverage.after(source, run_time, start).marks(),
    )


def backfill_created_days(
    table: Table,
    raw: DataFrame,
    categories: Lookup,
    start: date,
    end: date,
    run_time: datetime,
) -> Table:
    """Backfill every order that is stored in, or belongs in, a day partition in ``[start, end)``.

    Written rows are tagged with the ``repair_id`` for this range and run time. Other partitions are
    rewritten only if an order changes partition. The log scan is limited to the range in which
    incremental runs could have missed a report.
    """
    if start >= end:
        raise ValueError("the range to repair must end after it starts")
    days = [start + timedelta(days=offset) for offset in range((end - start).days)]
    existing = _drop_load_metadata(table.read(days))
    reports = _find_backfill_candidates(
        raw, Coverage.of(table), existing, datetime.combine(start, time(), UTC)
    )
    reports_in_range = reports.where(
        utc_day(parse_instant("created_at")).between(start, days[-1])
    )
    candidate_ids = (
        union_all(df.select("work_order_id") for df in (existing, reports_in_range))
        .dropna()
        .distinct()
    )
    reports = semi_join(
        reports, materialize(candidate_ids, "suspects"), "work_order_id"
    )
    updates = (
        get_latest_reports(union_all([get_current_work_orders(reports), existing]))
        .join(
            existing.select("work_order_id", F.lit(True).alias("was_in_range")),
            "work_order_id",
            "left",
        )
        .where(
            F.col("was_in_range") | utc_day("created_at_utc").between(start, days[-1])
        )
        .drop("was_in_range")
        .withColumn("repair_id", F.lit(repair_id(start, end, run_time)))
    )
    return upsert(
        table,
        with_run_timestamp(categorize(updates, categories), run_time),
        "work_order_id",
        newest_first(),
    )


def repair_id(start: date, end: date, run_time: datetime) -> str:
    return f"{start}/{end} at {run_time.astimezone(UTC).isoformat()}"


@job
def load_bookings_incremental(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the bookings in three runs up to the last sync; ``loaded_at`` identifies the run that inserted a row."""
    raw = read_raw(spark, data_dir, "raw_bookings")
    table = Warehouse(spark, warehouse_dir)["bookings"]
    for run_time in get_final_run_times(get_sync_cutoff(raw)):
        load_new_bookings(table, raw, run_time)
    return table.read().drop("loaded_day")


@job
def load_work_orders_incremental(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the work orders in three runs up to the last sync, each with a three-day lookback window."""
    raw = read_raw(spark, data_dir, "raw_work_orders")
    categories = read_service_categories(spark, data_dir)
    table = Warehouse(spark, warehouse_dir)["work_orders"]
    for run_time in get_final_run_times(get_sync_cutoff(raw)):
        merge_work_orders(table, raw, categories, run_time)
    return table.read().select(*WORK_ORDER_COLUMNS, "loaded_at")


@job
def backfill_work_order_days(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Backfill a range of ``created_day`` partitions, loading the work order table first if needed.

    ``end`` is exclusive. The range defaults to the seven days ending at the sync cutoff.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse["work_orders"]
    if not is_keyed(table):
        load_work_orders_incremental(spark, data_dir, warehouse.folder)
    raw = read_raw(spark, data_dir, "raw_work_orders")
    cutoff = get_sync_cutoff(raw)
    end = end or cutoff.date()
    start = start or end - timedelta(days=7)
    backfill_created_days(
        table, raw, read_service_categories(spark, data_dir), start, end, cutoff
    )
    is_backfilled = F.col("repair_id").eqNullSafe(repair_id(start, end, cutoff))
    return table.read().select(*WORK_ORDER_COLUMNS, is_backfilled.alias("backfilled"))


def _drop_load_metadata(orders: DataFrame) -> DataFrame:
    """Drop the columns added to stored orders at load time."""
    return orders.drop("service_category", "loaded_at", "created_day", "repair_id")


def _find_backfill_candidates(
    raw: DataFrame, coverage: Coverage, existing: DataFrame, start: datetime
) -> DataFrame:
    """Return the reports that may supersede ``existing`` orders or belong to missed orders created since ``start``."""
    if coverage.source != "raw" or coverage.complete_until == _MIN_TIMESTAMP:
        return raw
    scan_start = min(coverage.run_time, start - coverage.longest_gap)
    if (
        min_synced_micros := existing.agg(F.unix_micros(F.min("synced_at"))).first()[0]
    ) is not None:
        scan_start = min(scan_start, EPOCH + timedelta(microseconds=min_synced_micros))
    return synced_since(raw, max(scan_start, coverage.complete_until))


def _day_partitions_since(table: Table, start: datetime) -> list[str]:
    """Return the day partitions on or after the UTC date of ``start``. Years after 9999 have a leading plus sign."""
    start_day = start.astimezone(UTC).date().isoformat()
    return [
        day
        for day in table.partitions()
        if day and (day >= start_day or day.startswith("+"))
    ]
