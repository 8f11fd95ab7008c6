"""Test what load jobs persist, beyond the rows they return. All rows are synthetic."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    to_multiset,
    booking,
    crash_at,
    day,
    create_raw_df,
    report,
    values,
)
from tideledger.marts.kpis import build_executive_kpis
from tideledger.plans.runs import run_warehouse_incremental
from tideledger.sources.category_lookup import build_service_category_lookup
from tideledger.sources.scratch import materialize
from tideledger.sources.sync_feed import STREAMS, ingest_sync_feed
from tideledger.staging.bookings import stage_bookings
from tideledger.staging.incremental import (
    backfill_work_order_days,
    load_new_bookings,
    load_work_orders_incremental,
    merge_work_orders,
    backfill_created_days,
)
from tideledger.staging.schema_evolution import column_name, merge_evolving_batch
from tideledger.staging.work_orders import stage_work_orders


@pytest.fixture(scope="module")
def categories(spark):
    entry = {"raw_service_type": "wash", "standard_category": "Detailing"}
    return build_service_category_lookup(
        create_raw_df(spark, "service_category_map", [entry])
    )


def record(record_id, stream_name, payload):
    return {
        "record_id": record_id,
        "stream_name": stream_name,
        "payload": payload,
        "synced_at": day(record_id),
    }


def test_ingest_casts_values_quarantines_rejects_and_deduplicates(
    spark, warehouse, data_dir_with
):
    feed = [
        record(
            1,
            "bookings",
            '{"hull_id": "H", "booking_id": 12, "extra": {"a": 1}, "boat_name": {"a": 1}}',
        ),
        record(
            2,
            "bookings",
            '{"booking_id": "twelve", "hull_id": "I", "boat_name": "[1]"}',
        ),
        record(
            3, "subscriptions", '{"mrr_amount": "1.005", "event_timestamp": "soon"}'
        ),
        record(4, "work_orders", '{"work_order_id": "W'),
        record(40, "fuel", "{}"),
    ]
    ingest_sync_feed(spark, data_dir_with(sync_feed=feed[:4] * 2), warehouse.folder)
    ingest_sync_feed(spark, data_dir_with(sync_feed=feed), warehouse.folder)

    bookings = values(
        warehouse["raw_bookings"].read(), "hull_id", "booking_id", "boat_name"
    )
    assert bookings == [("H", 12, None), ("I", None, "[1]")]
    events = warehouse["raw_subscription_events"].read()
    assert values(events, "mrr_amount", "event_timestamp") == [(Decimal("1.01"), None)]
    rejects = values(warehouse["rejected_records"].read(), "outcome", "payload")
    assert rejects == [("MALFORMED", '{"work_order_id": "W'), ("UNKNOWN_STREAM", "{}")]
    for stream in STREAMS.values():
        assert (
            warehouse[stream.table].read().drop("synced_month").schema == stream.schema
        )


def test_full_refresh_overwrites_table_partitioned_by_day_and_sorted_by_vendor(
    spark, warehouse, data_dir_with
):
    stage_work_orders(
        spark,
        data_dir_with(raw_work_orders=[report(9, "old", created_at=None)]),
        warehouse.folder,
    )
    reports = [report(i, vendor, vendor_name=vendor) for i, vendor in enumerate("CAB")]
    stage_work_orders(spark, data_dir_with(raw_work_orders=reports), warehouse.folder)
    [file] = warehouse["work_orders"].read().inputFiles()
    assert "/created_day=2025-07-01/" in file
    assert pq.ParquetFile(file.removeprefix("file:")).read()[
        "vendor_name"
    ].to_pylist() == ["A", "B", "C"]


@pytest.mark.parametrize(
    ("job", "name"), [(stage_bookings, "bookings"), (build_executive_kpis, "kpis")]
)
def test_data_files_are_sorted_by_clustering_columns(
    spark, small_dir, warehouse, job, name
):
    job(spark, small_dir, warehouse.folder)
    table = warehouse[name]
    for file in table.read().inputFiles():
        file_rows = pq.ParquetFile(file.removeprefix("file:")).read(
            table.layout.cluster_by
        )
        sort_keys = [(column, "ascending") for column in table.layout.cluster_by]
        assert file_rows == file_rows.sort_by(sort_keys, null_placement="at_start")


def test_merge_moves_orders_out_of_extreme_date_partitions(
    spark, warehouse, categories
):
    extreme_dates = [
        "9999-12-31 23:00:00-05:00",
        "0001-01-01 00:00:00+05:30",
        "1582-10-10",
    ]
    reports = [report(n, text, created_at=text) for n, text in enumerate(extreme_dates)]
    reports += [
        report(n, text, created_at="2025-07-09", synced_at=day(9))
        for n, text in enumerate(extreme_dates, 10)
    ]
    raw_df = create_raw_df(spark, "raw_work_orders", reports)
    table = warehouse["work_orders"]
    for run_time in (day(2), day(10)):
        merge_work_orders(table, raw_df, categories, run_time)
    assert values(table.read(), "record_id") == [(10,), (11,), (12,)]


def test_bookings_load_recovers_from_crash_and_evolves_schema(spark, warehouse):
    versions = [
        booking(1, 1),
        booking(2, 1, boat_name="Renamed", synced_at=day(3)),
        booking(3, 2, synced_at=day(3)),
    ]
    raw_df = create_raw_df(spark, "raw_bookings", versions)
    table = warehouse["bookings"]
    load_new_bookings(table, raw_df, day(2))
    evolved_df = raw_df.withColumn("slip_number", F.lit("A1"))
    with crash_at("bookings"):
        load_new_bookings(table, evolved_df, day(4))
    for _ in range(2):
        load_new_bookings(table, evolved_df, day(4))
    assert values(
        table.read(), "booking_id", "boat_name", "slip_number", "loaded_day"
    ) == [
        ("1", "Tern", None, date(2025, 7, 2)),
        ("2", "Tern", "A1", date(2025, 7, 4)),
    ]


def test_loads_late_arriving_bookings(spark, warehouse):
    rows = [booking(1, 1, synced_at=day(3))]
    table = warehouse["bookings"]
    load_new_bookings(table, create_raw_df(spark, "raw_bookings", rows), day(4))
    rows.append(booking(2, 2, synced_at=day(1)))
    load_new_bookings(table, create_raw_df(spark, "raw_bookings", rows), day(5))
    assert values(table.read(), "booking_id", "loaded_at") == [
        ("1", day(4)),
        ("2", day(5)),
    ]
    load_new_bookings(
        table, create_raw_df(spark, "raw_bookings", rows), day(6), full_refresh=True
    )
    assert values(table.read(), "booking_id", "loaded_at") == [
        ("1", day(6)),
        ("2", day(6)),
    ]


def test_incremental_merge_reads_only_recent_reports_and_loads_future_dated_orders(
    spark, warehouse, categories
):
    reports = [
        report(1, "long before"),
        report(2, "ahead", created_at="2025-07-20", synced_at=day(3)),
        report(3, "withdrawn", created_at="2025-07-20"),
        report(4, "withdrawn", created_at="2025-06-02", synced_at=day(3)),
        report(5, "in the tail", created_at="2025-07-08", synced_at=day(8)),
        report(6, "missed", created_at="2025-07-06", synced_at=day(9)),
    ]
    raw_df = create_raw_df(spark, "raw_work_orders", reports)
    table = warehouse["work_orders"]
    for run_time in (day(2), day(4), day(6)):
        merge_work_orders(table, raw_df, categories, run_time)

    materialized = materialize(raw_df, "log")
    fail_if_old = F.when(
        F.col("synced_at") < F.lit(day(6)), F.raise_error("an old report was read")
    )
    guarded = materialized.withColumns(
        {name: fail_if_old.otherwise(F.col(name)) for name in ("created_at", "status")}
    )
    merge_work_orders(table, guarded, categories, day(10))
    assert values(table.read(), "record_id", "loaded_at") == [
        (1, day(4)),
        (2, day(10)),
        (3, day(2)),
        (5, day(10)),
    ]
    backfill_created_days(
        table, guarded, categories, date(2025, 7, 6), date(2025, 7, 7), day(10)
    )
    assert values(table.read().where("repair_id IS NOT NULL"), "record_id") == [(6,)]


def test_longer_lookback_and_backfill_recover_orders_missed_between_runs(
    spark, warehouse, categories
):
    reports = [
        report(n, str(n), created_at=f"2025-07-{n}", synced_at=day(3)) for n in (10, 15)
    ]
    raw_df = create_raw_df(spark, "raw_work_orders", reports)
    table = warehouse["work_orders"]
    for run_time in (day(2), day(20)):
        assert merge_work_orders(table, raw_df, categories, run_time).read().isEmpty()
    merge_work_orders(table, raw_df, categories, day(21), lookback=timedelta(days=7))
    assert values(table.read(), "record_id") == [(15,)]
    backfill_created_days(
        table, raw_df, categories, date(2025, 7, 10), date(2025, 7, 11), day(21)
    )
    assert values(table.read(), "record_id") == [(10,), (15,)]


@pytest.mark.parametrize(
    "job", [load_work_orders_incremental, run_warehouse_incremental]
)
def test_daily_runs_do_not_revert_to_stale_reports(
    spark, warehouse, data_dir_with, job
):
    reports = [
        report(1, "a", created_at="2025-07-08", status="in progress", synced_at=day(8)),
        report(
            2,
            "a",
            created_at="2025-07-08",
            completed_at="2025-07-10",
            synced_at=day(10),
        ),
    ]
    for new_reports in (
        [],
        [report(3, "b", created_at="2025-07-11", synced_at=day(11))],
    ):
        job(
            spark,
            data_dir_with(raw_work_orders=reports + new_reports),
            warehouse.folder,
        )
        assert values(
            warehouse["work_orders"].read().where("work_order_id = 'a'"), "status"
        ) == [("COMPLETED",)]


def test_backfill_accepts_date_range_and_flags_only_its_own_rows(
    spark, warehouse, data_dir_with
):
    reports = [
        report(n, str(n), created_at=f"2025-07-{n:02}", synced_at=day(20))
        for n in (1, 8, 15)
    ]
    data_dir = data_dir_with(raw_work_orders=reports)
    for start_day, expected in [(1, [(1, True)]), (8, [(1, False), (8, True)])]:
        date_range = {
            "start": date(2025, 7, start_day),
            "end": date(2025, 7, start_day + 7),
        }
        backfilled = backfill_work_order_days(
            spark, data_dir, warehouse.folder, **date_range
        )
        assert values(backfilled, "record_id", "backfilled") == expected


def test_late_updates_outside_lookback_are_skipped_until_backfilled(
    spark, warehouse, categories
):
    reports = [
        report(1, "late", status="in progress"),
        report(2, "late", synced_at=day(9)),
        report(3, "moved", created_at="2025-06-20"),
        report(4, "moved", created_at="2025-07-08", synced_at=day(9)),
        report(5, "quiet", created_at="2025-06-01"),
        report(6, "ahead", created_at="2025-07-20", synced_at=day(3)),
        report(7, "withdrawn", created_at="2025-07-20", synced_at=day(3)),
        report(8, "withdrawn", created_at="2025-06-02", synced_at=day(4)),
    ]
    raw_df = create_raw_df(spark, "raw_work_orders", reports)
    table = warehouse["work_orders"]
    unchanged_files = (
        merge_work_orders(table, raw_df, categories, day(2))
        .read([date(2025, 6, 1)])
        .inputFiles()
    )
    merge_work_orders(table, raw_df, categories, day(10))
    assert values(table.read(), "record_id") == [(1,), (4,), (5,), (6,)]

    date_range = date(2025, 7, 1), date(2025, 7, 2)
    backfilled = to_multiset(
        backfill_created_days(table, raw_df, categories, *date_range, day(10)).read()
    )
    flags = values(table.read(), "record_id", F.isnotnull("repair_id"))
    assert flags == [(2, True), (4, False), (5, False), (6, False)]
    assert (
        to_multiset(
            backfill_created_days(
                table, raw_df, categories, *date_range, day(10)
            ).read()
        )
        == backfilled
    )
    assert table.read([date(2025, 6, 1)]).inputFiles() == unchanged_files


def test_schema_evolution_adds_columns_and_upserts_full_rows(spark, warehouse):
    table = warehouse["synced_work_orders"]
    payloads = [
        '{"work_order_id": "a", "status": "open"}',
        '{"work_order_id": "a", "crew_size": 2, "Status": "x"}',
    ]
    for record_id, payload in enumerate(payloads):
        merge_evolving_batch(
            table,
            create_raw_df(
                spark, "sync_feed", [record(record_id, "work_orders", payload)]
            ),
        )
    assert values(table.read(), "status", "crew_size", column_name("Status")) == [
        (None, 2, "x")
    ]


def test_schema_evolution_supports_wide_payloads(spark, warehouse):
    payload = json.dumps({"work_order_id": "a"} | {f"f{i}": i for i in range(1_001)})
    feed = create_raw_df(spark, "sync_feed", [record(1, "work_orders", payload)])
    assert values(
        merge_evolving_batch(warehouse["synced_work_orders"], feed).read(),
        "f0",
        "f1000",
    ) == [("0", "1000")]
