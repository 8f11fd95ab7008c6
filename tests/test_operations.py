"""Test quality gates, reports, exports, vacuuming and erasure on a persistent warehouse. All rows are synthetic."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    to_multiset,
    booking,
    crash_at,
    day,
    make_event,
    create_raw_df,
    create_raw_table,
    report,
    values,
)
from tideledger.cli import main
from tideledger.entities.linked_owners import extend_owner_components
from tideledger.plans.build import FullBuild
from tideledger.plans.delivery import vacuum_expired_versions, hand_over
from tideledger.plans.erasure import erase_owner_records, erase_owners
from tideledger.plans.gates import publish_validated_kpis
from tideledger.plans.runs import run_warehouse_incremental
from tideledger.reports.stored import (
    REPORTS,
    StoredLayers,
    refresh_reports_from_warehouse,
)
from tideledger.sources import files
from tideledger.staging.recategorization import recategorize_work_orders
from tideledger.streaming.live_kpis import live_owner_mrr

ANN = {"raw_bookings": [booking(1, 1)], "raw_subscription_events": [make_event(1, "s")]}


def versions(warehouse, *tables):
    return [warehouse[table].version().number for table in tables]


def read_all_parquet_text(directory):
    """Return the rows of every Parquet part file under the directory as text, including superseded versions."""
    return " ".join(
        str(pq.ParquetFile(path).read().to_pylist())
        for path in Path(directory).rglob("part-*.parquet")
    )


def build_with_boats(spark, warehouse, data_dir_with, *hull_ids):
    bookings = [booking(i, i, hull_id=hull_id) for i, hull_id in enumerate(hull_ids)]
    FullBuild.from_folders(
        spark,
        data_dir_with(raw_bookings=bookings),
        warehouse.folder,
        day(len(hull_ids)),
    ).build_all()
    return Path(hand_over(warehouse).folder.path) / "boats"


def test_invalid_batch_stops_after_staging_and_stale_rerun_does_not_roll_back(
    warehouse, data_dir_with
):
    invalid_report = report(
        2,
        "b",
        created_at="2025-07-03 08:00:00",
        completed_at="2025-07-03",
        synced_at=day(3),
    )
    data_dir = data_dir_with(raw_work_orders=[report(1, "a"), invalid_report], **ANN)
    command = [
        "build",
        data_dir,
        warehouse.folder,
        "--mode",
        "incremental-gated",
        "--run-time",
    ]
    assert main([*command, "2025-07-02"]) == 0
    assert main([*command, "2025-07-04"]) == 1
    failed_checks = warehouse["check_results"].read().where("NOT passed")
    assert values(failed_checks, "check_name", "failures") == [
        ("completed_valid_times", 1)
    ]
    assert main([*command, "2025-07-02"]) == 0
    assert versions(warehouse, "work_orders", "owners", "boats", "kpis") == [2, 1, 1, 1]


def test_reports_use_stored_layers_instead_of_raw_files(
    spark, warehouse, data_dir_with
):
    reports = [
        report(1, "a"),
        report(2, "old", created_at="2025-05-01", completed_at="2025-05-01 04:00:00"),
    ]
    run_warehouse_incremental(
        spark, data_dir_with(raw_work_orders=reports, **ANN), warehouse.folder, day(2)
    )
    events_only_dir = data_dir_with(
        raw_subscription_events=ANN["raw_subscription_events"]
    )
    refresh_summary = refresh_reports_from_warehouse(
        spark, events_only_dir, warehouse.folder
    )
    assert values(refresh_summary, "*") == [
        ("build_booking_facts", 1, 100),
        ("build_vendor_dimension", 1, 2),
        ("build_work_order_facts", 2, 2 + 4),
        ("category_response_rollup", 4, 2 + 4 + 4 + 4),
        ("marina_fee_summary", 2, 2),
        ("owner_overview", 1, 10),
        ("read_recent_vendor_days", 1, 1),
        ("revenue_by_plan", 1, 120),
        ("vendor_monthly_performance", 2, 4),
        ("vendor_scorecard", 1, 2),
    ]
    assert (
        versions(warehouse, "bookings", "work_orders", "boats", "owners", "kpis")
        == [1] * 5
    )
    layers = StoredLayers(
        warehouse, create_raw_df(spark, "raw_subscription_events", [])
    )
    [input_file] = REPORTS["read_recent_vendor_days"].rows(layers).inputFiles()
    assert "created_day=2025-07-01" in input_file
    for name in (name for name, spec in REPORTS.items() if not spec.table):
        assert main(["report", name, events_only_dir, warehouse.folder]) == 0


def test_recategorization_rewrites_only_affected_partitions(
    spark, warehouse, data_dir_with
):
    def make_lookup_rows(*entries):
        return [
            {"raw_service_type": text, "standard_category": category}
            for text, category in entries
        ]

    data_dir = data_dir_with(
        raw_work_orders=[
            report(1, "moved"),
            report(2, "same day", raw_service_type="rig"),
            report(3, "other day", raw_service_type="rig", created_at="2025-06-01"),
            report(4, "dropped", raw_service_type="wax", created_at=None),
        ],
        service_category_map=make_lookup_rows(
            ("wash", "Detailing"), ("rig", "Rigging"), ("wax", "Detailing")
        ),
        revised_category_map=make_lookup_rows(
            (" RIG", "Rigging"), ("wash", "Hull"), ("wash", "Cleaning")
        ),
    )
    with crash_at("category_lookup"):
        recategorize_work_orders(spark, data_dir, warehouse.folder)
    rewritten_partitions = [
        path.rpartition("=")[2] for path in warehouse["work_orders"].unused_folders()
    ]
    assert rewritten_partitions == [str(date(2025, 7, 1)), "__HIVE_DEFAULT_PARTITION__"]
    for _ in range(2):
        orders = recategorize_work_orders(spark, data_dir, warehouse.folder)
        categories = values(orders, "record_id", "service_category")
        assert categories == [
            (1, "Cleaning"),
            (2, "Rigging"),
            (3, "Rigging"),
            (4, "Unknown"),
        ]
    assert versions(warehouse, "work_orders", "category_lookup") == [2, 1]


def test_export_has_only_current_rows_and_vacuum_keeps_unexpired_and_unmanaged_files(
    spark, warehouse, data_dir_with
):
    build_with_boats(spark, warehouse, data_dir_with, "OLDHULL")
    [first_write_dir] = Path(warehouse["boats"].path).glob("write=*")
    (first_write_dir / "notes.txt").write_text("someone else's")
    export_dir = build_with_boats(spark, warehouse, data_dir_with, "A", "B")
    expected = [{"hull_id": hull_id, "built_at": day(2)} for hull_id in "AB"]
    for retention, keeps_old_rows in [
        (timedelta(hours=1), True),
        (timedelta(0), False),
    ]:
        assert vacuum_expired_versions(warehouse, retention) == []
        assert ("OLDHULL" in read_all_parquet_text(warehouse.folder)) == keeps_old_rows
        assert (
            pq.read_table(export_dir, columns=["hull_id", "built_at"])
            .sort_by("hull_id")
            .to_pylist()
            == expected
        )
    assert [path.name for path in first_write_dir.iterdir()] == ["notes.txt"]
    assert warehouse["boats"].read().count() == 2


def test_vacuum_lists_but_does_not_delete_directories_from_earlier_process(
    spark, warehouse, data_dir_with, monkeypatch
):
    build_with_boats(spark, warehouse, data_dir_with, "OLDHULL")
    monkeypatch.setattr(files, "_claimed", set())
    build_with_boats(spark, warehouse, data_dir_with, "A", "B")
    before = read_all_parquet_text(warehouse.folder)
    skipped_dirs = vacuum_expired_versions(warehouse, timedelta(0))
    assert read_all_parquet_text(warehouse.folder) == before
    assert (
        sum(read_all_parquet_text(path).count("OLDHULL") for path in skipped_dirs)
        == before.count("OLDHULL")
        > 0
    )


@pytest.fixture
def erasure_dir(data_dir_with):
    """Create data to erase Zed by phone number. Another booking, linked by hull and name, has the subscription email."""
    zed = {
        "customer_full_name": "Zed Zorn",
        "hull_id": "ZEDHULL00001",
        "boat_name": "Zedboat",
    }
    return data_dir_with(
        raw_bookings=[
            booking(1, 1),
            booking(2, 2, raw_contact="555-0199", **zed),
            booking(3, 3, raw_contact="zed@mail.example", **zed),
            booking(4, 3, raw_contact="zed.new@mail.example", synced_at=day(2), **zed),
            booking(5, None, raw_contact="ZED@mail.example", **zed),
        ],
        raw_work_orders=[report(1, "a")],
        raw_subscription_events=[
            make_event(1, "s"),
            make_event(2, "zedsub", customer_email=" Zed@mail.example"),
            make_event(
                3,
                "zedsub",
                customer_email="zed.billing@mail.example",
                event_timestamp=day(2),
            ),
        ],
        erasure_requests=[
            {"request_id": 1, "raw_contact": "(555) 0199"},
            {"request_id": 2, "raw_contact": None},
        ],
    )


def test_erasure_purges_rows_from_all_table_files(
    spark, warehouse, erasure_dir, tmp_path
):
    publish_validated_kpis(spark, erasure_dir, warehouse.folder)
    FullBuild.from_folders(spark, erasure_dir, warehouse.folder).ingest().build_all()
    refresh_reports_from_warehouse(spark, erasure_dir, warehouse.folder)
    extend_owner_components(spark, erasure_dir, warehouse.folder)
    hand_over(warehouse)
    (tmp_path / "landing").mkdir()
    events = pq.read_table(f"{erasure_dir}/raw_subscription_events.parquet").to_pylist()
    pq.write_table(
        create_raw_table("raw_subscription_events", events),
        tmp_path / "landing" / "events.parquet",
    )
    main(["stream", "owner_mrr", str(tmp_path / "landing"), warehouse.folder])
    versions_before = versions(warehouse, "work_orders", "category_lookup")
    assert "zed" in read_all_parquet_text(warehouse.folder).lower()

    assert main(["erase", warehouse.folder, "555 0199"]) == 0
    assert "zed" not in read_all_parquet_text(warehouse.folder).lower()
    assert "5550199" not in read_all_parquet_text(warehouse.folder)
    assert versions(warehouse, "work_orders", "category_lookup") == versions_before
    assert values(live_owner_mrr(warehouse), "active_mrr") == values(
        warehouse["owner_overview"].read(), "active_mrr"
    )
    assert values(warehouse["revenue_by_plan"].read(), "active_mrr") == [(10,)]


def test_erasure_recovers_from_repeated_crashes(spark, warehouse, erasure_dir):
    expected = erase_owner_records(spark, erasure_dir)
    assert set(values(expected.where("metric_group = 'ERASURE'"), "metric_value")) == {
        (1,)
    }
    build = FullBuild.from_folders(spark, erasure_dir, warehouse.folder)
    build.build_all()
    for name, raw_df in build.logs.by_table().items():
        warehouse[name].replace(raw_df)
    for table in ("raw_subscription_events", "raw_bookings", "bookings"):
        with crash_at(table, after_publishing=True):
            erase_owners(
                warehouse, spark.read.parquet(f"{erasure_dir}/erasure_requests.parquet")
            )
    assert to_multiset(
        erase_owner_records(spark, erasure_dir, warehouse.folder)
    ) == to_multiset(expected)
