"""Test end-to-end runs and the CLI, including what is written on failure. All test data is synthetic."""

import json
from dataclasses import replace

import pytest

from tests.support import (
    to_multiset,
    booking,
    crash_at,
    day,
    make_event,
    create_raw_df,
    report,
    values,
)
from tideledger.cli import main
from tideledger.plans.build import FullBuild
from tideledger.plans.gates import publish_validated_kpis, run_gated
from tideledger.plans.recovery import resume_build
from tideledger.plans.runs import run_warehouse_full, run_warehouse_incremental


@pytest.fixture
def sound_dir(data_dir_with):
    return data_dir_with(
        raw_bookings=[booking(1, 1)],
        raw_work_orders=[report(1, "a")],
        raw_subscription_events=[make_event(1, "s")],
    )


def test_failed_quality_gate_saves_results_and_skips_downstream_steps(
    spark, warehouse, data_dir_with
):
    data_dir = data_dir_with(raw_bookings=[booking(1, 1, hull_id=None)])
    steps = run_gated(FullBuild.from_folders(spark, data_dir, warehouse.folder))
    assert [step.status for step in steps] == ["SUCCESS"] * 2 + ["FAILED"] + [
        "SKIPPED"
    ] * 4
    assert not {"boats", "owners", "kpis"} & set(warehouse.table_names())
    results_df = warehouse["check_results"].read()
    assert (
        results_df.count(),
        values(results_df.where("NOT passed"), "column_name"),
    ) == (14, [("hull_id",)])


def test_gated_run_snapshot_preserves_landed_records(spark, warehouse, sound_dir):
    landing_table = warehouse["raw_bookings"].replace(
        create_raw_df(spark, "raw_bookings", [booking(9, 9)])
    )
    ingested = FullBuild.from_folders(spark, sound_dir, warehouse.folder).ingest()
    assert values(ingested.logs.bookings, "record_id") == [(1,)]
    assert values(landing_table.read(), "record_id") == [(9,)]


def test_failed_run_preserves_published_kpis(spark, warehouse, sound_dir, empty_dir):
    published = to_multiset(publish_validated_kpis(spark, sound_dir, warehouse.folder))
    assert publish_validated_kpis(spark, empty_dir, warehouse.folder).isEmpty()
    assert len(published) == 10
    assert (
        to_multiset(warehouse["published_kpis"].read().drop("calculated_at"))
        == published
    )


def test_resume_builds_only_missing_tables(spark, warehouse, sound_dir):
    def create_build():
        return FullBuild.from_folders(spark, sound_dir, warehouse.folder, day(2))

    with crash_at("boats"):
        resume_build(create_build())
    assert warehouse.table_names() == ["bookings", "category_lookup", "work_orders"]
    assert resume_build(create_build()) == ["boats", "owners", "kpis"]
    assert resume_build(create_build()) == []
    assert {warehouse[name].version().number for name in warehouse.table_names()} == {1}
    assert len(resume_build(replace(create_build(), run_time=day(3)))) == 6


def test_full_and_subsequent_incremental_runs_are_idempotent(
    spark, warehouse, data_dir_with
):
    data_dir = data_dir_with(
        raw_bookings=[booking(1, 1)] * 2,
        raw_work_orders=[report(1, "a"), report(2, "a")],
    )
    summary = to_multiset(
        run_warehouse_full(spark, data_dir, warehouse.folder, day(20))
    )
    assert (
        to_multiset(run_warehouse_full(spark, data_dir, warehouse.folder, day(20)))
        == summary
    )
    kpis = to_multiset(warehouse["kpis"].read())
    for _ in range(2):
        assert (
            to_multiset(
                run_warehouse_incremental(spark, data_dir, warehouse.folder, day(20))
            )
            == kpis
        )


def test_cli_builds_and_checks_selected_layers(
    spark, warehouse, data_dir_with, tmp_path, capsys
):
    data_dir = data_dir_with(raw_work_orders=[report(1, "a", status="void")])
    lookup_path = tmp_path / "lookup.csv"
    lookup_path.write_bytes(
        b'raw_service_type,standard_category\r\nWash,"Wash, wax"\r\nother,Misc\r\n'
    )
    build_args = [
        "build",
        data_dir,
        warehouse.folder,
        "--lookup-csv",
        str(lookup_path),
        "--run-time",
        "2025-07-02",
    ]
    assert main([*build_args, "--layers", "staging", "lookup"]) == 0
    assert values(warehouse["work_orders"].read(), "service_category", "loaded_at") == [
        ("Wash, wax", day(2))
    ]
    assert main(["check", warehouse.folder, "--layers", "staging"]) == 1
    assert capsys.readouterr().out.count("FAILED") == 1


def test_cli_builds_from_all_landed_feeds(spark, warehouse, data_dir_with):
    for number in (1, 2):
        payload = json.dumps(
            {"sub_id": f"s{number}", "mrr_amount": "10", "event_type": "created"}
        )
        record = {
            "record_id": number,
            "stream_name": "subscriptions",
            "payload": payload,
            "synced_at": day(number),
        }
        data_dir = data_dir_with(sync_feed=[record])
        assert (
            main(
                [
                    "build",
                    data_dir,
                    warehouse.folder,
                    "--from-feed",
                    "--mode",
                    "incremental",
                ]
            )
            == 0
        )
    assert set(
        values(
            warehouse["kpis"].read().where("metric_name = 'ACTIVE_MRR'"), "metric_value"
        )
    ) == {(20,)}


def test_cli_lists_and_runs_jobs(spark, sound_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "revenue_by_plan" in capsys.readouterr().out
    assert (
        main(["run", "revenue_by_plan", sound_dir, "--output", str(tmp_path / "plans")])
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "plans")), "plan", "arr") == [
        ("berth", 120)
    ]
    with pytest.raises(SystemExit, match="takes no warehouse_dir"):
        main(["run", "revenue_by_plan", sound_dir, "--warehouse", str(tmp_path)])
