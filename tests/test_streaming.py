"""Test streams with mid-batch failures, duplicates and, where supported, out-of-order records."""

import random
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tests.support import day, make_event, create_raw_table, report, values
from tideledger.cli import STREAMS, main
from tideledger.entities.owners import build_owners
from tideledger.sources.category_lookup import load_category_lookup
from tideledger.sources.literals import create_literal_df
from tideledger.streaming.ledger import (
    StateTable,
    extract_new_versions,
    compute_changelog,
)
from tideledger.streaming.live_kpis import live_owner_mrr

STREAM_SETUP_STEPS = {"work_orders": load_category_lookup, "owner_mrr": build_owners}


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Return a helper that writes any given rows to the landing directory and runs the stream until it catches up."""
    landing_dir = tmp_path / "landing"
    file_ids = count()
    landing_dir.mkdir()

    def write_and_run(stream, *files, options=()):
        for rows in files:
            pq.write_table(
                create_raw_table(STREAMS[stream][0], rows),
                landing_dir / f"{next(file_ids)}.parquet",
            )
        main(["stream", stream, str(landing_dir), warehouse.folder, *options])

    return write_and_run


def test_uncounted_reports_are_quarantined(warehouse, deliver):
    deliver(
        "vendor_daily_jobs",
        [report(1, "a", synced_at=day(4, 8)), report(2, "b", synced_at=day(4, 9))],
    )
    deliver("vendor_daily_jobs", [report(3, None), report(4, "d", created_at="soon")])
    assert values(warehouse["vendor_daily_jobs"].read(), "jobs") == [(1,)]
    assert values(warehouse["uncounted_reports"].read(), "record_id") == [
        (2,),
        (3,),
        (4,),
    ]


def test_corrected_reports_retract_outlier_hours_and_previous_vendor(
    warehouse, deliver
):
    deliver(
        "vendor_kpis",
        [report(1, "a", hours_spent="1e30"), report(2, "b", vendor_name="Typo")],
    )
    deliver(
        "vendor_kpis",
        [report(3, "a", hours_spent="0.125"), report(4, "b", status="in progress")],
    )
    kpis_df = (
        warehouse["live_vendor_kpis"]
        .read()
        .where("metric_name = 'TOTAL_BILLABLE_HOURS'")
    )
    assert values(kpis_df, "dimension_value", "metric_value") == [("Yard", 2.13)]


def test_status_changes_reject_reports_out_of_sync_order(deliver):
    deliver("status_changes", [report(2, "a", synced_at=day(2))])
    with pytest.raises(StreamingQueryException, match="sync order"):
        deliver("status_changes", [report(1, "a", synced_at=day(1))])


def test_state_table_retracts_correct_version_after_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tideledger.streaming.ledger.BATCHES_PER_FOLD", 2)
    state = StateTable(warehouse["subscription_ledger"], "sub_id")
    batches = [
        [(None, 1), ("b", 5)],
        [(None, 2)],
        [],
        [("c", 1)],
        [(None, 3), ("b", 4)],
    ]
    for batch_id, rows in enumerate(batches):
        changelog_df = compute_changelog(
            state,
            create_literal_df(spark, rows, "sub_id string, version int"),
            ["version"],
        )
        state.record(extract_new_versions(changelog_df), batch_id)
    assert values(changelog_df, "sub_id", "version", "sign") == [
        (None, 2, -1),
        (None, 3, 1),
    ]
    assert len(state.table.version().folders) == 2
    assert values(state.current(), "*") == [(None, 3), ("b", 5), ("c", 1)]


def test_single_event_writes_one_total_and_pushes_down_key_filter(
    spark, warehouse, deliver, capsys
):
    owners = [(f"owner{n}", "Ann Lee", f"{n}@mail.example") for n in range(50)]
    warehouse["owners"].replace(
        create_literal_df(
            spark, owners, "owner_id string, owner_name string, owner_email string"
        )
    )
    deliver(
        "owner_mrr",
        [make_event(n, f"s{n}", customer_email=f"{n}@mail.example") for n in range(50)],
    )
    deliver(
        "owner_mrr",
        [make_event(99, "s7", event_type="canceled", event_timestamp=day(2))],
    )
    assert values(
        warehouse["owner_mrr"].read(["1"]), "owner_id", "active_subscriptions"
    ) == [("owner7", 0)]
    assert warehouse["owner_mrr"].unused_folders() == []
    assert live_owner_mrr(warehouse).count() == 49

    key_df = create_literal_df(spark, [("s7",)], "sub_id string")
    StateTable(warehouse["subscription_ledger"], "sub_id").rows_for(key_df).explain(
        "formatted"
    )
    assert (
        "GreaterThanOrEqual(sub_id,s7), LessThanOrEqual(sub_id,s7)"
        in capsys.readouterr().out
    )


def test_large_hour_totals_stay_exact_across_micro_batches(warehouse, deliver):
    hours = [
        ("Net", "100000000.005"),
        ("Net", "-100000000"),
        ("Six", "100000000"),
        ("Six", "0.05"),
        *[("Six", "")] * 4,
    ]
    reports = [
        report(n, str(n), vendor_name=vendor, hours_spent=text)
        for n, (vendor, text) in enumerate(hours)
    ]
    deliver("vendor_kpis", reports[::2], reports[1::2], options=["--max-bytes", "1"])
    rows = warehouse["live_vendor_kpis"].read().collect()
    kpis = {(row.dimension_value, row.metric_name): row.metric_value for row in rows}
    assert (
        kpis["Net", "TOTAL_BILLABLE_HOURS"],
        kpis["Six", "UTILIZATION_HOURS_PER_JOB"],
    ) == (0.01, 16666666.68)
    assert warehouse["vendor_totals"].version().marks["batch_id"] == 1
