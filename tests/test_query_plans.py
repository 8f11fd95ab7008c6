"""Test the query plan properties that jobs rely on to scale."""

import re

import pytest

from tests.support import LARGE_DATA_CONF, settings
from tideledger.jobs import all_jobs
from tideledger.marts.kpis import kpis_from_logs
from tideledger.sources.raw import RawLogs

JOBS = all_jobs()


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield explain


@pytest.mark.parametrize(
    "name", ["dedupe_bookings", "dedupe_work_orders", "latest_subscription_state"]
)
def test_partial_deduplication_runs_before_shuffle(spark, small_dir, plan_of, name):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        plan_of(JOBS[name](spark, small_dir)),
    )


def test_kpis_scan_each_log_once_with_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(kpis_from_logs(RawLogs.read(spark, small_dir)))
    assert plan.count("FileScan") == 3
    assert not re.search(
        "boat_name|slip_fee|raw_service_type|plan_name|Python|SinglePartition", plan
    )


def test_previous_build_sync_time_filter_is_pushed_down(spark, small_dir, plan_of):
    assert (
        plan_of(JOBS["kpi_changes_between_runs"](spark, small_dir)).count(
            "LessThan(synced_at"
        )
        == 3
    )


def test_reading_recent_days_prunes_older_partitions(spark, small_dir):
    files = JOBS["read_recent_vendor_days"](spark, small_dir).inputFiles()
    assert 0 < len({re.search("created_day=([^/]+)", file)[1] for file in files}) <= 30


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_hulls",
        "vendor_scorecard",
        "top_owners_by_revenue",
        "daily_open_backlog",
        "owner_id_changes",
    ],
)
def test_no_cartesian_or_nested_loop_joins(spark, small_dir, plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(JOBS[name](spark, small_dir)))
