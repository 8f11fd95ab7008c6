"""Tests for warehouse business rules against hand-calculated results. All test data is synthetic."""

from hashlib import md5

import pytest

from tests.support import (
    to_multiset,
    booking,
    day,
    make_event,
    create_raw_df,
    report,
    values,
)
from tideledger.entities.linked_owners import (
    add_to_components,
    extend_owner_components,
    read_components,
)
from tideledger.entities.owners import assign_booking_owners
from tideledger.marts.revenue import revenue_metrics
from tideledger.marts.vendor_metrics import (
    vendor_response_metrics,
    vendor_utilization_metrics,
)
from tideledger.quality.checks import accepted_values, not_null, run_checks, unique
from tideledger.quality.relationships import (
    OrphanRowsError,
    Relationship,
    require_referential_integrity,
)
from tideledger.sources.literals import create_literal_df
from tideledger.staging.bookings import get_current_bookings


def test_owner_matching_rules(spark, data_dir_with):
    bookings = [
        booking(1, 9),
        booking(2, 10, raw_contact=" ANN@mail.example"),
        booking(3, 11, raw_contact="555-01"),
        booking(4, 12, raw_contact="(555) 01"),
        booking(5, 13, raw_contact="only@mail.example", hull_id="h-1"),
        booking(6, 14, raw_contact=None, customer_full_name="A. LEE", hull_id="H1"),
        booking(7, 15, raw_contact="n/a", hull_id=None),
        booking(8, 16, raw_contact="n/a", customer_full_name=" "),
    ]
    assigned_df = assign_booking_owners(spark, data_dir_with(raw_bookings=bookings))
    assert {
        row.booking_id: (row.match_rule, row.owner_key) for row in assigned_df.collect()
    } == {
        **dict.fromkeys(["9", "10"], ("EMAIL", "10")),
        **dict.fromkeys(["11", "12"], ("PHONE", "11")),
        **dict.fromkeys(["13", "14"], ("HULL_NAME", "H1|lee_a")),
        **dict.fromkeys(["15", "16"], ("NONE", None)),
    }


def test_revenue_uses_latest_active_events_and_includes_unmatched_subscriptions(
    spark, data_dir_with
):
    events = [
        make_event(1, "matched", customer_email="ANN@mail.example"),
        make_event(
            2, "padded", customer_email=" ann@mail.example", event_type="canceled "
        ),
        make_event(3, "gone"),
        make_event(4, "gone", event_type="CHURNED", event_timestamp=day(2)),
        make_event(5, "gone", event_timestamp=None, synced_at=day(9)),
    ]
    data_dir = data_dir_with(
        raw_bookings=[booking(1, 1), booking(2, 2)], raw_subscription_events=events
    )
    arr_df = revenue_metrics(spark, data_dir).where("metric_name = 'ARR'")
    expected = {"ALL": 240, "UNMATCHED": 120, md5(b"1").hexdigest(): 120}
    assert dict(values(arr_df, "dimension_value", "metric_value")) == expected


def test_hours_are_summed_as_decimals_without_overflow(spark, data_dir_with):
    hours = [
        ("Half", "20"),
        ("Half", "0.1"),
        ("Half", ""),
        ("Half", None),
        ("Huge", "1e30"),
        ("None", "4d"),
    ]
    reports = [
        report(n, str(n), vendor_name=vendor, hours_spent=text)
        for n, (vendor, text) in enumerate(hours)
    ]
    metrics_df = vendor_utilization_metrics(
        spark, data_dir_with(raw_work_orders=reports)
    )
    hours_per_job = dict(
        values(
            metrics_df.where("unit = 'HOURS_PER_JOB'"),
            "dimension_value",
            "metric_value",
        )
    )
    assert hours_per_job == {"Half": 5.03, "Huge": 1e30, "None": None}


def test_hours_of_any_magnitude_are_summed_exactly(spark, data_dir_with):
    hours = {
        "Net": ["100000000.005", "-100000000"],
        "Six": ["100000000", "0.05", *[""] * 4],
        "Wide": ["1.1e21", "2.2e21", "-3.3e21", "5", "-0.005"],
        "Negative": ["-5", "0.005"],
    }
    entries = [(vendor, text) for vendor, texts in hours.items() for text in texts]
    reports = [
        report(n, str(n), vendor_name=vendor, hours_spent=text)
        for n, (vendor, text) in enumerate(entries)
    ]
    metrics = vendor_utilization_metrics(
        spark, data_dir_with(raw_work_orders=reports)
    ).collect()
    actual = {(row.dimension_value, row.unit): row.metric_value for row in metrics}
    assert [actual[vendor, "HOURS"] for vendor in hours] == [
        0.01,
        100000000.05,
        5.0,
        -5.0,
    ]
    assert actual["Six", "HOURS_PER_JOB"] == 16666666.68


def test_company_response_time_is_averaged_over_orders_not_vendors(
    spark, data_dir_with
):
    reports = [
        report(1, "a"),
        report(2, "b"),
        report(3, "c", vendor_name="ALL", completed_at="2025-07-01 16:00:00"),
    ]
    metrics_df = vendor_response_metrics(
        spark, data_dir_with(raw_work_orders=reports)
    ).where("unit = 'HOURS'")
    assert values(metrics_df, "dimension_type", "dimension_value", "metric_value") == [
        ("COMPANY", "ALL", 4),
        ("VENDOR", "ALL", 8),
        ("VENDOR", "Yard", 2),
    ]


def test_new_booking_merges_existing_components_idempotently(spark, warehouse):
    def add_batch(timestamp, *bookings):
        batch_df = get_current_bookings(create_raw_df(spark, "raw_bookings", bookings))
        return read_components(
            add_to_components(warehouse["owner_components"], batch_df, timestamp)
        )

    isolated_booking = booking(3, 8, raw_contact="777", hull_id=None)
    add_batch(
        day(1),
        booking(1, 5),
        booking(2, 7, raw_contact="555", hull_id="B"),
        isolated_booking,
    )
    initial_files = warehouse["owner_components"].read(["bookings"]).inputFiles()
    batch = booking(4, 10, hull_id="B"), booking(5, 8)
    extended_df = add_batch(day(2), *batch)
    assert values(extended_df, "booking_id", "old_component_id", "component_id") == [
        ("10", None, "10"),
        ("5", "5", "10"),
        ("7", "7", "10"),
        ("8", "8", "8"),
    ]
    assert to_multiset(add_batch(day(2), *batch)) == to_multiset(extended_df)
    remapped_ids = values(
        add_batch(day(3), booking(6, 1, raw_contact="777")),
        "old_component_id",
        "component_id",
    )
    assert remapped_ids == [(None, "1"), *[("10", "1")] * 3, ("8", "1")]
    assert set(initial_files) < set(warehouse["owner_components"].read().inputFiles())


@pytest.mark.parametrize("booking_id", [5, None])
def test_batch_without_new_bookings_preserves_components(
    spark, data_dir_with, booking_id
):
    data_dir = data_dir_with(
        raw_bookings=[
            booking(1, 5),
            booking(2, 7),
            booking(3, booking_id, synced_at=day(60)),
        ]
    )
    assert values(extend_owner_components(spark, data_dir), "*") == [
        ("5", "5", "5"),
        ("7", "5", "5"),
    ]


def test_check_failure_count_matches_violation_count(spark):
    df = create_literal_df(
        spark,
        [(code,) for code in ["a", "a", "a", "b", "c", "", None, None]],
        "code string",
    )
    checks = [not_null("code"), unique("code"), accepted_values("code", ["b"])]
    failures = dict(
        values(run_checks({"codes": (df, checks)}), "check_name", "failures")
    )
    assert failures == {"not_null": 2, "unique": 1, "accepted_values": 3}
    assert failures == {check.name: check.violations(df).count() for check in checks}


def test_orphan_rows_fail_referential_integrity_check(spark):
    with pytest.raises(OrphanRowsError, match="order_vendor: 2 rows"):
        require_referential_integrity(
            Relationship("order_vendor", spark.range(5), spark.range(3))
        )
