"""Test reports against manually calculated results. All test data is synthetic."""

from datetime import date
from decimal import Decimal
from hashlib import md5

from tests.support import booking, day, make_event, report, values
from tideledger.entities.boats import build_boats
from tideledger.quality.freshness import check_source_freshness
from tideledger.reports.bookings import boat_ownership_history
from tideledger.reports.categories import daily_open_backlog
from tideledger.reports.subscriptions import month_end_mrr_movements
from tideledger.reports.vendors import (
    canonical_vendor_metrics,
    rolling_vendor_response,
    vendor_scorecard,
)


def test_build_boats_deduplicates_and_keeps_longest_name(spark, data_dir_with):
    variants = [
        (9, "ab-1", "Tern II"),
        (10, "AB 1", "TERN II"),
        (11, "Ab1", "Tern"),
        (12, "ab1", None),
    ]
    bookings = [
        booking(record_id, record_id, hull_id=hull, boat_name=name)
        for record_id, hull, name in variants
    ]
    boats_df = build_boats(spark, data_dir_with(raw_bookings=bookings))
    assert values(boats_df, "*") == [(md5(b"boat|AB1").hexdigest(), "AB1", "TERN II")]


def test_ownership_changes_only_on_resale(spark, data_dir_with):
    customers = {
        "RESOLDBOAT": ["Ann Lee", "A. Lee", "Bo Ruiz", None, "Bo Ruiz"],
        "SHAREDBOAT": ["Ann Lee", "Bo Ruiz", "Ann Lee", "Bo Ruiz"],
        "LASTFIRSTBOAT": ["Tuvka Thovdry", "Thovdry, Tuvka"],
        "MISTYPEDBOAT": [
            "Tuvka Thovdry",
            "Tuvka Thovrdy",
            "T. Thovdy",
            "Tvuka Thovdry",
        ],
    }
    visits = [
        (hull, name, day_no)
        for hull, names in customers.items()
        for day_no, name in enumerate(names, start=1)
    ]
    bookings = [
        booking(
            n,
            n,
            hull_id=hull,
            customer_full_name=name,
            raw_contact=None,
            synced_at=day(day_no),
        )
        for n, (hull, name, day_no) in enumerate(visits)
    ]
    history_df = boat_ownership_history(
        spark, data_dir_with(raw_bookings=bookings)
    ).drop("boat_id")
    assert values(history_df, "*") == [
        ("LASTFIRSTBOAT", 1, "Tuvka Thovdry", date(2025, 7, 1), None),
        ("MISTYPEDBOAT", 1, "Tuvka Thovdry", date(2025, 7, 1), None),
        ("RESOLDBOAT", 1, "Ann Lee", date(2025, 7, 1), date(2025, 7, 3)),
        ("RESOLDBOAT", 2, "Bo Ruiz", date(2025, 7, 3), None),
        ("SHAREDBOAT", 1, "Ann Lee", date(2025, 7, 1), None),
    ]


def test_scorecard_compares_vendors_with_company_average(spark, data_dir_with):
    reports = [
        *(report(1, "a"), report(2, "b", vendor_name="Tied")),
        report(3, "c", vendor_name="Slow", completed_at="2025-07-01 16:00:00"),
        report(4, "d", vendor_name="Busy", status="in progress", hours_spent="5"),
    ]
    assert values(
        vendor_scorecard(spark, data_dir_with(raw_work_orders=reports)), "*"
    ) == [
        ("Busy", 1, 5, 5, 0, None, None, None),
        ("Slow", 1, 2, 2, 1, 8, 4, 3),
        ("Tied", 1, 2, 2, 1, 2, -2, 1),
        ("Yard", 1, 2, 2, 1, 2, -2, 1),
    ]


def test_misspelled_vendors_aggregate_under_most_frequent_name(spark, data_dir_with):
    names = [
        "Harbour Yard",
        "Harbour Yard",
        "harbour yard ",
        "Harbor Yard",
        "Sail Loft",
    ]
    data_dir = data_dir_with(
        raw_work_orders=[
            report(n, str(n), vendor_name=name) for n, name in enumerate(names)
        ]
    )
    job_counts_df = canonical_vendor_metrics(spark, data_dir).where(
        "metric_name = 'TOTAL_JOBS'"
    )
    assert values(job_counts_df, "dimension_value", "metric_value") == [
        ("Harbour Yard", 4),
        ("Sail Loft", 1),
    ]


def test_rolling_average_uses_30_day_window(spark, data_dir_with):
    hours = {"2025-07-01": "02", "2025-07-30": "04", "2025-07-31": "12"}
    reports = [
        report(n, dt, created_at=dt, completed_at=f"{dt} {hours[dt]}:00:00")
        for n, dt in enumerate(hours)
    ]
    rolling_df = rolling_vendor_response(spark, data_dir_with(raw_work_orders=reports))
    assert values(rolling_df, "jobs_30d", "avg_response_hours_30d") == [
        (1, 2),
        (2, 3),
        (2, 8),
    ]


def test_backlog_carries_open_orders_forward_on_inactive_days(spark, data_dir_with):
    reports = [
        report(1, "from before", created_at="2025-06-01", status="in progress"),
        report(2, "three days", completed_at="2025-07-03 09:00:00", synced_at=day(3)),
        report(3, "reversed", completed_at="2025-06-30"),
    ]
    backlog_df = daily_open_backlog(spark, data_dir_with(raw_work_orders=reports))
    assert values(backlog_df, "day", "opened", "closed", "open_orders") == [
        (date(2025, 7, 1), 1, 0, 2),
        (date(2025, 7, 2), 0, 0, 2),
        (date(2025, 7, 3), 0, 1, 1),
    ]


def test_mrr_movements_reconcile_with_month_end_totals(spark, data_dir_with):
    changes = [
        ("s", 1, "10", "created"),
        ("t", 2, "20", "created"),
        ("s", 32, "15", "upgraded"),
    ]
    changes += [("t", 33, "18", "downgraded"), ("t", 93, "18", "canceled")]
    events = [
        make_event(
            n,
            sub_id,
            event_timestamp=day(day_no),
            mrr_amount=Decimal(amount),
            event_type=event_type,
        )
        for n, (sub_id, day_no, amount, event_type) in enumerate(changes)
    ]
    assert values(
        month_end_mrr_movements(spark, data_dir_with(raw_subscription_events=events)),
        "*",
    ) == [
        (date(2025, 7, 1), 2, 0, 30, 0, 0, 0, 30),
        (date(2025, 8, 1), 2, 30, 0, 5, 2, 0, 33),
        (date(2025, 9, 1), 2, 33, 0, 0, 0, 0, 33),
        (date(2025, 10, 1), 1, 33, 0, 0, 0, 18, 15),
    ]


def test_lagging_or_empty_source_is_stale(spark, data_dir_with):
    data_dir = data_dir_with(
        raw_bookings=[booking(1, 1), booking(2, 2, synced_at=day(3))],
        raw_work_orders=[report(1, "a")],
    )
    assert values(check_source_freshness(spark, data_dir), "*") == [
        ("bookings", day(3), 0, 48, False),
        ("subscriptions", None, None, None, True),
        ("work_orders", day(1, 12), 36, None, True),
    ]
