"""Tests that trigger every data quality check and quarantine rule. All test data is synthetic."""

from tests.support import booking, day, make_event, report, values
from tideledger.quality.findings import (
    check_accepted_status,
    check_completion_times,
    check_duplicate_keys,
)
from tideledger.quality.quarantine import quarantine_staged_rows
from tideledger.quality.rules import (
    check_tables,
    validate_intermediate_layer,
    validate_mart_layer,
    validate_staging_layer,
)

# One row per table that passes all checks; '#' is a placeholder for the row number.
VALID_ROWS = {
    "bookings": {
        "booking_id": "#",
        "customer_full_name": "Ann Lee",
        "hull_id": "H",
        "slip_fee": 1.0,
    },
    "work_orders": {
        "work_order_id": "#",
        "vendor_name": "Yard",
        "service_category": "Unknown",
        "hours_spent": 1.0,
        "status": "IN PROGRESS",
        "created_at_utc": day(2),
        "completed_at_utc": day(2),
    },
    "owners": {"owner_id": "#", "owner_name": "Ann Lee"},
    "boats": {"boat_id": "#", "hull_id": "#"},
    "kpis": {
        "metric_id": "#",
        "metric_group": "REVENUE",
        "dimension_type": "COMPANY",
        "dimension_value": "ALL",
        "metric_name": "ARR",
        "metric_value": 1.0,
        "unit": "USD",
        "calculated_at": day(1),
    },
}
OPTIONAL_COLUMNS = {"status", "completed_at_utc"}
LABEL_COLUMNS = {"status", "metric_group", "dimension_type", "metric_name", "unit"}


def get_failed_checks(results_df):
    return values(
        results_df.where("NOT passed"),
        "table_name",
        "check_name",
        "column_name",
        "failures",
    )


def run_checks_with_changes(spark, changes_by_table):
    def build_df(table, changes):
        base_rows = (
            {name: str(n) if v == "#" else v for name, v in VALID_ROWS[table].items()}
            for n in range(99)
        )
        return spark.createDataFrame(
            [
                row | change
                for row, change in zip(base_rows, [{}, {}, *changes], strict=False)
            ]
        )

    return check_tables(
        {table: build_df(table, changes) for table, changes in changes_by_table.items()}
    )


def test_valid_rows_pass_all_34_checks(spark):
    assert (
        values(
            run_checks_with_changes(spark, dict.fromkeys(VALID_ROWS, ())),
            "failures",
            "passed",
        )
        == [(0, True)] * 34
    )


def test_all_34_checks_count_their_own_violations(spark):
    changes = {table: [] for table in VALID_ROWS}
    changes["work_orders"] = [
        {"status": "COMPLETED", "completed_at_utc": end}
        for end in (None, day(1), day(2))
    ]
    expected = [
        ("work_orders", "completed_has_time", "completed_at_utc", 1),
        ("work_orders", "completed_valid_times", "completed_at_utc", 2),
    ]
    for table, row in VALID_ROWS.items():
        for column, value in row.items():
            changes[table].append({column: None})
            if column not in OPTIONAL_COLUMNS:
                expected.append((table, "not_null", column, 1))
            if value == "#" or column in LABEL_COLUMNS:
                changes[table] += [{column: "odd"}] * 3
                expected.append(
                    (table, "unique" if value == "#" else "accepted_values", column, 1)
                )
    assert len(expected) == 34
    assert get_failed_checks(run_checks_with_changes(spark, changes)) == sorted(
        expected
    )


def test_invalid_raw_data_fails_checks_in_affected_layers(spark, data_dir_with):
    data_dir = data_dir_with(
        raw_bookings=[
            booking(1, 1, slip_fee="free"),
            booking(2, 1),
            booking(3, 3, hull_id=None),
        ],
        raw_work_orders=[report(1, "a", hours_spent="4d")],
        raw_subscription_events=[make_event(1, "s")],
    )
    assert get_failed_checks(validate_staging_layer(spark, data_dir)) == [
        ("bookings", "not_null", "hull_id", 1),
        ("bookings", "not_null", "slip_fee", 1),
        ("bookings", "unique", "booking_id", 1),
        ("work_orders", "not_null", "hours_spent", 1),
    ]
    assert get_failed_checks(validate_intermediate_layer(spark, data_dir)) == [
        ("boats", "not_null", "hull_id", 1)
    ]
    assert get_failed_checks(validate_mart_layer(spark, data_dir)) == [
        ("kpis", "not_null", "metric_value", 2)
    ]


def test_quarantine_validates_only_deduplicated_records(spark, data_dir_with):
    data_dir = data_dir_with(
        raw_bookings=[
            *(booking(1, 1, slip_fee="free", hull_id=None), booking(2, 1)),
            *(booking(3, 2), booking(4, 2, slip_fee=None)),
            *[booking(5, None)] * 2,
        ],
        raw_work_orders=[
            *(report(1, "a", status="void"), report(2, "a")),
            report(3, "b", status="completed ", vendor_name=None),
            report(4, "c", created_at="12:30"),
            report(5, "d", status=None),
        ],
        raw_subscription_events=[
            make_event(1, "s", mrr_amount=None),
            make_event(2, "t", mrr_amount=None, event_type="churn"),
        ],
    )
    assert values(quarantine_staged_rows(spark, data_dir), "*") == [
        ("bookings", 1, "hull_id,slip_fee"),
        ("bookings", 5, "booking_id"),
        ("subscriptions", 1, "mrr_amount"),
        ("work_orders", 3, "bad_status,vendor_name"),
        ("work_orders", 4, "bad_times,created_at_utc"),
    ]


def test_findings_include_violation_details(spark, data_dir_with):
    reports = [
        *[report(1, "copied", status="Void")] * 2,
        *(
            report(2, "amended", completed_at=" "),
            report(3, "amended", completed_at="2025-07-01 07:59:59"),
        ),
        report(4, "undated", created_at="03/14/2025"),
        report(5, "instant", completed_at="2025-07-01 03:00:00-05:00"),
    ]
    data_dir = data_dir_with(raw_work_orders=reports)
    problems = values(check_completion_times(spark, data_dir), "record_id", "problem")
    assert problems == [
        (2, "NO_COMPLETION_TIME"),
        (3, "REVERSED"),
        (4, "NO_CREATION_TIME"),
    ]
    assert values(check_accepted_status(spark, data_dir), "status", "row_count") == [
        ("VOID", 2)
    ]
    duplicates = [
        row[1:4] for row in values(check_duplicate_keys(spark, data_dir), "*")
    ]
    assert duplicates == [("amended", 2, 2), ("copied", 2, 1)]
