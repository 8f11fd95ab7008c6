"""Test the shuffle behaviour of the quarantine step."""

from tests.plans import get_shuffle_keys, written_plans
from tests.support import booking, make_event, report, values
from tideledger.quality.quarantine import validate_and_quarantine_logs
from tideledger.sources.raw import RawLogs


def test_validation_does_not_shuffle_full_records(spark, warehouse, data_dir_with):
    data_dir = data_dir_with(
        raw_bookings=[booking(1, 7), booking(2, 7), booking(3, None), booking(3, None)],
        raw_work_orders=[report(4, "a")],
        raw_subscription_events=[make_event(5, "s")],
    )
    with written_plans() as get_plans:
        validate_and_quarantine_logs(RawLogs.read(spark, data_dir), warehouse)
    assert values(warehouse["screened_bookings"].read(), "record_id", "verdict") == [
        (1, "clean"),
        (3, "quarantined"),
    ]
    assert [get_shuffle_keys(plan) for plan in get_plans("/screened_")] == [[], [], []]
