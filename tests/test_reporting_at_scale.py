"""Test that stored reports reuse shared computations."""

from tests.plans import written_plans
from tests.support import booking, values
from tideledger.plans.build import FullBuild
from tideledger.reports.stored import StoredLayers, store_reports


def test_reports_stored_together_assign_owners_once(spark, data_dir_with):
    build = FullBuild.from_folders(
        spark, data_dir_with(raw_bookings=[booking(1, 1), booking(2, 2)])
    )
    build.build_all()
    layers = StoredLayers(build.warehouse, build.logs.subscriptions)
    with written_plans() as get_plans:
        store_reports(
            layers, "build_booking_facts", "owner_overview", "marina_fee_summary"
        )
    assert values(layers.read("owner_overview"), "bookings") == [(2,)]
    assert sum("first_booking" in plan for plan in get_plans("/")) == 1
