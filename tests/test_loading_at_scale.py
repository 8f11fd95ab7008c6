"""Test the shuffle behavior of incremental loads."""

from tests.plans import get_shuffle_keys, written_plans
from tests.support import booking, day, report, values
from tideledger.plans.build import IncrementalBuild


def test_initial_load_does_not_shuffle_full_rows_by_business_key(spark, data_dir_with):
    raw_tables = {
        "raw_bookings": [booking(1, 7), booking(2, 7)],
        "raw_work_orders": [report(3, "a"), report(4, "a")],
    }
    build = IncrementalBuild.from_folders(
        spark, data_dir_with(**raw_tables), run_time=day(9)
    )
    with written_plans() as get_plans:
        build.build_layers("lookup", "staging")
    for table, record_id, key in (
        ("bookings", 1, "booking_id"),
        ("work_orders", 4, "work_order_id"),
    ):
        assert values(build.warehouse[table].read(), "record_id") == [(record_id,)]
        assert [
            key in "".join(get_shuffle_keys(plan)) for plan in get_plans(f"/{table}/")
        ] == [False]
