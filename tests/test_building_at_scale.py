"""Tests for shuffles in a full build."""

from tests.plans import get_shuffle_keys, written_plans
from tests.support import booking, values
from tideledger.plans.build import FullBuild


def test_staging_and_reading_bookings_adds_no_shuffle(spark, data_dir_with):
    build = FullBuild.from_folders(
        spark, data_dir_with(raw_bookings=[booking(1, 7), booking(2, 7, hull_id="X")])
    )
    with written_plans() as get_plans:
        build.build_table("bookings")
        build.build_table("boats")
    assert values(build.warehouse["boats"].read(), "hull_id") == [("ABC12345D678",)]
    assert [
        len(get_shuffle_keys(plan))
        for plan in get_plans("/bookings/") + get_plans("/boats/")
    ] == [0, 1]
