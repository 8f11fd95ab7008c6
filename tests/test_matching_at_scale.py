"""Test the shuffle behavior of learned owner matching."""

from tests.plans import get_shuffle_keys, written_plans
from tests.support import booking, values
from tideledger.learning.owner_matching import resolve_owners_learned


def test_anchor_selection_does_not_shuffle_profile_parts_column(spark, data_dir_with):
    data_dir = data_dir_with(
        raw_bookings=[booking(i, i, marina_code="N Q") for i in range(3)]
    )
    with written_plans() as get_plans:
        assert (
            len(set(values(resolve_owners_learned(spark, data_dir), "owner_id"))) == 1
        )
    [plan] = get_plans("/followers-")
    assert "parts#" not in plan and len(get_shuffle_keys(plan)) == 2
