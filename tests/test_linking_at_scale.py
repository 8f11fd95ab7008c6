"""Test the operators that minimize shuffle count and size when linking bookings. All contacts are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, values
from tideledger.entities.linked_owners import label_components
from tideledger.operators.joins import (
    partitioned_join,
    with_group_aggregates,
    with_group_totals,
)
from tideledger.operators.ranking import best_in_files, best_per_key
from tideledger.sources.literals import create_literal_df
from tideledger.sources.scratch import materialize


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") > 5, (F.col("id") % 50).cast("string")
    )
    return spark.range(300).withColumn("key", key)


def test_components_are_labeled_with_booking_ids_not_contacts(spark):
    rows = [
        ("1", "cann", "hx"),
        ("2", "cann", "hy"),
        ("3", None, "hy"),
        ("4", None, None),
        ("5", "cbob", None),
    ]
    links = create_literal_df(
        spark, rows, "booking_id string, contact_link string, hull_link string"
    )
    components = dict(values(label_components(links), "booking_id", "component"))
    assert components["1"] == components["2"] == components["3"] in {"1", "2", "3"}
    assert (components["4"], components["5"]) == ("4", "5")


def test_group_aggregates_handle_hot_rare_and_null_keys(skewed):
    aggregates = {"least": F.min("id"), "size": F.count("*")}
    expected = to_multiset(
        with_group_totals(skewed, "key", "id", **aggregates).select(
            "id", "key", *aggregates
        )
    )
    assert (
        to_multiset(
            with_group_aggregates(skewed, "key", "id", hot_key_rows=20, **aggregates)
        )
        == expected
    )


def test_partitioned_join_matches_inner_join_on_skewed_keys(skewed):
    counts = skewed.groupBy("key").count()
    assert to_multiset(
        partitioned_join(skewed, counts, "key", "id", skewed, hot_key_rows=20)
    ) == to_multiset(skewed.join(counts, "key"))


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_best_in_files_deduplicates_identical_rows(spark, max_bytes):
    df = spark.range(0, 70_000, 1, 1).withColumn(
        "key", F.nullif(F.col("id") % 40_000, F.lit(7)).cast("string")
    )
    materialized = materialize(df.union(df), "copies").where("id % 11 > 0")
    deduplicated = best_in_files(materialized, ["key"], [F.desc("id")], max_bytes)
    assert to_multiset(deduplicated) == to_multiset(
        best_per_key(materialized, ["key"], [F.desc("id")])
    )
