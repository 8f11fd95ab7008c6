"""Boat dimension: one record per normalized hull id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.functions.identity import surrogate_key
from tideledger.jobs import job
from tideledger.operators.edit_distance import one_edit_pairs
from tideledger.sources.scratch import materialize
from tideledger.sources.warehouse import Warehouse
from tideledger.staging.bookings import dedupe_bookings

# Shorter hull ids are placeholders such as 'NA' or 'UNKNOWN'.
MIN_HULL_LENGTH = 8


def name_sort_key(name_col: str) -> Column:
    """Return a struct that sorts a booking's name by descending length, with nulls last.

    Ties are broken by the lowest booking_id. The minimum can be aggregated in stages, and its
    ``name`` field holds the longest name.
    """
    length_order = F.coalesce(-F.length(name_col), F.lit(1))
    return F.struct(
        length_order.alias("brevity"),
        F.col("booking_id"),
        F.col(name_col).alias("name"),
    )


def boat_id(hull_id: Column | str = "hull_id") -> Column:
    """Return the surrogate key for a normalized hull id; null and empty ids get the same key."""
    return surrogate_key(F.lit("boat"), hull_id)


def aggregate_bookings_by_hull(bookings: DataFrame) -> DataFrame:
    """Return the surrogate key, longest name and booking count for each hull id in the current bookings."""
    boats = bookings.groupBy("hull_id").agg(
        F.min(name_sort_key("boat_name"))["name"].alias("boat_name"),
        F.count("*").alias("bookings"),
    )
    return boats.select(boat_id().alias("boat_id"), "*")


def build_boat_dimension(bookings: DataFrame) -> DataFrame:
    """Build the boat dimension from the current bookings."""
    return aggregate_bookings_by_hull(bookings).drop("bookings")


def find_hull_typos(bookings: DataFrame) -> DataFrame:
    """Find pairs of hull ids at edit distance 1, with booking counts and a name match flag as merge evidence."""
    boats = aggregate_bookings_by_hull(bookings).where(
        F.length("hull_id") >= MIN_HULL_LENGTH
    )
    boats = materialize(
        boats.select("hull_id", "bookings", F.lower("boat_name").alias("name")), "boats"
    )
    return one_edit_pairs(boats, "hull_id").select(
        F.col("a.hull_id").alias("hull_a"),
        F.col("b.hull_id").alias("hull_b"),
        F.col("a.bookings").alias("bookings_a"),
        F.col("b.bookings").alias("bookings_b"),
        F.coalesce(F.col("a.name") == F.col("b.name"), F.lit(False)).alias("same_name"),
    )


@job
def build_boats(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the boat table: one record per hull id, with the longest spelling of its name."""
    boats = build_boat_dimension(dedupe_bookings(spark, data_dir))
    return Warehouse(spark, warehouse_dir)["boats"].replace(boats).read()


@job
def near_duplicate_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate boat records whose hull ids differ by one character."""
    return find_hull_typos(dedupe_bookings(spark, data_dir))
