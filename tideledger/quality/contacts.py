"""Detect shared and high-frequency contacts, which distort owner resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.entities.owners import contact_type, with_identity
from tideledger.functions.text import null_if_empty
from tideledger.jobs import job
from tideledger.sources.raw import read_raw
from tideledger.staging.bookings import clean_bookings, dedupe_bookings

# Per-task sketches are first merged into this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 256


def find_shared_contacts(bookings_df: DataFrame, min_names: int = 3) -> DataFrame:
    """Return contacts in current bookings that appear with at least ``min_names`` (2 or more) distinct names."""
    return (
        with_identity(bookings_df)
        .groupBy("contact")
        .agg(
            F.md5(F.min("booking_id")).alias("owner_id"),
            F.count("contact").alias("bookings"),
            F.count_distinct("name_key").alias("name_keys"),
            F.count_distinct(null_if_empty("hull_id")).alias("hulls"),
        )
        .where((F.col("bookings") > 0) & (F.col("name_keys") >= min_names))
        .select(
            "contact",
            contact_type().alias("contact_type"),
            "owner_id",
            "bookings",
            "name_keys",
            "hulls",
        )
    )


def estimate_frequent_contacts(
    bookings_df: DataFrame, min_share: float = 0.003
) -> DataFrame:
    """Return contacts whose estimated share of rows is at least ``min_share``, with approximate counts.

    A single scan builds a fixed-size frequent-items sketch per task, and only sketches are shuffled.
    The error of a k-item sketch is at most 3.5 / k of all rows, here under a quarter of ``min_share``.
    """
    max_items_tracked = F.lit(round(16 / min_share))
    top_k = F.lit(round(2 / min_share))
    sketches_df = (
        with_identity(bookings_df)
        .select(
            "contact", (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("contact"), max_items_tracked
            ).alias("sketch"),
            F.count("contact").alias("rows"),
        )
    )
    # Group by a constant because a global merge fails in any task that has no sketch.
    merged_df = sketches_df.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    return (
        merged_df.where(F.col("rows") > 0)
        .select(
            "rows",
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
        )
        .where(F.isnotnull("item") & (F.col("count") >= F.col("rows") * min_share))
        .select("item", contact_type("item"), "count")
        .toDF("contact", "contact_type", "approx_rows")
    )


@job
def shared_contact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report emails and phone numbers used with many names, which merge different people into one owner."""
    return find_shared_contacts(dedupe_bookings(spark, data_dir))


@job
def approx_frequent_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent emails and phone numbers in the raw bookings without shuffling rows."""
    return estimate_frequent_contacts(
        clean_bookings(read_raw(spark, data_dir, "raw_bookings"))
    )
