"""Evaluate the three owner resolution methods against held-out manual reviews."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.entities.linked_owners import build_booking_links, label_components
from tideledger.entities.owners import assign_owners, with_identity
from tideledger.jobs import job
from tideledger.learning.owner_matching import predict_owner_assignments
from tideledger.learning.training import is_held_out
from tideledger.operators.concurrency import run_concurrently
from tideledger.operators.joins import salted_join
from tideledger.operators.reshape import explode_variants, union_all
from tideledger.sources.raw import read_raw
from tideledger.sources.scratch import materialize
from tideledger.staging.bookings import read_bookings


def compare_resolutions(
    resolutions: Mapping[str, DataFrame], reviews: DataFrame
) -> DataFrame:
    """Return evaluation metrics with one row per ``measure`` and one column per resolution method.

    Each resolution maps every booking_id to an owner or null. A reviewed pair is a predicted match
    if both bookings have the same owner. Unlabelled reviews and reviews of unknown bookings are
    ignored, and a ratio with a zero denominator is null.
    """
    owners = union_all(
        df.toDF("booking_id", method) for method, df in resolutions.items()
    )
    owners = owners.groupBy("booking_id").agg(
        F.struct(*(F.max(name).alias(name) for name in resolutions)).alias("of")
    )
    owners = materialize(owners, "resolutions")
    cluster_sizes = (
        owners.select(
            explode_variants(
                *(
                    {"method": method, "owner": F.col("of")[method]}
                    for method in resolutions
                )
            )
        )
        .where(F.isnotnull("owner"))
        .groupBy("method", "owner")
        .agg(F.count("*").alias("bookings"))
    )
    pairs = reviews.where(F.isnotnull("same_owner"))
    for side in "ab":
        pairs = pairs.withColumn(
            "booking_id", F.col(f"booking_id_{side}").cast("string")
        )
        pairs = salted_join(
            pairs,
            owners.withColumnRenamed("of", side),
            ["booking_id"],
            "review_id",
            "inner",
        )

    metrics_by_method = {method: _metric_aggregates(method) for method in resolutions}
    metric_rows = (
        {
            "measure": name,
            **{
                method: metrics[name].cast("double")
                for method, metrics in metrics_by_method.items()
            },
        }
        for name in next(iter(metrics_by_method.values()))
    )
    return union_all([cluster_sizes, pairs]).select(explode_variants(*metric_rows))


@job
def evaluate_owner_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute owner counts, precision, recall and F1 for rule-based, transitive and learned resolution."""
    bookings = with_identity(read_bookings(spark, data_dir)).drop(
        "slip_fee", "record_id", "synced_at"
    )
    bookings = materialize(bookings, "bookings")
    reviews = read_raw(spark, data_dir, "owner_pair_reviews")
    transitive, learned = run_concurrently(
        spark,
        lambda: label_components(build_booking_links(bookings), keep_links=False),
        lambda: predict_owner_assignments(bookings, reviews),
    )
    # Use owner_key rather than its hash, owner_id: it identifies owners in far fewer bytes.
    resolutions = {
        "rules": assign_owners(bookings).select("booking_id", "owner_key"),
        "transitive": transitive.select("booking_id", "component"),
        "learned": learned.select("booking_id", "owner_key"),
    }
    return compare_resolutions(resolutions, reviews.where(is_held_out()))


def _metric_aggregates(method: str) -> dict[str, Column]:
    """Build a method's metric expressions over the union of owner cluster sizes and reviewed pairs."""
    cluster_size = F.when(F.col("method") == method, F.col("bookings"))
    predicted = F.col("a")[method] == F.col("b")[method]
    actual = F.col("same_owner")
    true_positives = F.count_if(predicted & actual)
    false_positives = F.count_if(predicted & ~actual)
    false_negatives = F.count_if(actual) - true_positives
    return {
        "OWNERS": F.count(cluster_size),
        "LARGEST_OWNER": F.coalesce(F.max(cluster_size), F.lit(0)),
        "TRUE_MATCHES": true_positives,
        "FALSE_MATCHES": false_positives,
        "MISSED_MATCHES": false_negatives,
        "PRECISION": F.try_divide(true_positives, true_positives + false_positives),
        "RECALL": F.try_divide(true_positives, true_positives + false_negatives),
        "F1": F.try_divide(
            2 * true_positives, 2 * true_positives + false_positives + false_negatives
        ),
    }
