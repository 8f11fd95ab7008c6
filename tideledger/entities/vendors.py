"""Vendor dimension keyed by exact name, and fuzzy clustering of spelling variants."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.functions.identity import surrogate_key
from tideledger.functions.text import normalize_text, is_blank
from tideledger.jobs import job
from tideledger.operators.components import with_component
from tideledger.operators.edit_distance import one_edit_links, text_key
from tideledger.operators.joins import with_group_totals
from tideledger.sources.scratch import materialize
from tideledger.sources.warehouse import Warehouse
from tideledger.staging.work_orders import read_work_orders


def vendor_id(vendor_name: str = "vendor_name") -> Column:
    """Derive a surrogate key from the name alone, so fact tables need no join; null for a null name."""
    return F.when(F.isnotnull(vendor_name), surrogate_key(F.lit("vendor"), vendor_name))


def vendor_records(orders: DataFrame) -> DataFrame:
    """Build the vendor dimension: one row per exact name in the current orders."""
    vendors = orders.groupBy("vendor_name").agg(
        F.count("*").alias("jobs"),
        F.min("created_at_utc").alias("first_created_at"),
        F.max("created_at_utc").alias("last_created_at"),
    )
    return vendors.where(F.isnotnull("vendor_name")).select(
        vendor_id().alias("vendor_id"), "*"
    )


def cluster_names(jobs_per_name: DataFrame) -> DataFrame:
    """Return each non-blank ``vendor_name`` and its ``jobs``, with its cluster's ``canonical_name`` and size.

    Names are linked if they are within edit distance 1 after trimming and lower-casing. Clusters are
    connected components, and the spelling with the most jobs becomes the canonical name.
    """
    names = jobs_per_name.where(~is_blank("vendor_name")).withColumn(
        "form", text_key(normalize_text("vendor_name"))
    )
    names = materialize(names, "vendor-names")
    clustered = with_component(
        names,
        "form",
        one_edit_links(names.select(normalize_text("vendor_name"))),
        "vendor_name",
    )
    aggregates = {
        "canonical_name": F.min_by(
            "vendor_name", F.struct(-F.col("jobs"), "vendor_name")
        ),
        "cluster_names": F.count("*"),
        "cluster_jobs": F.sum("jobs"),
    }
    clusters = with_group_totals(clustered, "component", "vendor_name", **aggregates)
    return clusters.select("vendor_name", "jobs", *aggregates)


@job
def build_vendor_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema's vendor table."""
    vendors = vendor_records(read_work_orders(spark, data_dir))
    return Warehouse(spark, warehouse_dir)["vendors"].replace(vendors).read()


@job
def cluster_vendor_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spelling variants that split a vendor's KPIs, and choose a canonical name for each cluster."""
    return cluster_names(
        vendor_records(read_work_orders(spark, data_dir)).select("vendor_name", "jobs")
    )
