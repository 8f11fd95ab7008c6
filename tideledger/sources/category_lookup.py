"""Manually maintained lookup table that maps vendor service types to standard categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.functions.text import normalize_text, null_if_empty
from tideledger.jobs import job
from tideledger.operators.joins import Lookup
from tideledger.sources.raw import SCHEMAS, read_raw
from tideledger.sources.scratch import scratch_path
from tideledger.sources.warehouse import Warehouse

# Spreadsheet-style CSV: quotes are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_category_csv(category_map: DataFrame, path: str) -> None:
    """Export the lookup to a new CSV directory for manual editing."""
    category_map.write.options(**_CSV_OPTIONS).csv(path, quoteAll=True, lineSep="\n")


def read_category_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup CSV with a header row. Quoted values may contain commas and line breaks."""
    return (
        spark.read.schema(SCHEMAS["service_category_map"])
        .options(**_CSV_OPTIONS)
        .csv(path, multiLine=True)
    )


def lookup_entries(category_map: DataFrame) -> DataFrame:
    """Add a ``match_key`` to each entry and flag it ``ambiguous`` if the key maps to multiple categories."""
    entries = category_map.select(
        *(null_if_empty(name).alias(name) for name in category_map.columns)
    )
    entries = entries.withColumn("match_key", normalize_text("raw_service_type"))
    ambiguity_flags = entries.groupBy("match_key").agg(
        (F.min("standard_category") != F.max("standard_category")).alias("ambiguous")
    )
    return entries.join(ambiguity_flags, "match_key", "left").select(
        "raw_service_type",
        "standard_category",
        "match_key",
        F.coalesce("ambiguous", F.lit(False)).alias("ambiguous"),
    )


def build_service_category_lookup(category_map: DataFrame) -> Lookup:
    """Build a lookup with one ``service_category`` per ``match_key``, so joins can't duplicate work orders.

    Conflicts resolve to the category that sorts first. Empty entries are dropped.
    """
    valid_entries = category_map.where(
        (F.col("raw_service_type") != "") & (F.col("standard_category") != "")
    )
    categories = valid_entries.groupBy(
        normalize_text("raw_service_type").alias("match_key")
    ).agg(F.min("standard_category").alias("service_category"))
    return Lookup(categories, ["match_key"])


def read_service_categories(spark: SparkSession, data_dir: str) -> Lookup:
    """Read the raw category map from ``data_dir`` as a lookup ready for joining."""
    return build_service_category_lookup(
        read_raw(spark, data_dir, "service_category_map")
    )


@job
def load_category_lookup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the lookup as CSV, load that file as the lookup table, and flag conflicting entries."""
    csv_path = scratch_path(spark, "category-csv")
    write_category_csv(read_raw(spark, data_dir, "service_category_map"), csv_path)
    entries = lookup_entries(read_category_csv(spark, csv_path))
    return Warehouse(spark, warehouse_dir)["category_lookup"].replace(entries).read()
