"""Schema evolution and schema drift detection for the sync feed's streams."""

import hashlib
import re
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.jobs import job
from tideledger.operators.merge import upsert
from tideledger.sources.raw import read_raw
from tideledger.sources.scratch import materialize
from tideledger.sources.sync_feed import STREAMS, SYNC_COLUMNS, parse_payload_fields
from tideledger.sources.tables import Table
from tideledger.sources.warehouse import Warehouse
from tideledger.staging.versions import newest_first
from tideledger.staging.work_orders import get_latest_reports

# Fields are stored as strings unless listed here. Inferred types could vary from batch to batch.
FIELD_TYPES = {"crew_size": "bigint"}

_BATCH_BOUNDARIES = (datetime(2025, 3, 1, tzinfo=UTC), datetime(2025, 6, 1, tzinfo=UTC))


def column_name(field: str) -> str:
    """Return a field's column name. Reserved or non-snake_case names are sanitized and given a hash suffix."""
    if re.fullmatch(r"[a-z][a-z0-9_]*", field) and field not in (
        *SYNC_COLUMNS,
        "synced_month",
        "write",
    ):
        return field
    digest = hashlib.sha256(field.encode()).hexdigest()[:8]
    return f"field_{re.sub(r'[^a-z0-9]+', '_', field.lower())}_{digest}"


def merge_evolving_batch(table: Table, feed: DataFrame) -> Table:
    """Upsert a batch's work order records, with one column for each payload field in the batch."""
    records = feed.where(F.col("stream_name") == "work_orders").withColumn(
        "fields", parse_payload_fields()
    )
    records = materialize(records, "records")
    field_name_rows = (
        records.select(F.explode(F.map_keys("fields"))).distinct().collect()
    )
    fields = sorted({"work_order_id", *(name for (name,) in field_name_rows)})
    flattened = records.select(
        *SYNC_COLUMNS, *(_value(field).alias(column_name(field)) for field in fields)
    )
    return upsert(table, get_latest_reports(flattened), "work_order_id", newest_first())


def profile_field_usage(feed: DataFrame) -> DataFrame:
    """Return record counts, first and last sync times and an ``is_new`` flag per known stream and top-level field."""
    records = feed.where(F.col("stream_name").isin(*STREAMS)).dropDuplicates(
        ["record_id"]
    )
    exploded = records.withColumn("fields", parse_payload_fields()).withColumn(
        "field_name", F.explode_outer(F.array_distinct(F.map_keys("fields")))
    )
    declared_fields = [
        f"{name}.{column}"
        for name, stream in STREAMS.items()
        for column in stream.schema.names
    ]
    return (
        exploded.groupBy("stream_name", "field_name")
        .agg(
            F.count("*").alias("records"),
            F.count(F.try_element_at("fields", "field_name")).alias("filled_records"),
            F.min("synced_at").alias("first_synced_at"),
            F.max("synced_at").alias("last_synced_at"),
        )
        .where(F.isnotnull("field_name"))
        .withColumn(
            "is_new",
            ~F.concat_ws(".", "stream_name", "field_name").isin(declared_fields),
        )
    )


@job
def evolve_work_order_schema(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the feed's work orders in three batches, adding columns as new fields appear."""
    feed = read_raw(spark, data_dir, "sync_feed")
    table = Warehouse(spark, warehouse_dir)["synced_work_orders"]
    boundary_filters = [
        F.lit(True),
        *(F.col("synced_at") >= F.lit(ts) for ts in _BATCH_BOUNDARIES),
        F.lit(False),
    ]
    for at_or_after_start, at_or_after_end in pairwise(boundary_filters):
        merge_evolving_batch(table, feed.where(at_or_after_start & ~at_or_after_end))

    orders = table.read()
    output_columns = (
        "work_order_id",
        "record_id",
        "vendor_name",
        "status",
        "priority",
        "crew_size",
    )
    missing_columns = [name for name in output_columns if name not in orders.columns]
    null_columns = {
        name: F.lit(None).cast(FIELD_TYPES.get(name, "string"))
        for name in missing_columns
    }
    return orders.withColumns(null_columns).select(*output_columns)


@job
def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields observed in each stream, flagging those missing from its raw table schema."""
    return profile_field_usage(read_raw(spark, data_dir, "sync_feed"))


def _value(field: str) -> Column:
    if field in FIELD_TYPES:
        return F.from_json("payload", f"{field} {FIELD_TYPES[field]}")[field]
    return F.try_element_at("fields", F.lit(field))
