"""Apply an updated service category lookup to existing work orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.jobs import job
from tideledger.operators.joins import Lookup
from tideledger.operators.merge import load_all
from tideledger.sources.category_lookup import (
    lookup_entries,
    build_service_category_lookup,
)
from tideledger.sources.raw import read_raw
from tideledger.sources.scratch import materialize
from tideledger.sources.warehouse import Warehouse
from tideledger.staging.versions import with_run_timestamp
from tideledger.staging.work_orders import (
    WORK_ORDER_COLUMNS,
    categorize,
    dedupe_work_orders,
)


def recategorize(warehouse: Warehouse, category_map: DataFrame) -> DataFrame:
    """Replace the lookup and overwrite the ``created_day`` partitions in which an order's category changes.

    Returns the ``record_id``, ``previous_category`` and ``created_day`` of the changed reports. The
    partitions are committed atomically and before the lookup, so an interrupted run is safe to retry.
    """
    table = warehouse["work_orders"]
    categories = build_service_category_lookup(category_map)
    existing = table.read().withColumnRenamed("service_category", "previous_category")
    changed = categorize(existing, categories).where(
        ~F.col("service_category").eqNullSafe(F.col("previous_category"))
    )
    changes = materialize(
        changed.select("record_id", "previous_category", "created_day").distinct(),
        "changes",
    )
    if partitions := table.partitions_of(changes):
        table.replace_partitions(
            categorize(table.read(partitions).drop("service_category"), categories),
            partitions,
        )

    lookup = warehouse["category_lookup"]
    entries = lookup_entries(category_map)
    if (
        not lookup.exists()
        or not entries.exceptAll(lookup.read())
        .union(lookup.read().exceptAll(entries))
        .isEmpty()
    ):
        lookup.replace(entries)
    return changes


@job
def recategorize_work_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the revised lookup, loading the work orders first if needed, and return their old and new categories."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse["work_orders"]
    if not table.exists():
        load_all(
            table,
            with_run_timestamp(dedupe_work_orders(spark, data_dir)),
            "work_order_id",
        )
    changes = recategorize(warehouse, read_raw(spark, data_dir, "revised_category_map"))

    partitions = table.partitions_of(changes)
    day = F.col("created_day").cast("string")
    day_rewritten = F.when(day.isNull(), None in partitions).otherwise(
        day.isin([name for name in partitions if name])
    )
    return (
        Lookup(changes.drop("created_day"), ["record_id"])
        .join_to(table.read(), "work_order_id")
        .select(
            *WORK_ORDER_COLUMNS,
            F.coalesce("previous_category", "service_category").alias(
                "previous_category"
            ),
            day_rewritten.alias("day_rewritten"),
        )
    )
