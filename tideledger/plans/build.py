"""Build and validate the warehouse layers. Each layer reads the persisted tables upstream of it."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tideledger.entities.boats import build_boat_dimension
from tideledger.entities.owners import build_owner_dimension
from tideledger.marts.kpis import executive_kpis
from tideledger.operators.concurrency import run_concurrently
from tideledger.operators.joins import Lookup
from tideledger.operators.merge import is_keyed
from tideledger.operators.ranking import best_in_files
from tideledger.quality.rules import check_tables
from tideledger.sources.category_lookup import (
    lookup_entries,
    build_service_category_lookup,
)
from tideledger.sources.raw import EPOCH, RawLogs, read_raw
from tideledger.sources.warehouse import Warehouse
from tideledger.staging.bookings import clean_bookings, get_first_versions
from tideledger.staging.incremental import (
    Coverage,
    load_new_bookings,
    merge_work_orders,
)
from tideledger.staging.versions import with_run_timestamp
from tideledger.staging.work_orders import (
    categorize,
    clean_work_orders,
    get_latest_reports,
)

LAYERS = {
    "lookup": ("category_lookup",),
    "staging": ("bookings", "work_orders"),
    "intermediate": ("boats", "owners"),
    "marts": ("kpis",),
}
CHECKED_LAYERS = ("staging", "intermediate", "marts")
LAYER_OF = {table: layer for layer, tables in LAYERS.items() for table in tables}


def read_stored_bookings(warehouse: Warehouse) -> DataFrame:
    """Read one row per booking from staging, whether it was loaded in full or incrementally."""
    staging_table = warehouse["bookings"]
    return (
        staging_table.read()
        if is_keyed(staging_table)
        else get_first_versions(staging_table.read(), best_in_files)
    )


def read_stored_work_orders(warehouse: Warehouse) -> DataFrame:
    """Read one row per work order from staging, whether it was loaded in full or incrementally."""
    staging_table = warehouse["work_orders"]
    return (
        staging_table.read()
        if is_keyed(staging_table)
        else get_latest_reports(staging_table.read(), best_in_files)
    )


def get_last_build_time(warehouse: Warehouse) -> datetime:
    """Return the timestamp of the run that last built the KPIs."""
    micros = warehouse["kpis"].read().select(F.unix_micros("calculated_at")).first()[0]
    return EPOCH + timedelta(microseconds=micros)


@dataclass(frozen=True)
class FullBuild:
    """A full refresh of every table. Staging keeps all raw rows, including every version and duplicate.

    ``source`` identifies which subset of the records ``logs`` contains.
    """

    warehouse: Warehouse
    logs: RawLogs
    category_map: DataFrame
    run_time: datetime
    source: str = "raw"

    @classmethod
    def from_folders(
        cls,
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str | None = None,
        run_time: datetime | None = None,
    ) -> "FullBuild":
        """Create a build from the raw tables in ``data_dir``.

        ``run_time`` must be timezone-aware and defaults to now.
        """
        return cls(
            Warehouse(spark, warehouse_dir),
            RawLogs.read(spark, data_dir),
            read_raw(spark, data_dir, "service_category_map"),
            run_time or datetime.now(UTC),
        )

    def rows(self, table: str) -> DataFrame:
        """Compute a table's contents from its upstream tables."""
        match table:
            case "category_lookup":
                return lookup_entries(self.category_map)
            case "bookings":
                return with_run_timestamp(
                    clean_bookings(self.logs.bookings), self.run_time
                )
            case "work_orders":
                staged = categorize(
                    clean_work_orders(self.logs.work_orders), self.categories()
                )
                return with_run_timestamp(staged, self.run_time)
            case "boats":
                return build_boat_dimension(read_stored_bookings(self.warehouse))
            case "owners":
                return build_owner_dimension(read_stored_bookings(self.warehouse))
            case "kpis":
                owners = self.warehouse["owners"].read()
                kpis = executive_kpis(
                    self.subscription_events(),
                    owners,
                    read_stored_work_orders(self.warehouse),
                )
                return with_run_timestamp(kpis, self.run_time, "calculated_at")
        raise KeyError(table)

    def categories(self) -> Lookup:
        """Load the persisted service category table as a ``Lookup``."""
        return build_service_category_lookup(self.warehouse["category_lookup"].read())

    def subscription_events(self) -> DataFrame:
        """Return the subscription events visible to this run. They have no staging table."""
        return self.logs.subscriptions

    def build_table(self, table: str) -> None:
        """Refresh one warehouse table."""
        self.warehouse[table].replace(self.rows(table))

    def build_layers(self, *layers: str) -> None:
        """Build the layers in the given order. Tables within a layer are built concurrently."""
        for layer in layers:
            run_concurrently(
                self.warehouse.spark,
                *(partial(self.build_table, table) for table in LAYERS[layer]),
            )

    def build_all(self) -> None:
        """Build every layer. Owners and boats depend only on bookings, so they don't wait for work orders."""

        def build_bookings_and_dimensions() -> None:
            self.build_table("bookings")
            self.build_layers("intermediate")

        self.build_layers("lookup")
        run_concurrently(
            self.warehouse.spark,
            build_bookings_and_dimensions,
            partial(self.build_table, "work_orders"),
        )
        self.build_layers("marts")

    def ingest(self) -> "FullBuild":
        """Write the lookup table and a snapshot of the raw logs, and return a build that reads from them."""
        writes = [
            partial(self.warehouse[f"input_{name}"].replace, log)
            for name, log in self.logs.by_source().items()
        ]
        *raw_tables, _ = run_concurrently(
            self.warehouse.spark, *writes, partial(self.build_layers, "lookup")
        )
        return replace(
            self,
            logs=RawLogs(
                *(table.read().drop("synced_month") for table in raw_tables),
                best_in_files,
            ),
        )


class IncrementalBuild(FullBuild):
    """An incremental run that reads records synced before ``run_time`` and keeps one staged row per ID."""

    def is_overtaken(self) -> bool:
        """Return whether a later run has already loaded data that this run would overwrite with stale rows."""
        return self.run_time < Coverage.of(self.warehouse["work_orders"]).run_time

    def build_table(self, table: str) -> None:
        if self.is_overtaken():
            return
        target = self.warehouse[table]
        deduplicate = self.logs.choose
        if table == "bookings":
            load_new_bookings(
                target, self.logs.bookings, self.run_time, choose=deduplicate
            )
        elif table == "work_orders":
            reports = self.logs.work_orders
            merge_work_orders(
                target,
                reports,
                self.categories(),
                self.run_time,
                source=self.source,
                choose=deduplicate,
            )
        else:
            super().build_table(table)

    def subscription_events(self) -> DataFrame:
        return self.logs.as_of(self.run_time).subscriptions


def check_layers(
    warehouse: Warehouse, layers: Sequence[str], run_time: datetime | None = None
) -> list[Row]:
    """Run data quality checks on the layers' tables, writing one row per check to ``check_results``."""
    tables = {
        table: warehouse[table].read() for layer in layers for table in LAYERS[layer]
    }
    layer = F.coalesce(
        *(F.when(F.col("table_name") == table, LAYER_OF[table]) for table in tables)
    )
    results = with_run_timestamp(
        check_tables(tables).withColumn("layer", layer), run_time, "checked_at"
    )
    return (
        warehouse["check_results"]
        .replace_partitions(results, layers)
        .read(layers)
        .collect()
    )
