"""Export the marts for downstream tools as plain Parquet snapshots containing only the current rows."""

from datetime import UTC, datetime, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideledger.operators.concurrency import run_concurrently
from tideledger.sources.files import COMPRESSION, Folder
from tideledger.sources.warehouse import Warehouse

EXPORTED_TABLES = ("boats", "owners", "kpis")

_PATH_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%fZ"


class TableExporter:
    """Exports tables to ``<warehouse>/handover/<table>``, archiving previous snapshots in ``handover/_replaced``."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.folder = Folder(warehouse.spark, f"{warehouse.folder}/handover")

    def exists(self) -> bool:
        return any(map(self.folder.has, EXPORTED_TABLES))

    def read(self, table: str) -> DataFrame:
        """Read an exported table as plain Parquet."""
        return self.warehouse.spark.read.parquet(self.folder[table].path)

    def publish(self, built_at: datetime) -> None:
        """Export the stored boats, owners and KPIs, adding a ``built_at`` column to each.

        Each snapshot is written to a staging folder and then renamed into place, so readers never
        see a mix of two snapshots and an interrupted export is safe to retry.
        """
        run_concurrently(
            self.warehouse.spark,
            *(partial(self._publish, table, built_at) for table in EXPORTED_TABLES),
        )

    def replaced_folders(self, retention: timedelta = timedelta(0)) -> list[Folder]:
        """List snapshots that were archived, or staged but never published, more than ``retention`` ago."""
        cutoff = (datetime.now(UTC) - retention).strftime(_PATH_TIMESTAMP_FORMAT)
        archive = self.folder["_replaced"]
        return [
            archive[name]
            for name in archive.names()
            if name.endswith(EXPORTED_TABLES) and name[: len(cutoff)] <= cutoff
        ]

    def _publish(self, table: str, built_at: datetime) -> None:
        staging_folder = self._aside(table).claim()
        df = self.warehouse[table].read().withColumn("built_at", F.lit(built_at))
        df.write.parquet(staging_folder.path, compression=COMPRESSION)
        if self.folder.has(table):
            self.folder[table].move_to(self._aside(table))
        staging_folder.move_to(self.folder[table])

    def _aside(self, table: str) -> Folder:
        return self.folder[
            f"_replaced/{datetime.now(UTC).strftime(_PATH_TIMESTAMP_FORMAT)}-{uuid4().hex[:8]}-{table}"
        ]
