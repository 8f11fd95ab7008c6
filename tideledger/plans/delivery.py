"""Post-build steps: export the marts and vacuum superseded versions."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.jobs import job
from tideledger.marts.handover import TableExporter
from tideledger.operators.reshape import union_all
from tideledger.plans.build import FullBuild, get_last_build_time
from tideledger.sources.files import Folder
from tideledger.sources.warehouse import Warehouse

# The ID column and label column of each exported table.
_DISPLAY_COLUMNS = {
    "boats": ("boat_id", "boat_name"),
    "owners": ("owner_id", "owner_name"),
    "kpis": ("metric_id", "metric_name"),
}


def hand_over(warehouse: Warehouse) -> TableExporter:
    """Export the marts from the warehouse's latest build."""
    exporter = TableExporter(warehouse)
    exporter.publish(get_last_build_time(warehouse))
    return exporter


def vacuum_expired_versions(
    warehouse: Warehouse, retention: timedelta, tables: list[str] | None = None
) -> list[str]:
    """Delete table and export versions that have been superseded for longer than ``retention``.

    Only folders written by this process are deleted. The paths of the other expired folders are
    returned for the warehouse operator to remove. Must not run concurrently with a write.
    """
    table_names = (
        Folder(warehouse.spark, warehouse.folder).names() if tables is None else tables
    )
    paths = [
        path
        for name in table_names
        for path in warehouse[name].unused_folders(retention)
    ]
    expired_folders = [
        *(Folder(warehouse.spark, path) for path in paths),
        *TableExporter(warehouse).replaced_folders(retention),
    ]
    return [folder.path for folder in expired_folders if not folder.discard_if_own()]


@job
def hand_over_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, days: int = 30
) -> DataFrame:
    """Build and export as of ``days`` before the last sync and as of the last sync, vacuum, and read back the exports."""
    build = FullBuild.from_folders(spark, data_dir, warehouse_dir)
    sync_cutoff = build.logs.horizon()
    for run_time in (sync_cutoff - timedelta(days=days), sync_cutoff):
        replace(build, logs=build.logs.as_of(run_time), run_time=run_time).build_all()
        exporter = hand_over(build.warehouse)
    vacuum_expired_versions(build.warehouse, retention=timedelta(0))
    exported_df = union_all(
        exporter.read(table).withColumns(
            {
                "table_name": F.lit(table),
                "row_id": F.col(id_col),
                "label": F.col(label_col),
            }
        )
        for table, (id_col, label_col) in _DISPLAY_COLUMNS.items()
    )
    return exported_df.select(
        "table_name", "row_id", "label", "metric_value", "built_at"
    )
