"""Resume an interrupted full build."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.jobs import job
from tideledger.operators.reshape import union_all
from tideledger.plans.build import LAYER_OF, FullBuild
from tideledger.sources.tables import TableLayout
from tideledger.sources.warehouse import LAYOUTS, Warehouse


class InjectedFailure(Exception):
    """Raised deliberately to test failure recovery."""


class FailBeforePublish(TableLayout):
    """Injects a worst-case failure: after a table's files are written but before it is published."""

    def write(self, df: DataFrame, path: str) -> None:
        super().write(df, path)
        raise InjectedFailure(path)


def resume_build(build: FullBuild) -> list[str]:
    """Build the tables still pending for this run, identified by its run time, and return their names.

    The run ID and attempt number are committed with each table's data, so the recorded progress
    is always consistent with the table and resuming needs no state outside the warehouse.
    """
    run_id = build.run_time.isoformat()
    metadata_by_table = {
        table: build.warehouse[table].version().marks for table in LAYER_OF
    }
    completed = {
        table: metadata["attempt"]
        for table, metadata in metadata_by_table.items()
        if metadata.get("run") == run_id
    }
    attempt = max(completed.values(), default=0) + 1
    pending = [table for table in LAYER_OF if table not in completed]
    for table in pending:
        build.warehouse[table].replace(
            build.rows(table), marks={"run": run_id, "attempt": attempt}
        )
    return pending


@job
def resume_warehouse_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Inject a failure while writing ``owners``, resume the build, and report which attempt built each table."""
    build = FullBuild.from_folders(spark, data_dir, warehouse_dir)
    failing_warehouse = Warehouse(
        spark, build.warehouse.folder, {**LAYOUTS, "owners": FailBeforePublish()}
    )
    with suppress(InjectedFailure):
        resume_build(replace(build, warehouse=failing_warehouse))
    resume_build(build)
    return union_all(_table_report(build.warehouse, table) for table in LAYER_OF)


def _table_report(warehouse: Warehouse, name: str) -> DataFrame:
    table = warehouse[name]
    return table.read().select(
        F.lit(name).alias("table_name"),
        F.lit(table.version().marks["attempt"]).alias("built_in_attempt"),
        F.count("*").alias("row_count"),
    )
