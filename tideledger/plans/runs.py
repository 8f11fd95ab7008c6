"""Pipeline runs with non-blocking checks: build every layer and report any failures."""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tideledger.jobs import job
from tideledger.operators.reshape import union_all
from tideledger.plans.build import (
    CHECKED_LAYERS,
    LAYER_OF,
    FullBuild,
    IncrementalBuild,
    check_layers,
)
from tideledger.sources.warehouse import Warehouse
from tideledger.staging.incremental import get_final_run_times

logger = logging.getLogger(__name__)


def run_all_layers(build: FullBuild) -> list[Row]:
    """Build every layer, run all checks in a single job, then log and return the failed checks."""
    build.build_all()
    failed_checks = [
        check
        for check in check_layers(build.warehouse, CHECKED_LAYERS, build.run_time)
        if not check.passed
    ]
    if failed_checks:
        messages = (
            f"{check.table_name}.{check.column_name} {check.check_name} ({check.failures})"
            for check in failed_checks
        )
        logger.warning(
            "checks failed in the run of %s: %s", build.run_time, ", ".join(messages)
        )
    return failed_checks


def backfill_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str) -> None:
    """Produce the same tables as ``run_warehouse_incremental``, building layers downstream of staging only in the last run."""
    build = IncrementalBuild.from_folders(spark, data_dir, warehouse_dir)
    *earlier_runs, last_run = (
        replace(build, run_time=time)
        for time in get_final_run_times(build.logs.horizon())
    )
    for run in earlier_runs:
        run.build_layers("lookup", "staging")
    last_run.build_all()


def warehouse_summary(warehouse: Warehouse) -> DataFrame:
    """Return the layer, row count and latest check results for each built table."""
    row_counts_df = union_all(
        warehouse[table]
        .read()
        .select(
            F.lit(table).alias("table_name"),
            F.lit(layer).alias("layer"),
            F.count("*").alias("row_count"),
        )
        for table, layer in LAYER_OF.items()
    )
    checks_by_table = warehouse["check_results"].read().groupBy("table_name")
    check_summary_df = checks_by_table.agg(
        F.count("*").alias("checks_run"),
        F.count_if(~F.col("passed")).alias("checks_failed"),
        F.sum("failures").alias("failures"),
    )
    return row_counts_df.join(check_summary_df, "table_name", "left").fillna(0)


@job
def run_warehouse_full(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Create or fully refresh a warehouse: build all six tables, run their checks and return a summary."""
    build = FullBuild.from_folders(spark, data_dir, warehouse_dir, run_time)
    run_all_layers(build)
    return warehouse_summary(build.warehouse)


@job
def run_warehouse_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load staging incrementally, rebuild the downstream layers, and return the KPI table.

    Executes one scheduled run if ``run_time`` is given, otherwise three runs up to the last sync.
    Runs that predate the warehouse's latest run are skipped.
    """
    build = IncrementalBuild.from_folders(spark, data_dir, warehouse_dir)
    for time in [run_time] if run_time else get_final_run_times(build.logs.horizon()):
        run = replace(build, run_time=time)
        if not run.is_overtaken():
            run_all_layers(run)
    return build.warehouse["kpis"].read()
