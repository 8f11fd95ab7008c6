"""Pipeline runs with quality gates: a failed check blocks all downstream layers."""

from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from tideledger.jobs import job
from tideledger.marts.kpis import KPI_SCHEMA
from tideledger.operators.concurrency import run_concurrently
from tideledger.plans.build import (
    CHECKED_LAYERS,
    LAYERS,
    FullBuild,
    IncrementalBuild,
    check_layers,
)
from tideledger.quality.quarantine import validate_and_quarantine_logs
from tideledger.sources.literals import create_literal_df
from tideledger.staging.incremental import get_final_run_times

SUCCESS = "SUCCESS"
FAILED = "FAILED"
SKIPPED = "SKIPPED"


class StepResult(NamedTuple):
    """The outcome of one step of a gated run; ``failed_checks`` is set for test steps that ran."""

    name: str
    status: str
    failed_checks: int | None = None


def build_and_check_layers(build: FullBuild) -> dict[str, list[Row]]:
    """Build and check each layer in order, stopping after the first layer with a failed check.

    Returns the failed checks of each layer that was built.
    """
    failed_checks = {}
    for layer in CHECKED_LAYERS:
        build.build_layers(layer)
        failed_checks[layer] = [
            check
            for check in check_layers(build.warehouse, [layer], build.run_time)
            if not check.passed
        ]
        if failed_checks[layer]:
            break
    return failed_checks


def to_step_results(failed_checks: dict[str, list[Row]]) -> list[StepResult]:
    """Convert the output of ``build_and_check_layers`` into a build step and a test step per layer."""
    steps: list[StepResult] = []
    for layer in CHECKED_LAYERS:
        if layer in failed_checks:
            status = FAILED if failed_checks[layer] else SUCCESS
            steps += [
                StepResult(layer, SUCCESS),
                StepResult(f"test_{layer}", status, len(failed_checks[layer])),
            ]
        else:
            steps += [StepResult(layer, SKIPPED), StepResult(f"test_{layer}", SKIPPED)]
    return steps


def all_succeeded(steps: list[StepResult]) -> bool:
    return all(step.status == SUCCESS for step in steps)


def run_gated(build: FullBuild) -> list[StepResult]:
    """Run the seven steps of the gated pipeline: ingest, then build and test each of the three layers."""
    ingested_build = build.ingest()
    return [
        StepResult("ingest", SUCCESS),
        *to_step_results(build_and_check_layers(ingested_build)),
    ]


def apply_quarantine(build: FullBuild) -> FullBuild:
    """Quarantine invalid records and return a copy of the build that reads only the valid ones."""
    return replace(
        build,
        logs=validate_and_quarantine_logs(build.logs, build.warehouse),
        source="clean",
    )


def run_incremental_gated(
    build: IncrementalBuild, quarantine: bool = False
) -> dict[str, list[Row]]:
    """Run the routine load: update staging incrementally and build each layer only if its upstream layer passed.

    With ``quarantine``, invalid records are quarantined first. Returns the failed checks of each layer
    that was built. Nothing is built if the warehouse already has a later run.
    """
    if build.is_overtaken():
        return {}
    if quarantine:
        build = apply_quarantine(replace(build, logs=build.logs.as_of(build.run_time)))
    build.build_layers("lookup")
    return build_and_check_layers(build)


def publish_if_valid(build: FullBuild) -> list[StepResult]:
    """Build from valid records and overwrite ``published_kpis`` only if every quality gate passes."""
    clean_build = apply_quarantine(build)
    clean_build.build_layers("lookup")
    steps = to_step_results(build_and_check_layers(clean_build))
    if all_succeeded(steps):
        build.warehouse["published_kpis"].replace(build.warehouse["kpis"].read())
    return steps


@job
def run_warehouse_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gated pipeline on all raw rows and on valid records only, and return the step results of both."""
    raw_steps, clean_steps = run_concurrently(
        spark,
        lambda: run_gated(FullBuild.from_folders(spark, data_dir)),
        lambda: run_gated(apply_quarantine(FullBuild.from_folders(spark, data_dir))),
    )
    rows = [
        (scenario, step_no, *step)
        for scenario, steps in (("raw", raw_steps), ("clean", clean_steps))
        for step_no, step in enumerate(steps, start=1)
    ]
    return create_literal_df(
        spark,
        rows,
        "scenario string, step_no int, step string, status string, failed_checks bigint",
    )


@job
def run_warehouse_incremental_gated(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run three gated loads up to the last sync, the first two with quarantine, and return each table's status per run."""
    build = IncrementalBuild.from_folders(spark, data_dir, warehouse_dir)
    rows, last_build_stats = [], {}
    for run_no, run_time in enumerate(
        get_final_run_times(build.logs.horizon()), start=1
    ):
        failed_checks = run_incremental_gated(
            replace(build, run_time=run_time), quarantine=run_no < 3
        )
        for layer in CHECKED_LAYERS:
            for table in LAYERS[layer]:
                status, failure_count = SKIPPED, None
                if layer in failed_checks:
                    failure_count = sum(
                        check.failures
                        for check in failed_checks[layer]
                        if check.table_name == table
                    )
                    status = FAILED if failure_count else SUCCESS
                    last_build_stats[table] = (
                        build.warehouse[table].read().count(),
                        run_no,
                    )
                rows.append(
                    (
                        run_no,
                        table,
                        status,
                        failure_count,
                        *last_build_stats.get(table, (None, None)),
                    )
                )
    schema = "run_no int, table_name string, status string, failures bigint, row_count bigint, built_in_run int"
    return create_literal_df(spark, rows, schema)


@job
def publish_validated_kpis(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Publish and return the KPIs computed from valid records, or return an empty DataFrame if a check fails."""
    build = FullBuild.from_folders(spark, data_dir, warehouse_dir, run_time)
    if not all_succeeded(publish_if_valid(build)):
        return create_literal_df(spark, [], KPI_SCHEMA)
    return build.warehouse["published_kpis"].read().drop("calculated_at")
