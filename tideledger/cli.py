"""Build, check and query a marina warehouse. The exit status is 1 if a gate or a check fails, or work is left."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tideledger.jobs import all_jobs
from tideledger.plans.build import (
    CHECKED_LAYERS,
    LAYERS,
    FullBuild,
    IncrementalBuild,
    check_layers,
)
from tideledger.plans.delivery import vacuum_expired_versions, hand_over
from tideledger.plans.erasure import erase_owners
from tideledger.plans.gates import (
    FAILED,
    to_step_results,
    publish_if_valid,
    run_gated,
    run_incremental_gated,
)
from tideledger.plans.recovery import resume_build
from tideledger.reports.stored import REPORTS, StoredLayers
from tideledger.session import cluster_session, local_session
from tideledger.sources.category_lookup import (
    read_category_csv,
    build_service_category_lookup,
)
from tideledger.sources.literals import create_literal_df
from tideledger.sources.sync_feed import ingest_sync_feed, read_landed_logs
from tideledger.sources.warehouse import Warehouse
from tideledger.staging.subscriptions import read_subscription_events
from tideledger.streaming import live_kpis, loads, monitors
from tideledger.streaming.batches import StreamJob, read_landed

# Source table and job for each stream. Two of them depend on a table written by a previous build.
STREAMS: dict[str, tuple[str, StreamJob]] = {
    "subscriptions": ("sync_feed", loads.land_subscriptions),
    "bookings": ("raw_bookings", loads.insert_bookings),
    "work_orders": (
        "raw_work_orders",
        lambda df, wh: loads.upsert_work_orders(
            df, wh, build_service_category_lookup(wh["category_lookup"].read())
        ),
    ),
    "owner_mrr": (
        "raw_subscription_events",
        lambda df, wh: live_kpis.track_owner_mrr(df, wh, wh["owners"].read()),
    ),
    "vendor_kpis": ("raw_work_orders", live_kpis.track_vendor_kpis),
    "vendor_daily_jobs": ("raw_work_orders", monitors.count_daily_jobs),
    "status_changes": ("raw_work_orders", monitors.emit_status_changes),
    "report_quality": ("raw_work_orders", monitors.monitor_quality),
}
ORDERED_STREAMS = ("bookings", "status_changes")
BUILD_MODES = ("full", "incremental", "incremental-gated", "gated", "publish", "resume")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in ``argv`` (default: the process arguments) and return the exit status."""
    options = _build_parser().parse_args(argv)
    return options.command(options)


def _list(_options: argparse.Namespace) -> int:
    for name, job in all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run(options: argparse.Namespace) -> int:
    job = all_jobs()[options.job]
    kwargs = {
        key: value
        for key in ("warehouse_dir", "run_time", "start", "end")
        if (value := getattr(options, key))
    }
    if unsupported := kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{options.job} takes no {' or '.join(sorted(unsupported))}")
    return _output_result(
        job(_get_session(options), options.data_dir, **kwargs), options.output
    )


def _report(options: argparse.Namespace) -> int:
    spark = _get_session(options)
    layers = StoredLayers(
        Warehouse(spark, options.warehouse_dir),
        read_subscription_events(spark, options.data_dir),
    )
    return _output_result(REPORTS[options.report].rows(layers), options.output)


def _output_result(result: DataFrame, output_path: str | None) -> int:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)
    return 0


def _build(options: argparse.Namespace) -> int:
    if options.mode == "resume" and not options.run_time:
        raise SystemExit("resuming needs --run-time, which identifies the run")
    if options.layers and options.mode not in ("full", "incremental"):
        raise SystemExit(f"a {options.mode} build always covers all layers")
    if options.quarantine and options.mode != "incremental-gated":
        raise SystemExit("--quarantine goes with --mode incremental-gated")
    spark = _get_session(options)
    build_cls = (
        IncrementalBuild if options.mode.startswith("incremental") else FullBuild
    )
    build = build_cls.from_folders(
        spark, options.data_dir, options.warehouse_dir, options.run_time
    )
    if options.from_feed:
        ingest_sync_feed(spark, options.data_dir, options.warehouse_dir)
        build = replace(build, logs=read_landed_logs(build.warehouse))
    if options.lookup_csv:
        build = replace(
            build, category_map=read_category_csv(spark, options.lookup_csv)
        )

    gated_runners = {
        "gated": lambda: run_gated(build),
        "publish": lambda: publish_if_valid(build),
        "incremental-gated": lambda: to_step_results(
            run_incremental_gated(build, options.quarantine)
        ),
    }
    if options.mode in gated_runners:
        steps = gated_runners[options.mode]()
        for step in steps:
            print(f"{step.name:20}{step.status}")
        return 1 if any(step.status == FAILED for step in steps) else 0
    if options.mode == "resume":
        built_tables = resume_build(build)
    else:
        layers = [layer for layer in LAYERS if layer in (options.layers or LAYERS)]
        build.build_layers(*layers)
        built_tables = [table for layer in layers for table in LAYERS[layer]]
    print("built:", ", ".join(built_tables) or "nothing")
    return 0


def _check(options: argparse.Namespace) -> int:
    results = check_layers(
        Warehouse(_get_session(options), options.warehouse_dir), options.layers
    )
    for check in results:
        status = "passed" if check.passed else f"FAILED ({check.failures})"
        print(
            f"{check.table_name:13}{check.column_name:20}{check.check_name:23}{status}"
        )
    return 0 if all(check.passed for check in results) else 1


def _stream(options: argparse.Namespace) -> int:
    spark = _get_session(options)
    table, job = STREAMS[options.stream]
    if options.max_bytes and options.stream in ORDERED_STREAMS:
        raise SystemExit(
            f"{options.stream} needs its records in sync order, which --max-bytes could break"
        )
    source_stream = read_landed(spark, options.landing_dir, table, options.max_bytes)
    writer = job(source_stream, Warehouse(spark, options.warehouse_dir))
    trigger = (
        {"processingTime": f"{options.every} seconds"}
        if options.every
        else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()
    return 0


def _clean_up(options: argparse.Namespace) -> int:
    warehouse = Warehouse(_get_session(options), options.warehouse_dir)
    for name in options.compact:
        warehouse[name].compact()
    for path in vacuum_expired_versions(
        warehouse, timedelta(hours=options.retention_hours)
    ):
        print(path)
    return 0


def _publish(options: argparse.Namespace) -> int:
    print(
        hand_over(Warehouse(_get_session(options), options.warehouse_dir)).folder.path
    )
    return 0


def _erase(options: argparse.Namespace) -> int:
    spark = _get_session(options)
    requests = create_literal_df(
        spark, [(contact,) for contact in options.contacts], "raw_contact string"
    )
    events = (
        read_subscription_events(spark, options.data_dir) if options.data_dir else None
    )
    paths_to_delete = erase_owners(
        Warehouse(spark, options.warehouse_dir), requests, events
    )
    for path in paths_to_delete:
        print(path)
    return 1 if paths_to_delete else 0


def _get_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or (
        local_session(options.local) if options.local else cluster_session()
    )


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tideledger", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, tuned for small inputs",
    )
    commands = parser.add_subparsers(required=True)
    run_time_kwargs = {
        "type": _parse_utc_timestamp,
        "help": "ISO time of the run, UTC unless it has an offset",
    }
    output_kwargs = {
        "help": "write the result to this new Parquet folder instead of showing its top"
    }

    commands.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run = commands.add_parser("run", help="run one job")
    run.set_defaults(command=_run)
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("data_dir", help="folder of the raw tables")
    run.add_argument(
        "--warehouse",
        dest="warehouse_dir",
        help="keep the tables that the job stores here",
    )
    run.add_argument("--run-time", **run_time_kwargs)
    run.add_argument(
        "--start", type=date.fromisoformat, help="the first day of a range to repair"
    )
    run.add_argument("--end", type=date.fromisoformat, help="the day after its last")
    run.add_argument("--output", **output_kwargs)

    report = commands.add_parser(
        "report", help="serve one report from a warehouse's stored layers"
    )
    report.set_defaults(command=_report)
    report.add_argument("report", choices=REPORTS)
    report.add_argument("data_dir", help="folder of the subscription events")
    report.add_argument("warehouse_dir")
    report.add_argument("--output", **output_kwargs)

    build = commands.add_parser(
        "build", help="build the warehouse or some of its layers"
    )
    build.set_defaults(command=_build)
    build.add_argument("data_dir", help="folder of the raw tables")
    build.add_argument("warehouse_dir")
    build.add_argument("--mode", choices=BUILD_MODES, default="full")
    build.add_argument(
        "--quarantine",
        action="store_true",
        help="set faulty records aside before a gated load",
    )
    build.add_argument("--layers", nargs="+", choices=LAYERS)
    build.add_argument("--run-time", **run_time_kwargs)
    build.add_argument(
        "--from-feed",
        action="store_true",
        help="land the sync feed and build from all that has landed",
    )
    build.add_argument(
        "--lookup-csv", help="take the service categories from this CSV file"
    )

    check = commands.add_parser("check", help="run the data checks on stored layers")
    check.set_defaults(command=_check)
    check.add_argument("warehouse_dir")
    check.add_argument(
        "--layers", nargs="+", choices=CHECKED_LAYERS, default=CHECKED_LAYERS
    )

    stream = commands.add_parser(
        "stream", help="follow a folder in which Parquet files land"
    )
    stream.set_defaults(command=_stream)
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument("landing_dir")
    stream.add_argument("warehouse_dir")
    stream.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; by default, stop when caught up",
    )
    stream.add_argument(
        "--max-bytes", type=int, help="work a backlog off in batches of about this size"
    )

    publish = commands.add_parser(
        "hand-over", help="write the current boats, owners and KPIs as plain Parquet"
    )
    publish.set_defaults(command=_publish)
    publish.add_argument("warehouse_dir")

    erase = commands.add_parser(
        "erase",
        help="erase owners; lists the replaced folders that must still be removed",
    )
    erase.set_defaults(command=_erase)
    erase.add_argument("warehouse_dir")
    erase.add_argument(
        "contacts",
        nargs="+",
        metavar="contact",
        help="an email or a phone, in any form",
    )
    erase.add_argument(
        "--data-dir",
        help="folder of the subscription events, if the warehouse has no copy",
    )

    cleanup = commands.add_parser(
        "tidy", help="list the folders that no table uses any more; deletes nothing"
    )
    cleanup.set_defaults(command=_clean_up)
    cleanup.add_argument("warehouse_dir")
    cleanup.add_argument(
        "--compact",
        nargs="+",
        default=(),
        metavar="TABLE",
        help="first merge these tables' small files",
    )
    cleanup.add_argument(
        "--retention-hours",
        type=float,
        default=0,
        help="leave out what was replaced more recently",
    )
    return parser
