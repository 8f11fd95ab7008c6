"""Helpers for building small raw tables and comparing results. All names and contact details are synthetic."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideledger.sources.files import Folder
from tideledger.sources.raw import SCHEMAS
from tideledger.sql_definitions import build_query


def day(day_number, hour=0):
    """Return a UTC timestamp for the given day and hour, where day 1 is 2025-07-01."""
    return datetime(2025, 7, 1, tzinfo=UTC) + timedelta(days=day_number - 1, hours=hour)


def booking(record_id, booking_id, **values):
    defaults = {
        "customer_full_name": "Ann Lee",
        "raw_contact": "ann@mail.example",
        "boat_name": "Tern",
        "hull_id": "ABC12345D678",
        "slip_fee": "$100",
        "marina_code": "NQ-01",
        "synced_at": day(1),
    }
    return {"record_id": record_id, "booking_id": booking_id} | defaults | values


def report(record_id, work_order_id, **values):
    defaults = {
        "vendor_name": "Yard",
        "raw_service_type": "wash",
        "hours_spent": "2",
        "status": "completed",
        "created_at": "2025-07-01 08:00:00",
        "completed_at": "2025-07-01 10:00:00",
        "synced_at": day(1, 12),
    }
    return {"record_id": record_id, "work_order_id": work_order_id} | defaults | values


def make_event(record_id, sub_id, **values):
    defaults = {
        "customer_email": "ann@mail.example",
        "plan_name": "berth",
        "mrr_amount": Decimal("10.00"),
        "event_type": "created",
        "event_timestamp": day(1),
        "synced_at": day(1),
    }
    return {"record_id": record_id, "sub_id": sub_id} | defaults | values


def create_raw_table(name, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def create_raw_df(spark, name, rows):
    return spark.createDataFrame(create_raw_table(name, rows))


def write_tables(data_dir: Path, **tables) -> str:
    for name in SCHEMAS:
        pq.write_table(
            create_raw_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir, *definition_names):
    """Return a DuckDB connection with a view per raw table and a table per named SQL definition."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    for name in definition_names:
        connection.sql(f"CREATE TABLE {name} AS {build_query(name)}")
    return connection


def to_multiset(data):
    """Return the rows of a DataFrame or Arrow table as a multiset.

    Floats are rounded to ten significant digits, or to three decimals for large values to keep sub-cent precision.
    """
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return Counter(
        tuple(
            _round_float(value) if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )


def _round_float(value):
    return float(f"{value:.10g}") if abs(value) < 1e7 else round(value, 3)


def values(df, *columns):
    """Collect the given columns as a sorted list of tuples."""
    return sorted(
        to_multiset(df.select(*columns)).elements(),
        key=lambda row: [(v is not None, v) for v in row],
    )


@contextmanager
def settings(spark, overrides):
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


# Make small inputs behave like large ones: many tasks and no automatic broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class Crash(Exception):
    """Simulated job failure."""


@contextmanager
def crash_at(table_name, after_publishing=False):
    """Inject a crash just before or after a write to the table is published, and assert that the block fails."""
    original_publish = Folder.publish_text

    def publish_or_crash(folder, name, text):
        should_crash = folder.path.endswith(f"/{table_name}/_versions")
        if after_publishing or not should_crash:
            original_publish(folder, name, text)
        if should_crash:
            raise Crash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (Crash, StreamingQueryException)
    ) as exc_info:
        patch.setattr(Folder, "publish_text", publish_or_crash)
        yield
    assert exc_info.type is Crash or "Crash" in str(exc_info.value)
