"""Parse the sync feed's JSON records and load them into the raw tables."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, LongType, StructType, TimestampType

from tideledger.functions.numbers import parse_decimal, parse_integer
from tideledger.functions.times import parse_instant
from tideledger.jobs import job
from tideledger.operators.concurrency import run_concurrently
from tideledger.operators.merge import insert_new
from tideledger.sources.raw import SCHEMAS, RawLogs, read_raw, get_sync_date_range
from tideledger.sources.scratch import materialize
from tideledger.sources.warehouse import Warehouse

LOADED = "LOADED"
SYNC_COLUMNS = ("record_id", "synced_at")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class SyncStream:
    """A sync stream's target raw table and business key field."""

    table: str
    key: str

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(SCHEMAS[self.table])


STREAMS = {
    "bookings": SyncStream("raw_bookings", "booking_id"),
    "work_orders": SyncStream("raw_work_orders", "work_order_id"),
    "subscriptions": SyncStream("raw_subscription_events", "sub_id"),
}


def parse_payload_fields(payload: Column | str = "payload") -> Column:
    """Parse top-level fields into a string map. Return null unless the payload is exactly one JSON object."""
    # The parser ignores trailing content after the first value. To detect it, wrap the payload in an
    # array and check that the second element is a sentinel that no payload could contain.
    sentinel = F.xxhash64(payload).cast("string")
    wrapped_json = F.concat(
        F.lit("["), payload, F.lit(',{"end":"'), sentinel, F.lit('"}]')
    )
    parsed = F.from_json(
        wrapped_json, "array<map<string,string>>", _STRICT_JSON_OPTIONS
    )
    # Bind the array to a lambda variable so it is parsed only once for both references.
    validated = F.transform(
        F.array(parsed),
        lambda arr: F.when(F.get(arr, 1)["end"] == sentinel, F.get(arr, 0)),
    )
    return validated[0]


def classify_records(feed: DataFrame) -> DataFrame:
    """Deduplicate on ``record_id`` and add an ``outcome`` of LOADED, MALFORMED or UNKNOWN_STREAM."""
    outcome = (
        F.when(~F.col("stream_name").isin(*STREAMS), "UNKNOWN_STREAM")
        .when(parse_payload_fields().isNull(), "MALFORMED")
        .otherwise(LOADED)
    )
    return feed.dropDuplicates(["record_id"]).withColumn("outcome", outcome)


def unpack_stream(records: DataFrame, stream_name: str) -> DataFrame:
    """Parse a stream's LOADED records into its raw table schema. Values that can't be cast become null."""
    schema = STREAMS[stream_name].schema
    payload_fields = [field for field in schema if field.name not in SYNC_COLUMNS]
    parsed = F.from_json(
        "payload",
        ", ".join(f"{field.name} string" for field in payload_fields),
        _STRICT_JSON_OPTIONS,
    )
    return (
        records.where(
            (F.col("stream_name") == stream_name) & (F.col("outcome") == LOADED)
        )
        .select(*SYNC_COLUMNS, "payload", parsed.alias("texts"))
        .withColumns(
            {
                field.name: _cast_payload_field(field.name, field.dataType)
                for field in payload_fields
            }
        )
        .select(*schema.names)
    )


def land_records(
    records: DataFrame, warehouse: Warehouse, stream_names: Iterable[str] = STREAMS
) -> None:
    """Insert classified records into their raw tables or ``rejected_records``, skipping existing ones."""
    start, end = get_sync_date_range(records)
    # Duplicates share the original's synced_at, so only this time range of each table needs scanning.
    in_date_range = F.col("synced_at").between(F.lit(start), F.lit(end))
    in_month_range = F.col("synced_month").between(
        start.date().replace(day=1), end.date()
    )
    records_by_table = {
        STREAMS[name].table: unpack_stream(records, name) for name in stream_names
    }
    records_by_table["rejected_records"] = records.where(F.col("outcome") != LOADED)
    inserts = (
        partial(
            insert_new,
            warehouse[table_name],
            df,
            "record_id",
            among=in_month_range & in_date_range,
        )
        for table_name, df in records_by_table.items()
    )
    run_concurrently(warehouse.spark, *inserts)


def read_landed_logs(warehouse: Warehouse) -> RawLogs:
    """Read all records from the warehouse's raw tables as input for a build."""
    logs = {
        name: warehouse[stream.table].read().drop("synced_month")
        for name, stream in STREAMS.items()
    }
    return RawLogs(**logs)


@job
def ingest_sync_feed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the feed into the three raw tables, quarantine invalid records, and return each record's outcome."""
    records = materialize(
        classify_records(read_raw(spark, data_dir, "sync_feed")), "sync-records"
    )
    land_records(records, Warehouse(spark, warehouse_dir))
    key_exprs = (
        F.when(
            F.col("stream_name") == name,
            F.from_json("payload", f"{stream.key} string")[stream.key],
        )
        for name, stream in STREAMS.items()
    )
    source_key = F.when(F.col("outcome") == LOADED, F.coalesce(*key_exprs))
    return records.select(
        "record_id",
        "stream_name",
        "outcome",
        source_key.alias("source_key"),
        "synced_at",
    )


def _cast_payload_field(field_name: str, data_type: DataType) -> Column:
    raw_value = F.col("texts")[field_name]
    match data_type:
        case LongType():
            return parse_integer(raw_value)
        case DecimalType():
            return parse_decimal(raw_value, data_type)
        case TimestampType():
            return parse_instant(raw_value)
    # Objects and arrays are read as JSON text, so check the payload to distinguish them from actual strings.
    json_type = F.schema_of_variant(
        F.variant_get(F.try_parse_json("payload"), f"$.{field_name}", "variant")
    )
    return F.when(
        F.left(raw_value, F.lit(1)).isin("{", "[") & (json_type != "STRING"), None
    ).otherwise(raw_value)
