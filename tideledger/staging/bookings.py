"""Clean slip bookings and deduplicate them, keeping the first version of each booking."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.functions.identity import (
    contact_email,
    contact_phone,
    normalize_hull_id,
)
from tideledger.functions.numbers import parse_currency
from tideledger.functions.text import strip
from tideledger.jobs import job
from tideledger.operators.ranking import Deduplicator, best_in_files, best_per_key
from tideledger.sources.raw import read_raw
from tideledger.sources.warehouse import Warehouse
from tideledger.staging.versions import SYNC_ORDER, with_run_timestamp


def cleaned_values(raw: Callable[[str], Column] = F.col) -> dict[str, Column]:
    """Return the cleaning expressions by output column; ``raw`` resolves a raw field name to a column."""
    return {
        "customer_full_name": strip(raw("customer_full_name")),
        "customer_email": contact_email(raw("raw_contact")),
        "customer_phone": contact_phone(raw("raw_contact")),
        "boat_name": strip(raw("boat_name")),
        "hull_id": normalize_hull_id(raw("hull_id")),
        "slip_fee": parse_currency(raw("slip_fee")),
        "marina_code": F.upper(strip(raw("marina_code"))),
    }


def clean_bookings(raw: DataFrame) -> DataFrame:
    """Cast and clean every raw row. Extra source columns are passed through after the known ones."""
    column_exprs = {
        "booking_id": F.col("booking_id").cast("string"),
        "record_id": F.col("record_id"),
        **cleaned_values(),
        "synced_at": F.col("synced_at"),
    }
    extra_columns = [
        name
        for name in raw.columns
        if name not in column_exprs and name != "raw_contact"
    ]
    return raw.select(
        *(expr.alias(name) for name, expr in column_exprs.items()), *extra_columns
    )


def get_first_versions(
    bookings: DataFrame, choose: Deduplicator = best_per_key
) -> DataFrame:
    """Return the earliest synced row for each non-null booking_id. Accepts raw or staged rows."""
    return choose(bookings.where(F.isnotnull("booking_id")), ["booking_id"], SYNC_ORDER)


def get_current_bookings(
    raw: DataFrame, choose: Deduplicator = best_per_key
) -> DataFrame:
    """Return one cleaned row per booking. Deduplicates first to avoid parsing discarded versions."""
    return clean_bookings(get_first_versions(raw, choose))


def read_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``dedupe_bookings`` rows in log order, for jobs that go on to write most of the columns."""
    return get_current_bookings(
        read_raw(spark, data_dir, "raw_bookings"), best_in_files
    )


@job
def stage_bookings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fully refresh the staged bookings: clean every raw row and store it by load day and marina."""
    cleaned = clean_bookings(read_raw(spark, data_dir, "raw_bookings"))
    table = Warehouse(spark, warehouse_dir)["bookings"].replace(
        with_run_timestamp(cleaned)
    )
    return table.read().select(*cleaned.columns)


@job
def dedupe_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the booking log to one cleaned row per booking, keeping the first version."""
    return get_current_bookings(read_raw(spark, data_dir, "raw_bookings"))
