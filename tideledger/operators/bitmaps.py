"""Prefilter rows with a broadcast bitmap to avoid shuffling rows that a later step would drop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_bitmaps(df: DataFrame, value: Column, scope: Column) -> DataFrame:
    """Aggregate each scope's non-negative integers into Spark bitmaps, trimming trailing zero bytes."""
    bit = F.bitmap_bit_position(value + 1)
    bitmap = F.bitmap_construct_agg(bit).substr(F.lit(1), _byte_position(F.max(bit)))
    buckets = df.groupBy(
        scope.alias("_scope"), F.bitmap_bucket_number(value + 1).alias("_bucket")
    )
    return buckets.agg(bitmap.alias("_bitmap"))


def filter_by_bitmaps(
    df: DataFrame, bitmaps: DataFrame, value: Column, scope: Column
) -> DataFrame:
    """Keep rows whose value is set in the output of ``build_bitmaps``, which must be small enough to broadcast."""
    bit = F.bitmap_bit_position(value + 1)
    byte = F.conv(
        F.hex(F.col("_bitmap").substr(_byte_position(bit), F.lit(1))), 16, 10
    ).cast("int")
    in_bucket = (scope == F.col("_scope")) & (
        F.bitmap_bucket_number(value + 1) == F.col("_bucket")
    )
    return df.join(
        F.broadcast(bitmaps),
        in_bucket & (F.bit_get(byte, (bit % 8).cast("int")) == 1),
        "left_semi",
    )


def _byte_position(bit: Column) -> Column:
    return F.shiftright(bit, 3).cast("int") + 1
