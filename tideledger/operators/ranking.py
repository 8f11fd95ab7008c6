"""Deduplicate by keeping the top-ranked row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideledger.operators.bitmaps import build_bitmaps, filter_by_bitmaps
from tideledger.operators.joins import BROADCAST_BYTES
from tideledger.sources.scratch import materialize

# Signature shared by ``best_per_key`` and ``best_in_files``.
Deduplicator = Callable[[DataFrame, Sequence[str], Sequence[Column | str]], DataFrame]


def best_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order, treating null as a regular key value.

    Spark plans a rank filtered to 1 as a partial top-1 before the shuffle, so each input task emits
    at most one row per key regardless of skew. Unused columns are still pruned at the scan, which
    an aggregate over full rows would prevent.
    """
    # Spark sorts fastest when rows differ in their first 8 bytes, which IDs like 'WO-0000123' don't.
    hash_prefix = [F.hash(key[0])] if dict(rows.dtypes)[key[0]] == "string" else []
    rank = F.row_number().over(Window.partitionBy(*hash_prefix, *key).orderBy(*order))
    return rows.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def best_in_files(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Deduplicate like ``best_per_key``, for a Parquet scan with only filters or projections applied.

    Only the key, sort columns and each row's file position are shuffled. The selected positions are
    materialized as bitmaps, one bit per row, so every use of the result is a scan that preserves
    file order. Falls back to shuffling full rows if the bitmaps are too large to broadcast.
    """
    if not rows.inputFiles():
        return best_per_key(rows, key, order)
    metadata = rows.metadataColumn("_metadata")
    indexed = rows.withColumns(
        {"_row": metadata["row_index"], "_file": F.xxhash64(metadata["file_path"])}
    )
    position_cols = F.col("_row"), F.col("_file")
    # An ID suffix sorts as fast as a hash but keeps adjacent IDs together, which improves compression.
    key_suffix = F.right(F.col(key[0]).cast("string"), F.lit(8)).cast("binary")
    deduplicated = best_per_key(
        indexed.withColumn("_ending", key_suffix), ["_ending", *key], order
    )
    bitmaps = materialize(build_bitmaps(deduplicated, *position_cols), "winners")
    if (bitmaps.agg(F.sum(F.octet_length("_bitmap"))).first()[0] or 0) > max_bytes:
        return best_per_key(rows, key, order)
    return filter_by_bitmaps(indexed, bitmaps, *position_cols).drop("_row", "_file")
