"""Sharding with a two-pass external shuffle, using only DataFrame functions.

The first pass partitions the records by a seeded hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket and writes it. Concatenated, the buckets are a uniform
random permutation of the records, and the shards are equal-sized ranges of it. The records cross
the network once; only the buckets' row counts are needed to compute their positions.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideledger.llm.tasks import get_shuffle_partitions
from tideledger.operators.joins import find_hot_keys
from tideledger.operators.series import with_running_total
from tideledger.sources.scratch import materialize

BUCKET_BYTES = 32 * 1024 * 1024
# Spark arrays are immutable, so every swap copies the bucket's index array. This limit keeps the copy cheap.
BUCKET_ROWS = 1_024


def compute_num_buckets(
    records: DataFrame,
    record_bytes: Column,
    bucket_bytes: int = BUCKET_BYTES,
    bucket_rows: int = BUCKET_ROWS,
) -> int:
    """Return the number of buckets needed to keep the mean bucket within the byte and row limits."""
    row_count, total_bytes = records.agg(F.count("*"), F.sum(record_bytes)).first()
    return max(
        1, ceil(row_count / bucket_rows), ceil((total_bytes or 0) / bucket_bytes)
    )


def shuffle_into_shards(
    records: DataFrame,
    key_cols: Sequence[str],
    num_shards: int,
    num_buckets: int,
    seed: int = 0,
) -> DataFrame:
    """Shuffle records and return ``shard``, ``slot`` (consecutive from 0 per shard) and the ``record`` struct.

    Shard row counts differ by at most one. The order depends on the keys, the seed and the number
    of buckets, and not on the input partitioning, so task retries are deterministic.

    ``key_cols`` should uniquely identify a record, so that duplicate texts and rows from one source
    are distributed like any others. Rows with a duplicate key, including null, each get their own slot.
    A hot key with more rows than a bucket holds is salted by input position, and the bucketed records
    are materialized so that a retry can't reassign them. Columns may have any names and contain nulls.
    Empty input gives an empty result.
    """
    if num_shards < 1 or num_buckets < 1:
        raise ValueError("shards and buckets must be at least 1")
    num_partitions = get_shuffle_partitions(records.sparkSession)
    bucketed = _assign_buckets(records, key_cols, num_buckets, seed)
    counts = bucketed.groupBy("bucket").agg(F.count("*").alias("rows"))
    permutations = (
        with_running_total(counts, [], "bucket", "rows")
        .repartition(num_partitions, "bucket")
        .select(
            "bucket",
            (F.col("running_total") - F.col("rows")).alias("rows_before"),
            F.col("group_total").alias("all_rows"),
            fisher_yates(F.col("rows"), F.xxhash64(F.lit(seed), "bucket")).alias(
                "permutation"
            ),
        )
    )
    row_number = F.row_number().over(Window.partitionBy("bucket").orderBy("key"))
    joined = (
        bucketed.repartition(num_partitions, "bucket")
        .withColumn("arrival", row_number)
        .join(permutations.hint("merge"), "bucket")
    )
    return (
        joined.withColumn(
            "position",
            F.col("rows_before") + F.element_at("permutation", F.col("arrival")),
        )
        .withColumn("shard", F.expr(f"int(position * {num_shards} div all_rows)"))
        .withColumn(
            "slot",
            F.expr(
                f"position - (shard * all_rows + {num_shards - 1}) div {num_shards}"
            ),
        )
        .select("shard", "slot", "record")
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write each shard to ``<path>/shard=N`` in files sorted by slot, and read them back. The path must not exist."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return (
        sharded.sparkSession.read.schema(sharded.schema)
        .parquet(path)
        .select(*sharded.columns)
    )


def fisher_yates(count: Column, seed: Column) -> Column:
    """Return a uniform random permutation of 0 to ``count - 1``. ``count`` must be at least 1.

    This is the inside-out variant: element ``i`` goes to a random index up to ``i``, and the element
    that it displaces moves to the end.
    """

    def swap_in(acc: Column, element: Column) -> Column:
        index = F.pmod(F.xxhash64(seed, element), element + 1).cast("int")
        return F.concat(
            F.slice(acc, 1, index),
            F.array(element),
            F.slice(acc, index + 2, element),
            F.slice(acc, index + 1, 1),
        )

    return F.aggregate(
        F.sequence(F.lit(0), count.cast("int") - 1),
        F.array().cast("array<int>"),
        swap_in,
    )


def _assign_buckets(
    records: DataFrame, key_cols: Sequence[str], num_buckets: int, seed: int
) -> DataFrame:
    hot_key_hashes = [
        key_hash
        for key_hash, _ in find_hot_keys(records, key_cols, BUCKET_ROWS).collect()
    ]
    salt = (
        [
            F.when(
                F.xxhash64(*key_cols).isin(hot_key_hashes),
                F.monotonically_increasing_id(),
            )
        ]
        if hot_key_hashes
        else []
    )
    bucket = F.pmod(F.xxhash64(F.lit(seed), *key_cols, *salt), F.lit(num_buckets))
    bucketed = records.select(
        bucket.alias("bucket"),
        F.struct(*key_cols).alias("key"),
        F.struct("*").alias("record"),
    )
    return materialize(bucketed, "scattered") if hot_key_hashes else bucketed
