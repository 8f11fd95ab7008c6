"""Keyed streaming state and changelogs for incrementally aggregating each key's latest version.

Each micro-batch appends only its changed keys, sorted by key, and scans only the key ranges that
can contain its own keys. A newer version of a key produces two changelog rows: the new version
with ``sign`` 1 and a retraction of the previous version with ``sign`` -1.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideledger.operators.joins import semi_join
from tideledger.operators.ranking import best_per_key
from tideledger.operators.reshape import explode_variants
from tideledger.sources.scratch import materialize
from tideledger.sources.tables import CommitMetadata, Table
from tideledger.streaming.batches import batch_mark, has_batch

# Tiered compaction fan-in: this many batches are merged into one at each level. This keeps both
# the file count and write amplification logarithmic in the number of batches.
BATCHES_PER_FOLD = 8
# Number of key ranges that a lookup pushes down to the Parquet scan.
KEY_RANGES = 32


class StateTable:
    """Table-backed state store holding the latest row for each key, including the null key."""

    def __init__(self, table: Table, key: str):
        self.table = table
        self.key = key

    def current(self) -> DataFrame:
        """Return the latest row for every key."""
        return self._latest(self.table.read())

    def rows_for(self, batch: DataFrame) -> DataFrame:
        """Return the latest state for the keys in a materialized batch.

        If the state table doesn't exist yet, return an empty DataFrame with the batch's schema.
        """
        if not self.table.exists():
            return batch.limit(0)
        key = F.col(self.key)
        ranges = batch.groupBy(
            key.isNull(), F.pmod(F.hash(key), F.lit(KEY_RANGES))
        ).agg(F.min(key), F.max(key))
        predicates = (
            key.isNull() if is_null else key.between(low, high)
            for is_null, _, low, high in ranges.collect()
        )
        candidates = self.table.read().where(reduce(or_, predicates, F.lit(False)))
        return self._latest(semi_join(candidates, batch, self.key))

    def record(
        self, updates: DataFrame, batch_id: int, metadata: CommitMetadata | None = None
    ) -> None:
        """Append a batch's changed rows, one per key, unless the batch is already committed."""
        if not has_batch(self.table, batch_id):
            self._fold_before(batch_id)
            self.table.append(
                updates.withColumn("batch_id", F.lit(batch_id)),
                {**batch_mark(batch_id), **(metadata or {})},
            )

    def _fold_before(self, batch_id: int) -> None:
        span = 1
        while batch_id and batch_id % (span * BATCHES_PER_FOLD) == 0:
            span *= BATCHES_PER_FOLD
        partitions = [
            partition
            for partition in self.table.partitions()
            if int(partition) >= batch_id - span
        ]
        if len(partitions) > 1:
            compacted = self._latest(self.table.read(partitions)).repartitionByRange(
                self.key
            )
            self.table.replace_partitions(
                compacted.withColumn("batch_id", F.lit(batch_id - 1)), partitions
            )

    def _latest(self, df: DataFrame) -> DataFrame:
        return best_per_key(df, [self.key], [F.desc("batch_id")]).drop("batch_id")


def compute_changelog(
    state: StateTable, versions: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return a materialized changelog for the ``versions`` (one per key) that supersede the state by ``order_by``.

    Versions that tie on ``order_by`` are treated as duplicates. Commit the ``sign`` 1 rows to the state
    as the batch's final write, so that a batch retried before then computes the same changelog.
    """
    key = state.key
    incoming = materialize(versions, "versions")
    candidates = incoming.withColumn("sign", F.lit(1)).unionByName(
        state.rows_for(incoming).withColumn("sign", F.lit(-1))
    )
    value_columns = [name for name in versions.columns if name not in (key, *order_by)]
    version = F.struct(
        F.struct(*order_by).alias("rank"), F.struct(*value_columns).alias("content")
    )
    is_new = F.col("sign") > 0
    changelog = (
        candidates.groupBy(key)
        .agg(
            F.max(F.when(is_new, version)).alias("new"),
            F.max(F.when(~is_new, version)).alias("old"),
        )
        .where(F.isnull("old") | (F.col("new.rank") > F.col("old.rank")))
        .select(
            key,
            explode_variants(
                {"version": F.col("new"), "sign": 1},
                {"version": F.col("old"), "sign": -1},
            ),
        )
        .where(F.isnotnull("version"))
        .select(key, "version.rank.*", "version.content.*", "sign")
    )
    return materialize(changelog, "entries")


def extract_new_versions(changelog: DataFrame) -> DataFrame:
    return changelog.where("sign = 1").drop("sign")


def signed_amount(amount: Column) -> Column:
    """Return ``amount``, negated for retractions. Multiplying by the sign would round high-precision decimals."""
    return F.when(F.col("sign") > 0, amount).otherwise(-amount)


def sum_by_group(df: DataFrame, *group_by: str) -> DataFrame:
    """Group by the given columns and sum all other columns."""
    return df.groupBy(*group_by).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in group_by)
    )
