"""Idempotent incremental loads. Both completed and interrupted loads are safe to rerun.

Incoming keys must be unique and non-null. The schema evolves additively: new columns are appended
to the table, and existing columns missing from the input are kept.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideledger.operators.joins import semi_join
from tideledger.operators.ranking import best_per_key
from tideledger.sources.scratch import materialize
from tideledger.sources.tables import CommitMetadata, Table


def load_all(
    table: Table, rows: DataFrame, key: str, marks: CommitMetadata | None = None
) -> Table:
    """Overwrite the table for an initial load or full refresh, recording its key in the commit metadata."""
    return table.replace(rows, {"key": key, **(marks or {})})


def is_keyed(table: Table) -> bool:
    """Return whether the table exists and was loaded by this module, and so has one row per key."""
    return "key" in table.version().marks


def insert_new(
    table: Table,
    rows: DataFrame,
    key: str,
    marks: CommitMetadata | None = None,
    among: Column | None = None,
) -> Table:
    """Insert rows whose key is not yet in the table. Existing rows are never updated.

    ``among`` is an optional predicate selecting the existing rows that could match an incoming key.
    Without it, all existing keys are scanned.
    """
    if not table.exists():
        return load_all(table, rows, key, marks)
    if among is not None:
        return table.append(
            rows.join(table.read().where(among).select(key), key, "left_anti"), marks
        )
    rows = materialize(rows, "incoming")
    # Most rows in a replayed log are already loaded, so compare keys before shuffling full rows.
    new_keys = rows.select(key).join(
        semi_join(table.read(), rows, key).select(key), key, "left_anti"
    )
    return table.append(semi_join(rows, materialize(new_keys, "new-keys"), key), marks)


def upsert(
    table: Table,
    rows: DataFrame,
    key: str,
    recency_order: Sequence[Column] = (),
    marks: CommitMetadata | None = None,
) -> Table:
    """Upsert rows into a partitioned table, replacing the entire existing row when keys match.

    With ``recency_order`` (newest first), an existing row that sorts before the incoming one is kept.
    Only partitions that contain a matching key or receive a row are rewritten, so a row that changes
    partition leaves no stale duplicate.
    """
    if not table.exists():
        return load_all(table, rows, key, marks)
    partition_col = table.layout.partition_by
    incoming = materialize(table.layout.with_partition(rows), "incoming")
    if not recency_order:
        _require_unique(incoming, key)
    matched = semi_join(table.read(), incoming, key)
    affected_partitions = table.partitions_of(
        incoming.select(partition_col).union(matched.select(partition_col))
    )
    existing = table.read(affected_partitions)
    if recency_order:
        candidates = existing.unionByName(
            incoming.withColumn("_is_incoming", F.lit(True)), allowMissingColumns=True
        )
        merged = best_per_key(
            candidates, [key], [*recency_order, F.desc("_is_incoming")]
        ).drop("_is_incoming")
    else:
        unmatched = existing.join(incoming.select(key), key, "left_anti")
        merged = unmatched.unionByName(incoming, allowMissingColumns=True)
    return table.replace_partitions(merged, affected_partitions, marks)


def _require_unique(rows: DataFrame, key: str) -> None:
    violation = (
        rows.groupBy(key).count().where((F.col("count") > 1) | F.isnull(key)).first()
    )
    if violation:
        raise ValueError(
            f"can't merge: {key} {violation[key]!r} is null or comes more than once"
        )
