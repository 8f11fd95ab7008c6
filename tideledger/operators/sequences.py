"""Detect state changes in per-key event sequences, including heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideledger.operators.joins import HOT_KEY_ROWS, find_hot_keys
from tideledger.operators.ranking import best_per_key
from tideledger.sources.scratch import materialize


def detect_state_changes(
    events: DataFrame,
    key: str,
    prefer: Sequence[Column | str],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return each key's first event and every event whose ``state`` differs from the previous one.

    ``events`` must have a non-null key, a sortable ``position``, a ``state`` struct and a ``weight``
    (the number of changes the event represents). Events with the same key and position are
    deduplicated, keeping the first in ``prefer`` order. Adds ``previous_state``, ``next_position``
    (the position of the next change) and ``change_no`` (the running sum of change weights).

    Regular keys share one shuffle. Hot keys are range-partitioned by position, processed in
    parallel, and combined using one summary row per range.
    """
    hot_hashes = [
        row["_key_hash"] for row in find_hot_keys(events, [key], hot_key_rows).collect()
    ]
    is_hot = F.xxhash64(key).isin(hot_hashes)
    regular_events = best_per_key(
        events.where(~is_hot).repartition(key), [key, "position"], prefer
    )
    changes = _number_changes(
        _filter_state_changes(_with_previous_state(regular_events, [key])), [key]
    )
    if not hot_hashes:
        return changes
    hot_events = best_per_key(events.where(is_hot), [key, "position"], prefer)
    return changes.unionByName(
        _changes_by_range(hot_events, key).select(*changes.columns)
    )


def _with_previous_state(events: DataFrame, group_cols: list[str]) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("position")
    return events.withColumn("previous_state", F.lag("state").over(window))


def _filter_state_changes(events: DataFrame) -> DataFrame:
    return events.where(~F.col("state").eqNullSafe(F.col("previous_state")))


def _number_changes(changes: DataFrame, group_cols: list[str]) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("position")
    return changes.withColumns(
        {
            "change_no": F.sum("weight").over(window),
            "next_position": F.lead("position").over(window),
        }
    )


def _changes_by_range(events: DataFrame, key: str) -> DataFrame:
    # Materialize so that range boundaries aren't resampled each time the DataFrame is used.
    partitioned = events.repartitionByRange(key, "position").withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    group_cols = [key, "_range"]
    cross_range_window = Window.partitionBy(key).orderBy("_range")

    entry_states = (
        partitioned.groupBy(*group_cols)
        .agg(F.max_by("state", "position").alias("_last"))
        .select(
            *group_cols, F.lag("_last").over(cross_range_window).alias("_entry_state")
        )
    )
    lagged = _with_previous_state(
        partitioned.join(entry_states, group_cols), group_cols
    )
    changes = _filter_state_changes(
        lagged.withColumn(
            "previous_state", F.coalesce("previous_state", "_entry_state")
        )
    )
    changes = materialize(_number_changes(changes, group_cols), "range-changes")

    range_summaries = (
        changes.groupBy(*group_cols)
        .agg(F.sum("weight").alias("_weight"), F.min("position").alias("_first"))
        .select(
            *group_cols,
            (F.sum("_weight").over(cross_range_window) - F.col("_weight")).alias(
                "_earlier"
            ),
            F.lead("_first").over(cross_range_window).alias("_following"),
        )
    )
    return changes.join(range_summaries, group_cols).withColumns(
        {
            "change_no": F.col("change_no") + F.col("_earlier"),
            "next_position": F.coalesce("next_position", "_following"),
        }
    )
