"""Joins for skewed data, where most rows on the large side may share one key or have a null key.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
It can't when one side is aggregated on the join key, as nearly every dimension in this project is.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Keys with more rows than this are salted across several tasks.
HOT_KEY_ROWS = 50_000
# Track only the most frequent keys, which caps the list at 16 bytes times this number. Any key
# beyond the limit accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 4_096
# Keys are first counted in hash bins, which bounds each task's shuffle output regardless of cardinality.
KEY_BINS = 16_384

BROADCAST_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64


def find_hot_keys(
    df: DataFrame, key: Sequence[str], hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return ``_key_hash`` and ``_key_rows`` for the most frequent keys with over ``hot_key_rows`` rows."""
    return _find_hot_keys_in_bins(
        _find_hot_bins(df, key, hot_key_rows), df, key, hot_key_rows
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: Sequence[str],
    row_id: str,
    how: str = "left",
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join ``facts`` to ``dimension``, salting hot keys. Supports left, inner, semi and anti joins.

    Salts are derived from a hash of ``row_id``, so they are deterministic across task retries.
    Only the dimension rows of hot keys are replicated per salt. The fact keys are read up to three
    times, so materialize ``facts`` first if it is expensive to compute.
    """
    salt_counts = _salt_counts(find_hot_keys(facts, key, hot_key_rows), hot_key_rows)
    return Salts(salt_counts).join(facts, dimension, key, row_id, how)


@dataclass(frozen=True)
class Salts:
    """Per-key salt counts for salted joins.

    ``counts`` holds each hot key's ``_key_hash`` and number of ``_salts``, or is None if no key is hot.

    ``salted_join`` counts keys within its query plan, so the fact subplan appears five times, or 25
    times after a second chained join. Spark replans every copy after each stage and keeps all those
    plans in memory, so jobs with many joins should precompute their salts with ``measured``.
    """

    counts: DataFrame | None = None

    @classmethod
    def measured(
        cls, df: DataFrame, key: Sequence[str], hot_key_rows: int = HOT_KEY_ROWS
    ) -> "Salts":
        """Eagerly compute salt counts from a materialized DataFrame.

        Collects at most ``KEY_BINS`` bins and ``MAX_HOT_KEYS`` keys to the driver.
        """
        hot_bins = _collect_to_local_df(_find_hot_bins(df, key, hot_key_rows))
        if hot_bins is None:
            return cls()
        return cls(
            _collect_to_local_df(
                _salt_counts(
                    _find_hot_keys_in_bins(hot_bins, df, key, hot_key_rows),
                    hot_key_rows,
                )
            )
        )

    def join(
        self,
        facts: DataFrame,
        dimension: DataFrame,
        key: Sequence[str],
        row_id: str,
        how: str = "left",
    ) -> DataFrame:
        """Run a salted join with these counts. The fact key must have the same types as the counted key."""
        # Even a single salt makes both sides come directly from a shuffle, so AQE can split the join.
        salt_count = F.lit(1) if self.counts is None else F.coalesce("_salts", F.lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            hashed = df.withColumn("_key_hash", _typed_key_hash(facts, key))
            if self.counts is not None:
                hashed = hashed.join(F.broadcast(self.counts), "_key_hash", "left")
            return hashed.select(*df.columns, salt.alias("_salt"))

        salted_facts = add_salt(facts, F.pmod(F.hash(row_id), salt_count))
        salted_dimension = add_salt(
            dimension, F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        return salted_facts.join(salted_dimension, [*key, "_salt"], how).drop("_salt")


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Scan the DataFrame and return whether its estimated size is within the broadcast threshold."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


class Lookup:
    """A lookup table, usually small, whose size is checked once to choose a broadcast or salted join."""

    def __init__(
        self, df: DataFrame, key: Sequence[str], max_bytes: int = BROADCAST_BYTES
    ):
        self.rows = df
        self.key = list(key)
        self.is_small = fits_broadcast(df, max_bytes)

    def join_to(self, facts: DataFrame, row_id: str, how: str = "left") -> DataFrame:
        """Join ``facts`` to this table on its key, using ``row_id`` to salt rows that share a hot key."""
        if self.is_small:
            return facts.join(F.broadcast(self.rows), self.key, how)
        return salted_join(facts, self.rows, self.key, row_id, how)


def semi_join(
    df: DataFrame, keys_df: DataFrame, key: str, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``keys_df``, using null-safe equality.

    ``keys_df`` is read twice, so materialize it first. If its keys fit within ``max_bytes``, they
    are broadcast to avoid shuffling ``df``.
    """
    keys = keys_df.select(F.col(key).alias("_wanted"))
    keys = F.broadcast(keys) if fits_broadcast(keys, max_bytes) else keys
    return df.join(keys, F.col(key).eqNullSafe(F.col("_wanted")), "left_semi")


def partitioned_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    row_id: str,
    fact_keys: DataFrame,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Run an inner join that avoids reshuffling a dimension already partitioned by the join key.

    Salting would break that partitioning, so only potentially hot keys are salted. They are detected
    from ``fact_keys``, a materialized DataFrame containing the keys of ``facts``.
    """
    hot_key_filter = _build_hot_key_filter(fact_keys, key, hot_key_rows)
    if hot_key_filter is None:
        return facts.join(dimension, key)
    salted = salted_join(
        facts.where(hot_key_filter),
        dimension.where(hot_key_filter),
        [key],
        row_id,
        "inner",
        hot_key_rows,
    )
    return facts.where(~hot_key_filter).join(dimension, key).unionByName(salted)


def with_group_aggregates(
    df: DataFrame,
    key: str,
    row_id: str,
    hot_key_rows: int = HOT_KEY_ROWS,
    **aggregates: Column,
) -> DataFrame:
    """Add group aggregates like ``with_group_totals``, shuffling the rows only once.

    Only bare aggregate functions are supported. Groups known to be small use a window, and the rest
    use a salted join.
    """
    hot_key_filter = _build_hot_key_filter(df, key, hot_key_rows)
    window = Window.partitionBy(key)
    window_aggregates = {
        name: F.when(F.isnotnull(key), expr.over(window))
        for name, expr in aggregates.items()
    }
    if hot_key_filter is None:
        return df.withColumns(window_aggregates)
    joined = with_group_totals(df.where(hot_key_filter), key, row_id, **aggregates)
    return df.where(~hot_key_filter).withColumns(window_aggregates).unionByName(joined)


def with_group_totals(
    df: DataFrame, key: str, row_id: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without shuffling a whole group to one task, as a window would.

    Rows with a null key get null aggregates. The input is read three or four times.
    """
    aggregated = df.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return salted_join(df, aggregated, [key], row_id)


def _bin(df: DataFrame, key: Sequence[str]) -> Column:
    return F.pmod(_typed_key_hash(df, key), F.lit(KEY_BINS))


def _find_hot_bins(df: DataFrame, key: Sequence[str], hot_key_rows: int) -> DataFrame:
    """Return each ``_bin`` with enough rows to contain a hot key."""
    return (
        df.groupBy(_bin(df, key).alias("_bin"))
        .count()
        .where(F.col("count") > hot_key_rows)
        .select("_bin")
    )


def _find_hot_keys_in_bins(
    hot_bins: DataFrame, df: DataFrame, key: Sequence[str], hot_key_rows: int
) -> DataFrame:
    return (
        df.select(F.xxhash64(*key).alias("_key_hash"), _bin(df, key).alias("_bin"))
        .join(F.broadcast(hot_bins), "_bin", "left_semi")
        .groupBy("_key_hash")
        .agg(F.count("*").alias("_key_rows"))
        .where(F.col("_key_rows") > hot_key_rows)
        .orderBy(F.desc("_key_rows"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )


def _salt_counts(hot_keys: DataFrame, hot_key_rows: int) -> DataFrame:
    salt_count = F.least(
        F.ceil(F.col("_key_rows") / hot_key_rows), F.lit(MAX_SALTS)
    ).cast("int")
    return hot_keys.select("_key_hash", salt_count.alias("_salts"))


def _collect_to_local_df(df: DataFrame) -> DataFrame | None:
    """Collect a small DataFrame and recreate it without its lineage, or return None if it is empty."""
    table = df.toArrow()
    return df.sparkSession.createDataFrame(table) if len(table) else None


def _build_hot_key_filter(df: DataFrame, key: str, hot_key_rows: int) -> Column | None:
    """Return a predicate that matches a superset of the hot keys, or None if no key can be hot."""
    hot_bins = [
        bin_id for (bin_id,) in _find_hot_bins(df, [key], hot_key_rows).collect()
    ]
    return _bin(df, [key]).isin(hot_bins) if hot_bins else None


def _typed_key_hash(df: DataFrame, key: Sequence[str]) -> Column:
    """Hash the key after casting it to its types in ``df``, because int and bigint hash differently."""
    return F.xxhash64(*(F.col(name).try_cast(df.schema[name].dataType) for name in key))
