"""Shared core of the set similarity joins: candidate generation, verification and clustering.

A join strategy maps a text to a set of 64-bit tokens, and the set to index keys, such that two sets
that reach the Jaccard threshold always share a key. Documents with the same key form a bucket.

* Documents with identical sets are deduplicated, with the lowest id as their representative.
* In a small bucket, every pair that passes the size and positional filters is verified.
* In a large bucket, members are first verified only against the bucket's centre. That connects
  a large cluster of near-duplicates in linear time. Members outside the bucket's largest component
  are then verified against every member that could still match them, using a salted join. Few such
  candidates remain, because the size bound is first tightened with an exact count of the tokens
  unique to each member.

There are no false negatives: a pair is skipped only if it can't be similar or is already connected.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tideledger.functions.numbers import integer_divide
from tideledger.llm.ragged import Ragged
from tideledger.llm.tasks import WorkerBroadcast, batched_udf, slices, struct_of
from tideledger.llm.token_counts import (
    COUNT_CELLS,
    SetExtractor,
    TokenCounts,
    has_frequency_at_most,
)
from tideledger.operators.components import connected_components
from tideledger.operators.joins import Lookup, Salts
from tideledger.operators.ranking import best_per_key
from tideledger.sources.scratch import materialize

SMALL_BUCKET_SIZE = 8
# A key can't overload a task if it contains a token with at most this document frequency.
SAFE_BUCKET_SIZE = 4_096
# Rows that carry a text or have a high join fan-out use a lower salting threshold than usual.
ROWS_PER_SALT = 256
# Sets of this size have so many keys that they often share one by chance. They index one extra
# token, so that a similar pair shares at least two keys.
LARGE_SET_SIZE = 256


@dataclass(frozen=True)
class Postings:
    """Inverted index entries for a batch, as parallel arrays.

    ``row`` is the set's row index and ``token`` a ranked token that the key contains. ``missed`` is how
    many of the set's tokens another set must lack if this is the first key that the two share.
    """

    row: np.ndarray
    key: np.ndarray
    token: np.ndarray
    missed: np.ndarray


@dataclass(frozen=True)
class JoinStrategy:
    """Set extraction and indexing functions. ``postings_of`` takes sets sorted rarest token first, and the threshold."""

    sets_of: SetExtractor
    postings_of: Callable[[Ragged, Fraction], list[Postings]]


def exact_threshold(threshold: float) -> Fraction:
    """Convert the threshold to a fraction, so that a pair exactly at the threshold counts as similar."""
    if not 0.01 <= threshold <= 1:
        raise ValueError("the threshold must lie between 0.01 and 1")
    return Fraction(threshold).limit_denominator(10_000)


def prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return each set's prefix filter length: its keys must cover more tokens than a similar set can lack."""
    max_missing = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    return max_missing + 1 + (sizes >= LARGE_SET_SIZE)


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sets."""
    merged = np.sort(np.concatenate([left, right]))
    return np.count_nonzero(merged[1:] == merged[:-1])


class SetJoin:
    """A similarity self-join of documents (``doc_id``, ``text``). The constructor materializes the index.

    A document with an empty set matches nothing. Duplicate rows each get a result row, rows with a
    null ``doc_id`` match only their exact duplicates, and other columns are ignored.
    """

    def __init__(
        self,
        documents: DataFrame,
        method: JoinStrategy,
        threshold: float,
        count_cells: int = COUNT_CELLS,
    ):
        self._documents = documents.select("doc_id", "text")
        self._method = method
        self._threshold = exact_threshold(threshold)
        profiles = materialize(self._profiles(count_cells), "set-profiles")
        members = _with_group_aggregates(
            profiles.drop("keys", "missed"), "digest", "doc_id", first=F.min("doc_id")
        )
        representative = F.coalesce("first", "doc_id").alias("representative")
        self.members = materialize(
            members.select("doc_id", "size", representative), "members"
        )
        self._buckets = materialize(self._shared_keys(profiles), "buckets")

    def links(self) -> DataFrame:
        """Return all similar pairs of representatives (``doc_id``, ``other_id``); ``members`` maps documents to them.

        The pair count is quadratic in the size of a near-duplicate cluster; ``groups`` avoids enumerating them.
        """
        salts = Salts.measured(self._buckets, ["key"], ROWS_PER_SALT)
        pairs = materialize(self._pairs_in(self._buckets, salts), "candidates")
        return self._verified(pairs, self._texts_of(_get_paired_doc_ids(pairs)))

    def groups(self) -> DataFrame:
        """Return each document's ``size`` and ``component_id``, the lowest doc_id in its connected component."""
        is_small = F.col("members") <= SMALL_BUCKET_SIZE
        large_buckets = self._buckets.where(~is_small)
        centre_pairs = large_buckets.where(
            _can_reach_threshold("member", "centre")
        ).select(*_pair_id_columns("member", "centre"))
        small_bucket_pairs = self._pairs_in(self._buckets.where(is_small), Salts())
        pairs = materialize(
            small_bucket_pairs.union(centre_pairs).distinct(), "candidates"
        )
        texts = self._texts_of(
            _get_paired_doc_ids(pairs).union(large_buckets.select("doc_id"))
        )
        links = materialize(self._verified(pairs, texts), "links")
        labels = materialize(connected_components(links), "components")

        remaining_pairs = materialize(
            self._unsettled_pairs(large_buckets, labels, texts), "candidates"
        )
        if not remaining_pairs.isEmpty():
            new_links = materialize(self._verified(remaining_pairs, texts), "links")
            labels = materialize(
                connected_components(labels.union(new_links)), "components"
            )
        component_ids = _with_group_aggregates(
            labels, "component", "node", least=F.min("node")
        )
        component_ids = component_ids.select(
            F.col("node").alias("representative"), "least"
        )
        salts = Salts.measured(self.members, ["representative"])
        grouped = salts.join(self.members, component_ids, ["representative"], "doc_id")
        return grouped.select(
            "doc_id",
            "size",
            F.coalesce("least", "representative").alias("component_id"),
        )

    def _profiles(self, count_cells: int) -> DataFrame:
        method, threshold = self._method, self._threshold
        counts = WorkerBroadcast(
            self._documents.sparkSession,
            TokenCounts.of(self._documents, method.sets_of, count_cells),
        )

        def compute_profiles(texts: pa.Array) -> pa.Array:
            sets = method.sets_of(texts)
            return _build_set_profiles(
                sets, method.postings_of(counts.value.rarest_first(sets), threshold)
            )

        profile_udf = batched_udf(
            compute_profiles,
            "size long, digest binary, keys array<long>, missed array<int>",
        )
        return self._documents.select(
            "doc_id", profile_udf("text").alias("profile")
        ).select("doc_id", "profile.*")

    def _shared_keys(self, profiles: DataFrame) -> DataFrame:
        """Return one row per shared ``key`` and ``member``, with the bucket's size (``members``) and ``centre``."""
        representatives = best_per_key(
            profiles.where("size > 0"), ["digest"], [F.asc_nulls_last("doc_id")]
        )
        entries = F.inline(F.arrays_zip("keys", "missed")).alias("key", "missed")
        postings = representatives.select("doc_id", "size", entries)

        # Nearly all keys have one member. Those that can't be hot keys are filtered out in a single shuffle.
        may_be_hot = F.col("key").bitwiseAND(1) == 1
        bucket_size = F.count("*").over(
            Window.partitionBy("key", F.when(may_be_hot, F.col("doc_id")))
        )
        shared = (
            postings.withColumn("company", bucket_size)
            .where(may_be_hot | (F.col("company") > 1))
            .drop("company")
        )

        min_missed = F.greatest(
            F.col("missed") - (F.col("size") >= LARGE_SET_SIZE).cast("int"), F.lit(0)
        )
        max_match_size = self._largest_match(F.col("size"), min_missed).alias(
            "largest_match"
        )
        shared = materialize(shared, "postings").select(
            "key",
            "doc_id",
            F.struct("missed", "doc_id", "size", max_match_size).alias("member"),
        )
        aggregates = {
            "members": F.count("*"),
            "centre": F.min("member"),
            "least_size": F.min("member.size"),
        }
        buckets = _with_group_aggregates(shared, "key", "doc_id", **aggregates)
        return buckets.where("members > 1 and member.largest_match >= least_size")

    def _pairs_in(self, buckets: DataFrame, salts: Salts) -> DataFrame:
        others = buckets.select("key", F.col("member").alias("other"))
        joined = salts.join(
            buckets.select("key", "doc_id", "member"),
            others,
            ["key"],
            "doc_id",
            "inner",
        )
        both_large = F.least("member.size", "other.size") >= LARGE_SET_SIZE
        return (
            joined.where(
                _can_reach_threshold("member", "other")
                & (F.col("member.doc_id") < F.col("other.doc_id"))
            )
            .groupBy(
                *_pair_id_columns("member", "other"), both_large.alias("both_long")
            )
            .count()
            .where("count > 1 or not both_long")
            .select("doc_id", "other_id")
        )

    def _largest_match(self, size: Column, missed: Column) -> Column:
        """Return the maximum size of a set that lacks ``missed`` of this set's tokens and is still similar."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            integer_divide((size - missed) * (numerator + denominator), numerator)
            - size
        )

    def _private_tokens(self, texts: DataFrame) -> DataFrame:
        """Return, per ``doc_id``, the exact number of its tokens that occur in none of the other texts."""
        slice_tokens = texts.mapInArrow(
            partial(_find_single_document_tokens, sets_of=self._method.sets_of),
            "token long, doc_id long",
        )
        tokens = slice_tokens.groupBy("token").agg(
            F.max("doc_id").alias("doc_id"), F.count("*").alias("slices")
        )
        return (
            tokens.where("slices = 1")
            .groupBy("doc_id")
            .agg(F.count("*").alias("private"))
        )

    def _unsettled_pairs(
        self, large_buckets: DataFrame, labels: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return the candidate pairs in large buckets that aren't in the same component yet."""
        unique_counts = self._private_tokens(
            texts.join(large_buckets.select("doc_id").distinct(), "doc_id")
        )
        node_info = unique_counts.withColumnRenamed("doc_id", "node").join(
            labels, "node", "full"
        )
        max_match_size = F.least(
            "member.largest_match",
            self._largest_match(F.col("member.size"), F.col("private")),
        )
        members = large_buckets.join(
            node_info, F.col("doc_id") == F.col("node"), "left"
        ).select(
            "key",
            "doc_id",
            "least_size",
            F.col("member").withField("largest_match", max_match_size).alias("member"),
            F.coalesce("component", "doc_id").alias("group"),
        )
        members = materialize(
            members.where("member.largest_match >= least_size"), "crowded"
        )
        largest_groups = best_per_key(
            members.groupBy("key", "group").count(), ["key"], [F.desc("count"), "group"]
        )
        group_salts = Salts.measured(members, ["key", "group"])
        key_salts = Salts.measured(members, ["key"], ROWS_PER_SALT)
        remaining_members = group_salts.join(
            members,
            largest_groups.drop("count"),
            ["key", "group"],
            "doc_id",
            "left_anti",
        ).select(
            "key", F.col("member").alias("other"), F.col("group").alias("other_group")
        )
        joined = key_salts.join(members, remaining_members, ["key"], "doc_id", "inner")
        return (
            joined.where(
                _can_reach_threshold("member", "other")
                & (F.col("group") != F.col("other_group"))
            )
            .select(
                F.least("member.doc_id", "other.doc_id"),
                F.greatest("member.doc_id", "other.doc_id"),
            )
            .toDF("doc_id", "other_id")
            .distinct()
        )

    def _texts_of(self, ids: DataFrame) -> DataFrame:
        id_lookup = Lookup(materialize(ids.distinct(), "candidate-ids"), ["doc_id"])
        return materialize(
            id_lookup.join_to(self._documents, "doc_id", "left_semi"), "candidate-texts"
        )

    def _verified(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Filter pairs by exact Jaccard similarity. The joins carry texts, which are smaller than their token sets."""
        sets_of, (numerator, denominator) = (
            self._method.sets_of,
            self._threshold.as_integer_ratio(),
        )

        def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
            encoded = pa.concat_arrays([left, right]).fill_null("").dictionary_encode()
            sets = sets_of(encoded.dictionary)
            rows = encoded.indices.to_numpy().reshape(2, -1)
            overlap = np.array(
                [intersection_size(sets[i], sets[j]) for i, j in rows.T], np.int64
            )
            return pa.array(
                (overlap > 0)
                & (
                    overlap * (numerator + denominator)
                    >= sets.lengths[rows].sum(axis=0) * numerator
                )
            )

        salts = Salts.measured(_get_paired_doc_ids(pairs), ["doc_id"], ROWS_PER_SALT)
        with_text = salts.join(pairs, texts, ["doc_id"], "other_id", "inner")
        other_texts = texts.toDF("other_id", "other_text")
        with_both_texts = salts.join(
            with_text, other_texts, ["other_id"], "doc_id", "inner"
        )
        return with_both_texts.where(
            batched_udf(is_similar, "boolean")("text", "other_text")
        ).select(*pairs.columns)


def _build_set_profiles(sets: Ragged, parts: list[Postings]) -> pa.Array:
    """Build one profile struct per set. A key's lowest bit flags it as a potential hot key."""
    row, key, token, missed = (
        np.concatenate([getattr(part, name) for part in parts])
        for name in ("row", "key", "token", "missed")
    )
    row_order = np.argsort(row, kind="stable")
    flagged_keys = (
        key << np.uint64(1) | ~has_frequency_at_most(token, SAFE_BUCKET_SIZE)
    ).view(np.int64)
    keys = Ragged.from_lengths(
        flagged_keys[row_order], np.bincount(row, minlength=len(sets))
    )
    return struct_of(
        size=sets.lengths,
        digest=pa.array(
            [xxh3_128_digest(tokens) if len(tokens) else None for tokens in sets],
            pa.binary(),
        ),
        keys=keys.to_lists(),
        missed=keys.holding(missed[row_order].astype(np.int32)).to_lists(),
    )


def _find_single_document_tokens(
    batches: Iterator[pa.RecordBatch], sets_of: SetExtractor
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's distinct tokens. ``doc_id`` is null unless exactly one document in the slice has the token."""
    for batch in batches:
        for rows in slices(batch["text"]):
            sets = sets_of(batch["text"][rows])
            tokens, first_indices, doc_counts = np.unique(
                sets.values, return_index=True, return_counts=True
            )
            doc_ids = batch["doc_id"][rows].take(
                pa.array(sets.row_numbers()[first_indices], mask=doc_counts > 1)
            )
            yield pa.record_batch(
                {"token": tokens.view(np.int64), "doc_id": doc_ids.cast(pa.int64())}
            )


def _with_group_aggregates(
    df: DataFrame, key: str, row_id: str, **aggregates: Column
) -> DataFrame:
    """Join per-key aggregates onto each row of a materialized DataFrame; rows with a null key get nulls."""
    groups = df.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return Salts.measured(df, [key]).join(df, groups, [key], row_id)


def _can_reach_threshold(left: str, right: str) -> Column:
    """Check whether two distinct members can reach the threshold, given their sizes and missed token counts."""
    return F.expr(
        f"{left}.doc_id != {right}.doc_id"
        f" and {left}.size <= {right}.largest_match and {right}.size <= {left}.largest_match"
    )


def _pair_id_columns(left: str, right: str) -> list[Column]:
    return [
        F.col(f"{left}.doc_id").alias("doc_id"),
        F.col(f"{right}.doc_id").alias("other_id"),
    ]


def _get_paired_doc_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select("doc_id").union(pairs.select("other_id"))
