"""Mixture-controlled sequence packing using deficit round-robin over one token queue per source.

Each context window is one round. Queues are served in order: each is credited its share of the
remaining capacity, emits as many whole tokens as that credit allows, and carries the remainder to the
next window as its deficit. An exhausted queue's capacity goes to the others, so only the last window
can be partially filled.

Sources without an explicit share are scheduled together as one pooled queue. Within the pool, each
source still has its own target and deficit, regardless of source count or size: see ``share_tree``.

A queue's deficit at any window can be computed from the cumulative capacity offered to it. Each
partition therefore derives its exact starting deficits without waiting for earlier windows, and the
output matches a sequential packer regardless of partitioning.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideledger.llm.ragged import Ragged
from tideledger.llm.share_tree import (
    FORKS_ARROW_TYPE,
    FORKS_TYPE,
    Routes,
    build_leaf_paths,
    multiply_divide,
)
from tideledger.llm.tasks import SLICE_BYTES, WorkerBroadcast, batched_udf
from tideledger.llm.tokens import DocumentTokenizer
from tideledger.operators.joins import Lookup, find_hot_keys
from tideledger.operators.series import with_running_total
from tideledger.sources.scratch import materialize

# Approximate tokens per bucket. Bucketing spreads a large source across many tasks.
BUCKET_TOKENS = 250_000
# A doc_id with more rows than this is salted across all buckets of its source.
HOT_ID_ROWS = 256
# Approximate sources per branch. The pool's tree is built by branch so no task has to hold every source.
SOURCES_PER_BRANCH = 8_192

_WEIGHT_SCALE = 1 << 52
_TOKENS_PER_BATCH = 1 << 18
_PIECE_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class Queue:
    """The token queue for one source, or for the pool if ``source`` is None."""

    source: str | None
    tokens: int
    weight: int


@dataclass(frozen=True)
class RoundRobin:
    """A deficit round-robin schedule: the queues in service order and the window size in tokens."""

    queues: tuple[Queue, ...]
    window: int

    def serve(
        self, queue_index: int, start_window: int, end_window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute one queue's schedule for the windows in ``[start_window, end_window)``.

        Returns the queue's cumulative token count before each window and after the last one, and
        its starting offset within each window.
        """
        sent, preceding_tokens = self.sent_before(
            queue_index, np.arange(start_window, end_window + 1)
        )
        return sent, np.diff(preceding_tokens)

    def sent_before(
        self, queue_index: int, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token counts emitted before each window by this queue and by all preceding queues."""
        remaining_tokens = sum(queue.tokens for queue in self.queues)
        remaining_weight = sum(queue.weight for queue in self.queues)
        capacity = np.minimum(windows * self.window, remaining_tokens)
        remaining_capacity, sent = capacity, 0
        for queue in self.queues[: queue_index + 1]:
            remaining_capacity = remaining_capacity - sent
            remaining_tokens -= queue.tokens
            quota = multiply_divide(
                remaining_capacity, queue.weight, max(remaining_weight, 1)
            )
            # Raise the quota to cover capacity that later queues cannot fill, then cap it at the queue's size.
            sent = np.minimum(
                np.maximum(quota, remaining_capacity - remaining_tokens), queue.tokens
            )
            remaining_weight -= queue.weight
        return sent, capacity - remaining_capacity

    def window_of(self, queue_index: int, positions: np.ndarray) -> np.ndarray:
        """Find the window for each token position in the queue using binary search."""
        windows = np.zeros_like(positions)
        for bit in reversed(
            range(
                (sum(queue.tokens for queue in self.queues) // self.window).bit_length()
            )
        ):
            candidates = windows + (1 << bit)
            windows = np.where(
                self.sent_before(queue_index, candidates)[0] <= positions,
                candidates,
                windows,
            )
        return windows

    def queue_number(self, source: Column) -> Column:
        """Return each source's queue index, defaulting to the pooled queue."""
        sources = [queue.source for queue in self.queues]
        queue_index = F.array_position(F.lit(sources).cast("array<string>"), source) - 1
        return (
            F.when(queue_index >= 0, queue_index)
            .otherwise(sources.index(None))
            .cast("int")
        )


def pack(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    window_size: int,
    shares: Mapping[str, float] | None = None,
    seed: int = 0,
    bucket_tokens: int = BUCKET_TOKENS,
) -> DataFrame:
    """Tokenize documents, split them into pieces and pack the pieces into windows of ``window_size`` tokens.

    ``shares`` sets target proportions for some or all sources. Other sources split the remaining share in
    proportion to their size, or are packed last if none remains. Every token appears exactly once. Each
    piece has ``doc_id``, ``source``, ``doc_tokens``, its ``start`` and ``length`` in the document, its
    ``sequence_id`` and ``offset``, and its ``ids`` as little-endian uint32 values. A piece never exceeds
    its source's allocation in the window, which is a single token for a very rare source.

    Null or empty text encodes to just the end-of-document id, and a null source is treated as a regular
    source. Duplicate rows and rows with null ids are each packed once. Other columns are ignored, and
    empty input produces empty output.
    """
    shares = shares or {}
    if min(shares.values(), default=1) <= 0 or round(sum(shares.values()), 9) > 1:
        raise ValueError("shares must be positive and add up to at most 1")
    tokenizer_bc = WorkerBroadcast(documents.sparkSession, tokenizer)
    encode = batched_udf(
        lambda texts: tokenizer_bc.value.encode(texts).to_bytes(),
        "binary",
        2 * SLICE_BYTES,
    )
    encoded = documents.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        encode("text").alias("ids"),
    ).withColumn(
        "doc_tokens", (F.length("ids") / tokenizer.id_type.itemsize).cast("long")
    )
    encoded = materialize(
        encoded.withColumn("arrival", F.monotonically_increasing_id()), "token-ids"
    )

    queues, sources = _plan_sources(encoded, shares)
    schedule = RoundRobin(queues, window_size)
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("origin")
    bucket_counts = sources.select(
        source_key, F.ceil(F.col("tokens") / bucket_tokens).alias("buckets")
    )
    bucket = F.pmod("lot", F.coalesce("buckets", F.lit(1))).alias("bucket")
    bucketed = (
        Lookup(bucket_counts.where("buckets > 1"), ["origin"])
        .join_to(_with_shuffle_keys(encoded, seed).select("*", source_key), "lot")
        .select("doc_id", "origin", "doc_tokens", "ids", "lot", bucket)
    )
    with_offsets = _with_source_offsets(
        bucketed, Lookup(sources.select(source_key, "forks"), ["origin"])
    )
    split = partial(_split_into_pieces, schedule=schedule, id_type=tokenizer.id_type)
    return with_offsets.withColumn(
        "queue", schedule.queue_number(F.col("source"))
    ).mapInArrow(split, _PIECE_SCHEMA)


def build_source_queues(
    sizes: Mapping[str | None, int], shares: Mapping[str, float]
) -> tuple[Queue, ...]:
    """Build the explicit-share and pooled queues from token counts, ordered by earliest exhaustion."""
    pool_share = max(1 - sum(shares.values()), 0)
    queues = (
        Queue(source, num_tokens, ceil(shares.get(source, pool_share) * _WEIGHT_SCALE))
        for source, num_tokens in {None: 0, **sizes}.items()
    )
    return tuple(
        sorted(
            queues,
            key=lambda q: (q.tokens / q.weight if q.weight else inf, repr(q.source)),
        )
    )


def assemble_sequences(
    pieces: DataFrame, window_size: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per window with its padded ``ids`` and the ``piece_lengths`` for an attention mask."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.call_function(
                "rpad", ids, F.lit(4 * window_size), F.lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
            F.col("pieces.length").alias("piece_lengths"),
        )
    )


def _plan_sources(
    encoded: DataFrame, shares: Mapping[str, float]
) -> tuple[tuple[Queue, ...], DataFrame]:
    """Return the queues and a materialized table of each source's ``tokens`` and share tree path (``forks``)."""
    sizes = materialize(
        encoded.groupBy("source").agg(F.sum("doc_tokens").alias("tokens")),
        "source-sizes",
    )
    branch_count = max(ceil(sizes.count() / SOURCES_PER_BRANCH), 1)
    branches = sizes.withColumns(
        {
            "stated": F.when(F.col("source").isin(list(shares)), F.col("source")),
            "branch": F.pmod(F.xxhash64("source"), F.lit(branch_count)),
        }
    ).groupBy("stated", "branch")
    branch_sizes = defaultdict(dict)
    for queue_key, branch, num_tokens in branches.agg(F.sum("tokens")).collect():
        branch_sizes[queue_key][branch] = num_tokens
    branch_paths = {
        key: build_leaf_paths(counts) for key, counts in branch_sizes.items()
    }

    def with_leaf_paths(group: pa.Table) -> pa.Table:
        token_counts = dict(
            zip(group["source"].to_pylist(), group["tokens"].to_pylist(), strict=True)
        )
        paths = build_leaf_paths(
            token_counts,
            branch_paths[group["stated"][0].as_py()][group["branch"][0].as_py()],
        )
        path_array = pa.array(
            [paths[source] for source in token_counts], FORKS_ARROW_TYPE
        )
        return group.select(["source", "tokens"]).append_column("forks", path_array)

    sources = branches.applyInArrow(
        with_leaf_paths, f"source string, tokens long, forks {FORKS_TYPE}"
    )
    queues = build_source_queues(
        {key: sum(counts.values()) for key, counts in branch_sizes.items()}, shares
    )
    return queues, materialize(sources, "source-forks")


def _with_shuffle_keys(encoded: DataFrame, seed: int) -> DataFrame:
    """Add the shuffle key ``lot``, a seeded hash of ``doc_id`` salted with the stored ``arrival`` for hot ids."""
    hot_id_hashes = [
        id_hash
        for id_hash, _ in find_hot_keys(encoded, ["doc_id"], HOT_ID_ROWS).collect()
    ]
    salt = F.when(F.xxhash64("doc_id").isin(hot_id_hashes), F.col("arrival"))
    return encoded.withColumn("lot", F.xxhash64(F.lit(seed), "doc_id", salt)).drop(
        "arrival"
    )


def _with_source_offsets(bucketed: DataFrame, source_paths: Lookup) -> DataFrame:
    """Add ``source_start``, each document's token offset in its source when ordered by bucket and shuffle key."""
    sizes = bucketed.groupBy("origin", "bucket").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    bucket_starts = with_running_total(sizes, ["origin"], "bucket", "tokens").select(
        "origin",
        "bucket",
        (F.col("running_total") - F.col("tokens")).alias("bucket_start"),
    )
    bucket_window = Window.partitionBy("origin", "bucket").orderBy(
        "lot", "doc_id", "ids"
    )
    offset = F.sum("doc_tokens").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("doc_tokens")
    source_start = (F.col("bucket_start") + F.col("ahead")).alias("source_start")
    return (
        bucketed.withColumn("ahead", offset)
        .join(
            source_paths.join_to(bucket_starts, "bucket").hint("merge"),
            ["origin", "bucket"],
        )
        .select("doc_id", "origin.source", "doc_tokens", "ids", "forks", source_start)
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], schedule: RoundRobin, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        queues, lengths = (batch[name].to_numpy() for name in ("queue", "doc_tokens"))
        splits = (
            np.flatnonzero(
                (np.diff(queues) != 0)
                | (np.diff(lengths.cumsum() // _TOKENS_PER_BATCH) != 0)
            )
            + 1
        )
        for start, end in pairwise([0, *splits.tolist(), len(batch)]):
            yield _split_documents(batch[start:end], schedule, id_type)


def _split_documents(
    documents: pa.RecordBatch, schedule: RoundRobin, id_type: np.dtype
) -> pa.RecordBatch:
    """Split one queue's documents at the boundaries of their sources' per-window allocations."""
    queue_index = documents["queue"][0].as_py()
    routes = Routes.from_lists(documents["forks"])
    ids = Ragged.from_bytes(documents["ids"], id_type)
    starts = documents["source_start"].to_numpy()
    doc_indices, window_ids = _find_candidate_windows(
        starts, ids.lengths, routes, schedule, queue_index
    )

    def count_sent_before(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        queue_sent, preceding_queues_sent = schedule.sent_before(queue_index, windows)
        source_sent, preceding_sources_sent = routes.sent(doc_indices, queue_sent)
        return (
            source_sent - starts[doc_indices],
            preceding_queues_sent + preceding_sources_sent,
        )

    (alloc_start, preceding_start), (alloc_end, preceding_end) = count_sent_before(
        window_ids
    ), count_sent_before(window_ids + 1)
    start = np.maximum(alloc_start, 0)
    length = np.minimum(alloc_end, ids.lengths[doc_indices]) - start
    offset = preceding_end - preceding_start + start - alloc_start
    non_empty = length > 0
    return pa.record_batch(
        {
            name: documents[name].take(doc_indices[non_empty])
            for name in ("doc_id", "source", "doc_tokens")
        }
        | {
            "start": start[non_empty],
            "length": length[non_empty],
            "sequence_id": window_ids[non_empty],
            "offset": offset[non_empty],
            "ids": Ragged.from_lengths(
                ids.values.astype("<u4"), length[non_empty]
            ).to_bytes(),
        }
    )


def _find_candidate_windows(
    starts: np.ndarray,
    token_counts: np.ndarray,
    routes: Routes,
    schedule: RoundRobin,
    queue_index: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return ordered parallel arrays of document indices and the windows that may contain their tokens.

    A document that spans more windows than it has tokens is looked up per token, which avoids
    enumerating the windows where a rare source has no allocation.
    """

    def find_windows(rows: np.ndarray, positions: np.ndarray | int) -> np.ndarray:
        return schedule.window_of(
            queue_index, routes.place_in_queue(rows, starts[rows] + positions)
        )

    first, last = (
        find_windows(np.arange(len(starts)), positions)
        for positions in (0, token_counts - 1)
    )
    windows = Ragged.from_ranges(first, np.minimum(last - first + 1, token_counts))
    doc_indices = windows.row_numbers()
    is_sparse = windows.spread(last - first >= token_counts)
    windows.values[is_sparse] = find_windows(
        doc_indices[is_sparse], windows.positions()[is_sparse]
    )
    is_run_start = windows.run_starts()
    return doc_indices[is_run_start], windows.values[is_run_start]
