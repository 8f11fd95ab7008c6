"""Exact top-k inner product search using Fagin's threshold algorithm.

Candidates and queries are hash-partitioned into blocks by id, and each task searches one candidate
block for one query block. The task sorts the candidates once per dimension. Each query scans the
sorted lists from the highest contribution down, scores every new candidate, and stops once the
upper bound for unseen candidates falls below its k-th best score. Per-block results are then
merged, so neither side has to be broadcast or held in memory in full.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tideledger.llm.ragged import Ragged
from tideledger.llm.tasks import get_shuffle_partitions

# Target number of vector components per block. Each uses about 50 bytes of task memory.
BLOCK_COMPONENTS = 1 << 19

_LONG = np.iinfo(np.int64)
_MAX_EXACT_DOUBLE_INT = 2**53


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Apply ``floor(scale * x)`` to each component; return null if the vector or a component is null or non-finite."""
    doubles = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    is_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's k highest inner products.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to
    the smaller id, and a query with fewer than k candidates returns all of them. Rows with a null
    id, vector or component are dropped. Shorter vectors are zero-padded, and scores are clamped to
    the range of a long. Rows that share an id are deduplicated, keeping the highest score.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    num_query_blocks, num_blocks = (
        _compute_num_blocks(df, block_components) for df in (queries, candidates)
    )
    num_partitions = min(
        get_shuffle_partitions(queries.sparkSession), 4 * num_query_blocks * num_blocks
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        block_count: int,
        other_col: str,
        other_count: int,
    ) -> GroupedData:
        bucketed = df.withColumn(
            block_col, F.pmod(F.hash("vec_id"), F.lit(block_count))
        )
        replicated = bucketed.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))
        )
        return replicated.repartition(num_partitions, "query_block", "block").groupBy(
            "query_block", "block"
        )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, k, skip_own_id)

    matches = (
        group_by_tile(queries, "query_block", num_query_blocks, "block", num_blocks)
        .cogroup(
            group_by_tile(
                candidates, "block", num_blocks, "query_block", num_query_blocks
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class SortedLists:
    """Index over a block of vectors, with row indices sorted in both directions for each dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        ascending = np.argsort(vectors.T, axis=1)
        self.lists = np.concatenate([ascending[:, ::-1], ascending])

    def search(
        self, query: np.ndarray, k: int, is_excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top k row indices, their scores and the number of rows scored. Ties go to the earlier row."""
        num_rows, num_dims = self.vectors.shape
        dimensions = np.flatnonzero(query) if query.any() else np.zeros(1, int)
        list_indices = dimensions + num_dims * (query[dimensions] < 0)
        unseen = ~is_excluded
        top_rows = np.empty(0, np.int64)
        scores = np.empty(0, query.dtype)
        depth = num_scored = 0
        while unseen.any():
            # Growing the scan geometrically between threshold checks at most doubles the final depth.
            next_depth = min(2 * depth + k, num_rows)
            in_batch = np.zeros(num_rows, bool)
            in_batch[self.lists[list_indices, depth:next_depth]] = True
            new_rows = np.flatnonzero(in_batch & unseen)
            unseen[new_rows] = False
            depth = next_depth
            num_scored = num_scored + len(new_rows)

            new_scores = self.vectors.take(new_rows, axis=0) @ query
            eligible = new_scores >= scores[-1] if len(top_rows) == k else slice(None)
            top_rows = np.append(top_rows, new_rows[eligible])
            scores = np.append(scores, new_scores[eligible])
            top_indices = np.lexsort((top_rows, -scores))[:k]
            top_rows = top_rows[top_indices]
            scores = scores[top_indices]

            # Compare strictly: an unseen row that equals the k-th score could still win the tie-break.
            upper_bound = (
                self.vectors[self.lists[list_indices, depth - 1], dimensions]
                @ query[dimensions]
            )
            if len(top_rows) == k and upper_bound < scores[-1]:
                break
        return top_rows, scores, num_scored


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _compute_num_blocks(vectors: DataFrame, block_components: int) -> int:
    num_rows, num_dims = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, min(num_rows, ceil(num_rows * (num_dims or 1) / block_components)))


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    matches: dict[tuple[int, int], int] = {}
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        ids = candidates["vec_id"].to_numpy()
        query_matrix, candidate_matrix = _to_matrices(
            queries["vector"], candidates["vector"]
        )
        index = SortedLists(candidate_matrix)
        fetch_k = k + len(ids) - len(np.unique(ids))
        for query_id, query in zip(
            queries["vec_id"].to_pylist(), query_matrix, strict=True
        ):
            rows, scores, _ = index.search(
                query, fetch_k, (ids == query_id) & skip_own_id
            )
            for vec_id, score in zip(ids[rows].tolist(), scores.tolist(), strict=True):
                matches[query_id, vec_id] = max(
                    min(int(score), _LONG.max),
                    matches.get((query_id, vec_id), _LONG.min),
                )
    columns = (
        np.array([(*pair, score) for pair, score in matches.items()], np.int64)
        .reshape(-1, 3)
        .T
    )
    return pa.table(list(columns), ["query_id", "vec_id", "score"])


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Pad vectors into equal-width matrices, using doubles if inner products stay exact, else Python integers."""
    batches = [Ragged.from_lists(column.combine_chunks()) for column in columns]
    num_dims = max(batch.lengths.max(initial=1) for batch in batches)
    score_bound = num_dims * np.prod(
        [np.abs(batch.values.astype(float)).max(initial=1) for batch in batches]
    )
    matrices = [np.zeros((len(batch), num_dims), np.int64) for batch in batches]
    for matrix, batch in zip(matrices, batches, strict=True):
        matrix[batch.row_numbers(), batch.positions()] = batch.values
    return [
        matrix.astype(float if score_bound < _MAX_EXACT_DOUBLE_INT else object)
        for matrix in matrices
    ]
