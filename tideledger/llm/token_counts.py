"""Approximate document frequency of each token across the corpus, stored in a fixed-size sketch.

Tokens are hashed to cells, so in a large corpus collisions inflate every cell and no token would
appear rare. The noise floor common to nearly all cells is therefore subtracted, as in the count-mean-min
sketch (Deng and Rafiei, 2007); the result rarely underestimates a count, and only slightly. Similarity
joins use the counts only to sort rare tokens first: any order gives the same result, but a good one
gives fewer candidates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tideledger.llm.ragged import Ragged
from tideledger.llm.tasks import slices

SetExtractor = Callable[[pa.Array], Ragged]

# Each cell takes two bytes when broadcast, and four in a counting task.
COUNT_CELLS = 1 << 23

_STRIPE_CELLS = 1 << 12
# The quantile of the cell counts that is used as the noise floor.
_BACKGROUND_QUANTILE = 0.01
_LEVEL_SHIFT = np.uint64(48)


@dataclass(frozen=True)
class TokenCounts:
    """A document frequency sketch. ``levels`` holds ``1024 * log2(1 + count)`` per cell, after noise subtraction."""

    levels: np.ndarray

    @classmethod
    def of(
        cls, documents: DataFrame, sets_of: SetExtractor, cells: int = COUNT_CELLS
    ) -> "TokenCounts":
        """Count the tokens of every ``text``. Each task builds a partial sketch, and these are summed by stripe."""
        stripes = max(1, cells // _STRIPE_CELLS)
        summed = (
            documents.select("text")
            .mapInArrow(
                partial(_count_tokens, sets_of=sets_of, stripes=stripes),
                "stripe long, counts binary",
            )
            .repartition("stripe")
            .mapInArrow(_sum_stripes, "stripe long, levels binary")
        )
        levels = np.zeros((stripes, _STRIPE_CELLS), np.uint16)
        for stripe, stripe_levels in summed.collect():
            levels[stripe] = np.frombuffer(stripe_levels, np.uint16)
        return cls(levels.ravel())

    def rarest_first(self, sets: Ragged) -> Ragged:
        """Sort each set by ascending document frequency, storing each token's frequency level in its top bits."""
        levels = self.levels.take(_hash_to_cells(sets, len(self.levels))).astype(
            np.uint64
        )
        return sets.holding(
            levels << _LEVEL_SHIFT | sets.values >> np.uint64(16)
        ).sorted()


def has_frequency_at_most(ranked_tokens: np.ndarray, max_documents: int) -> np.ndarray:
    """Check whether tokens from ``rarest_first`` have an estimated document frequency of at most ``max_documents``."""
    return ranked_tokens >> _LEVEL_SHIFT <= _quantize_counts(max_documents)


def _quantize_counts(counts: np.ndarray | int) -> np.ndarray:
    return (1024 * np.log2(1 + counts)).astype(np.uint16)


def _subtract_background(counts: np.ndarray) -> np.ndarray:
    return np.maximum(counts - np.quantile(counts, _BACKGROUND_QUANTILE), 0)


def _hash_to_cells(sets: Ragged, cells: int) -> np.ndarray:
    return (sets.values.astype(np.uint32) * np.int64(cells)) >> 32


def _count_tokens(
    batches: Iterator[pa.RecordBatch], sets_of: SetExtractor, stripes: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(stripes * _STRIPE_CELLS, np.uint32)
    for batch in batches:
        for rows in slices(batch["text"]):
            np.add.at(
                counts,
                _hash_to_cells(sets_of(batch["text"][rows]), len(counts)),
                np.uint32(1),
            )
    counts = counts.reshape(stripes, _STRIPE_CELLS)
    nonempty_stripes = np.flatnonzero(counts.any(axis=1))
    compressed = [
        pa.compress(counts[stripe], "zstd", asbytes=True) for stripe in nonempty_stripes
    ]
    yield pa.record_batch(
        {"stripe": nonempty_stripes, "counts": pa.array(compressed, pa.binary())}
    )


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for stripe, compressed in zip(
            batch["stripe"].to_pylist(), batch["counts"].to_pylist(), strict=True
        ):
            counts = np.frombuffer(
                pa.decompress(compressed, 4 * _STRIPE_CELLS, "zstd"), np.uint32
            )
            totals[stripe] = totals.get(stripe, np.int64(0)) + counts
    levels = pa.array(
        [
            _quantize_counts(_subtract_background(counts)).tobytes()
            for counts in totals.values()
        ],
        pa.binary(),
    )
    yield pa.record_batch(
        {"stripe": pa.array(list(totals), pa.int64()), "levels": levels}
    )
