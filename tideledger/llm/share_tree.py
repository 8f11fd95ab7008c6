"""Proportional-share scheduling: interleave any number of sources in one queue, weighted by size.

The sources are the leaves of a binary tree. Each internal node (fork) runs deficit round-robin over
two branches: of the node's tokens so far, the first branch gets its rounded share and the second the
remainder. A source's schedule therefore depends only on its ancestors. The tree is roughly balanced by
weight, so a node's rounding error shrinks with depth and doesn't accumulate with the number of sources.
"""

from collections.abc import Hashable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

FORKS_TYPE = "array<struct<own long, total long, is_second boolean>>"
FORKS_ARROW_TYPE = pa.list_(
    pa.struct({"own": pa.int64(), "total": pa.int64(), "is_second": pa.bool_()})
)

# (tokens in the chosen branch, tokens in both branches, whether the chosen branch is scheduled second)
Fork = tuple[int, int, bool]


def build_leaf_paths(
    sizes: Mapping[Hashable, int], prefix: tuple[Fork, ...] = ()
) -> dict[Hashable, tuple[Fork, ...]]:
    """Build a tree over one or more leaves of the given sizes and return each leaf's path, prefixed with ``prefix``."""
    leaves = sorted(sizes, key=lambda leaf: (-sizes[leaf], repr(leaf)))
    offsets = np.cumsum([0, *(sizes[leaf] for leaf in leaves)])

    def iter_paths(
        start: int, end: int, path: tuple[Fork, ...]
    ) -> Iterator[tuple[Fork, ...]]:
        if end - start == 1:
            yield path
            return
        total = int(offsets[end] - offsets[start])
        middle = max(
            int(offsets.searchsorted(offsets[start] + total // 2, side="right")) - 1,
            start + 1,
        )
        left_size = int(offsets[middle] - offsets[start])
        yield from iter_paths(start, middle, (*path, (left_size, total, False)))
        yield from iter_paths(middle, end, (*path, (total - left_size, total, True)))

    return dict(zip(leaves, iter_paths(0, len(leaves), prefix), strict=True))


@dataclass(frozen=True)
class Routes:
    """Root-to-leaf paths as arrays indexed by depth and row. Shorter paths are padded with pass-through nodes."""

    own: np.ndarray
    total: np.ndarray
    is_second: np.ndarray

    @classmethod
    def from_lists(cls, paths: pa.Array) -> "Routes":
        depths = paths.value_lengths().to_numpy()
        is_fork = np.arange(depths.max(initial=0)) < depths[:, None]

        def pad_field(name: str, fill_value: int | bool) -> np.ndarray:
            values = np.full(is_fork.shape, fill_value)
            values[is_fork] = paths.flatten().field(name).to_numpy(zero_copy_only=False)
            return values.T

        return cls(
            pad_field("own", 1), pad_field("total", 1), pad_field("is_second", False)
        )

    def sent(
        self, rows: np.ndarray, num_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count how many of the queue's first ``num_tokens`` come from each row's source and from preceding sources."""
        preceding_tokens = np.zeros_like(num_tokens)
        for depth in range(len(self.own)):
            branch_size, total, is_second, initial_credit = self._forks(depth, rows)
            branch_tokens = multiply_divide(
                num_tokens, branch_size, total, initial_credit
            )
            preceding_tokens += (num_tokens - branch_tokens) * is_second
            num_tokens = branch_tokens
        return num_tokens, preceding_tokens

    def place_in_queue(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map token positions within each row's source to positions in the queue."""
        for depth in reversed(range(len(self.own))):
            branch_size, total, _, initial_credit = self._forks(depth, rows)
            positions = multiply_divide(
                positions, total, branch_size, total - 1 - initial_credit
            )
        return positions

    def _forks(self, depth: int, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the node fields and initial credit: about half a token per branch, so exactly one emits each token."""
        branch_size = self.own[depth][rows]
        total = self.total[depth][rows]
        is_second = self.is_second[depth][rows]
        return branch_size, total, is_second, (total - is_second) // 2


def multiply_divide(
    counts: np.ndarray,
    multiplier: np.ndarray | int,
    divisor: np.ndarray | int,
    addend: np.ndarray | int = 0,
) -> np.ndarray:
    """Compute ``(counts * multiplier + addend) // divisor`` exactly, even if the product overflows 64 bits.

    The residual of the floating-point estimate is small, so it is correct even if its terms wrap around.
    """
    estimate = (counts * (multiplier / divisor)).astype(np.int64)
    return estimate + (counts * multiplier + addend - estimate * divisor) // divisor
