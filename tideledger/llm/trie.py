"""A byte-level double-array trie (Aoe, 1989) with vectorized search from every position in a batch."""

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np

from tideledger.llm.ragged import Ragged

# Sentinel byte that never occurs in UTF-8, so it terminates every traversal.
_STOP = 0xFF


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Trie where node ``n`` has child ``c = base[n] + byte`` if ``check[c] == n``.

    ``value`` is -1 for non-terminal nodes.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build the trie breadth-first, assigning each node the first base with free slots for all its children."""
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\1") + bytes(512)
        search_from: dict[int, int] = {}
        queue = deque([(0, 0, sorted(entries))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node], keys = entries[keys[0]], keys[1:]
            children = {
                byte: list(group) for byte, group in groupby(keys, itemgetter(depth))
            }
            if not children:
                continue
            min_byte = min(children)
            # Skip slots already rejected for the previous node with the same number of children.
            slot = occupied.find(0, max(min_byte, search_from.get(len(children), 0)))
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.find(0, slot + 1)
            base[node], search_from[len(children)] = slot - min_byte, slot
            occupied += bytes(max(0, slot + 768 - len(occupied)))
            for byte, group in children.items():
                child = base[node] + byte
                occupied[child], check[child] = 1, node
                queue.append((child, depth + 1, group))
        return cls(
            _slots_to_array(base, len(occupied), 0),
            _slots_to_array(check, len(occupied), -1),
            _slots_to_array(value, len(occupied), -1),
        )

    def occurrences(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the offset in ``texts.values``, length and value of every key match within a row of UTF-8 bytes."""
        terminated = np.insert(texts.values, texts.bounds[1:], _STOP)
        starts = np.arange(len(texts.values), dtype=np.int32)
        cursors = starts + texts.row_numbers()
        nodes = np.zeros(len(starts), np.int32)
        matches = []
        while not matches or len(nodes):
            children = self.base.take(nodes) + terminated.take(cursors)
            active = np.flatnonzero(self.check.take(children) == nodes)
            nodes = children.take(active)
            starts = starts.take(active)
            cursors = cursors.take(active) + 1
            values = self.value.take(nodes)
            hits = np.flatnonzero(values >= 0)
            matches.append(
                (
                    starts.take(hits),
                    np.full(len(hits), len(matches) + 1, np.int16),
                    values.take(hits),
                )
            )
        return tuple(map(np.concatenate, zip(*matches, strict=True)))


def _slots_to_array(slots: Mapping[int, int], size: int, fill_value: int) -> np.ndarray:
    array = np.full(size, fill_value, np.int32)
    array[list(slots)] = list(slots.values())
    return array
