"""AdaGrad optimizer for sparse row updates to a parameter table."""

import numpy as np

from tideledger.llm.ragged import Ragged


class AdaGrad:
    """Update ``table`` in place. ``decay`` is weight decay on the updated rows; it and ``rate`` may vary by column."""

    def __init__(
        self,
        table: np.ndarray,
        rate: np.ndarray | float,
        decay: np.ndarray | float = 0.0,
    ):
        self.table = table
        self.rate = rate
        self.decay = decay
        # A nonzero initial accumulator keeps a rare feature's first small gradient from causing a full-size step.
        self._squares = np.ones_like(table)

    def descend(self, row_indices: np.ndarray, gradients: np.ndarray) -> None:
        """Apply one update step, summing the gradients of duplicate row indices."""
        order = np.argsort(row_indices)
        unique_rows, counts = np.unique(row_indices[order], return_counts=True)
        gradient = (
            Ragged.from_lengths(gradients[order], counts).sums()
            + self.decay * self.table[unique_rows]
        )
        self._squares[unique_rows] += gradient**2
        self.table[unique_rows] -= (
            self.rate * gradient / np.sqrt(self._squares[unique_rows])
        )
