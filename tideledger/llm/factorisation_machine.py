"""A second-order factorisation machine for binary classification (Rendle, 2010)."""

from dataclasses import dataclass

import numpy as np

from tideledger.llm.adagrad import AdaGrad
from tideledger.llm.ragged import Ragged

_BATCH_ROWS = 48
_EPOCHS = 2
_MIN_STEPS = 150


@dataclass(frozen=True)
class FactorisationMachine:
    """Binary classifier whose ``table`` has one row per feature: a linear weight followed by latent factors.

    The interaction weight of two features is the inner product of their factors. Inputs are sparse: ragged
    rows of feature indices and a flat array of their values. A constant feature serves as the bias.
    """

    table: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Ragged,
        values: np.ndarray,
        labels: np.ndarray,
        feature_count: int,
        rank: int,
        seed: int = 0,
    ) -> "FactorisationMachine":
        """Minimize the logistic loss by stochastic gradient descent."""
        rng = np.random.default_rng(seed)
        table = rng.normal(0, 0.02, (feature_count, 1 + rank)).astype(np.float32)
        table[:, 0] = 0
        model = cls(table)
        optimizer = AdaGrad(
            table,
            rate=np.array([0.3] + [0.05] * rank),
            decay=np.array([0.003] + [0.1] * rank),
        )
        for _ in range(max(_EPOCHS * len(labels) // _BATCH_ROWS, _MIN_STEPS)):
            rows = rng.integers(len(labels), size=_BATCH_ROWS)
            batch = features.take(rows)
            batch_values = features.holding(values).take(rows).values
            probabilities, terms, sums = model._evaluate(batch, batch_values)
            gradients = batch.spread(sums) - terms
            gradients[:, 0] = 1
            errors = batch.spread(probabilities - labels[rows]) * batch_values
            optimizer.descend(
                batch.values, gradients * errors[:, None].astype(np.float32)
            )
        return model

    def probabilities(self, features: Ragged, values: np.ndarray) -> np.ndarray:
        return self._evaluate(features, values)[0]

    def _evaluate(
        self, features: Ragged, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, computing interactions in linear time as (squared sum - sum of squares) / 2."""
        terms = self.table.take(features.values, axis=0) * values[:, None]
        sums = features.holding(terms).sums()
        squared_sum = np.square(sums[:, 1:]).sum(axis=1)
        sum_of_squares = features.holding(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:])
        ).sums()
        logits = sums[:, 0].astype(float) + (squared_sum - sum_of_squares) / 2
        return (1 + np.tanh(logits / 2)) / 2, terms, sums
