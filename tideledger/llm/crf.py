"""Batched inference for a linear-chain conditional random field (CRF)."""

import numpy as np

from tideledger.llm.ragged import Ragged


def forward_backward(
    emissions: np.ndarray, chains: Ragged, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position label marginals and expected transition counts.

    ``emissions[label, symbol]`` and ``transitions[label, next_label]`` are log scores, and each chain is
    a row of symbols. Marginals are indexed as ``[label, position]``. Each time step advances all chains
    that are long enough and normalizes their messages to prevent underflow.
    """
    exp_emissions = np.exp(emissions - emissions.max(axis=0))
    exp_transitions = np.exp(transitions - transitions.max())
    starts = chains.starts[np.argsort(-chains.lengths, kind="stable")]
    active_counts = len(chains) - np.cumsum(np.bincount(chains.lengths))[:-1]
    steps = [starts[:count] + step for step, count in enumerate(active_counts)]
    step_emissions = [
        exp_emissions.take(chains.values[positions], axis=1) for positions in steps
    ]

    alphas = []
    for emission in step_emissions:
        alpha = (
            emission * (exp_transitions.T @ alphas[-1][:, : emission.shape[1]])
            if alphas
            else emission
        )
        alphas.append(alpha / alpha.sum(axis=0))

    marginals = np.empty((len(exp_transitions), len(chains.values)))
    expected_counts = np.zeros_like(exp_transitions)
    next_message = np.empty((len(exp_transitions), 0))
    for positions, emission, alpha in zip(
        reversed(steps), reversed(step_emissions), reversed(alphas), strict=True
    ):
        num_continuing = next_message.shape[1]
        beta = np.ones_like(emission)
        beta[:, :num_continuing] = exp_transitions @ next_message
        joint = alpha * beta
        normalizer = joint.sum(axis=0)
        marginals[:, positions] = joint / normalizer
        expected_counts += (alpha / normalizer)[:, :num_continuing] @ next_message.T
        next_message = emission * beta
        next_message /= next_message.sum(axis=0)
    return marginals, expected_counts * exp_transitions


def split_chains(rows: Ragged, max_length: int) -> Ragged:
    """Split each row into chains of at most ``max_length`` elements, leaving the values unchanged."""
    chunks = Ragged.from_ranges(0, -(-rows.lengths // max_length))
    return Ragged(
        rows.values,
        np.append(
            chunks.spread(rows.starts) + chunks.values * max_length, len(rows.values)
        ),
    )
