"""Exact Jaccard similarity join on word n-grams, using prefix filtering with token combinations.

Shingles are assigned to classes by document frequency, and each set is sorted rarest first.
Rare shingles are indexed individually. Frequent ones would create oversized buckets, so class k is
indexed by combinations of k shingles. The prefix is extended because two sets can share k - 1 of
them without sharing a key (Wang et al., "Local similarity search for unstructured text", 2016).

Combinations are generated only within hash groups of a class. The number of groups scales with
set size, so the number of keys per set stays linear in the prefix length.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil, comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tideledger.llm.ragged import Ragged
from tideledger.llm.set_join import JoinStrategy, Postings, SetJoin, prefix_lengths
from tideledger.llm.token_counts import COUNT_CELLS, has_frequency_at_most
from tideledger.llm.words import Words, combine_hashes, shingles

# Maximum document frequency for shingles in classes 1 and 2; all other shingles are in class 3.
CLASS_LIMITS = (64, 4_096)


def build_shingle_join(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_cells: int = COUNT_CELLS,
) -> SetJoin:
    """Build a similarity join that matches documents whose shingle sets meet the Jaccard threshold.

    Each text is ASCII-lowercased and split on ASCII whitespace. Its set contains the distinct n-grams of
    ``width`` words as 64-bit hashes; a shorter text yields one shingle, and a null or blank text yields
    none. Call ``groups()`` or ``links()`` on the result. Increasing ``count_cells`` identifies rare shingles
    more accurately in a large corpus, which reduces work without changing the result.
    """
    strategy = JoinStrategy(partial(shingle_sets, width=width), combination_postings)
    return SetJoin(documents, strategy, threshold, count_cells)


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    return shingles(Words.split(pc.ascii_lower(texts)).hashes(), width).distinct()


def combination_postings(ranked: Ragged, threshold: Fraction) -> list[Postings]:
    """Generate inverted index postings for shingle sets sorted rarest first."""
    sizes = ranked.lengths
    prefix_sizes = prefix_lengths(sizes, threshold)
    num_rare = np.minimum(
        ranked.holding(has_frequency_at_most(ranked.values, CLASS_LIMITS[0])).sums(),
        prefix_sizes,
    )
    rare_indices = Ragged.from_ranges(ranked.starts, num_rare)
    rare_tokens = ranked.values[rare_indices.values]
    postings = [
        Postings(
            rare_indices.row_numbers(),
            rare_tokens,
            rare_tokens,
            rare_indices.positions(),
        )
    ]

    # Both sets in a pair must use the same grouping. It depends on the larger set's size rounded down
    # to a power of two, so each set emits keys for every power that a matching set could require.
    max_match_sizes = sizes * threshold.denominator // threshold.numerator
    for exponent in range(int(max_match_sizes.max(initial=0)).bit_length()):
        scale = 1 << exponent
        rows = np.flatnonzero(
            (num_rare < prefix_sizes) & (sizes < 2 * scale) & (max_match_sizes >= scale)
        )
        if len(rows):
            postings += _generate_extended_prefixes(
                ranked,
                rows,
                num_rare[rows],
                prefix_sizes[rows],
                *_choose_grouping(scale, threshold),
            )
    return postings


def _choose_grouping(scale: int, threshold: Fraction) -> tuple[int, int]:
    """Return the number of groups per class and the largest k for which similar sets still share two keys.

    Similar sets share at least ``threshold * scale`` shingles, and each group of class k can
    contain k - 1 of them without producing a shared key.
    """
    num_groups = max(1, ceil((1 - threshold) * scale))
    widths = range(2, len(CLASS_LIMITS) + 2)
    return num_groups, max(
        (k for k in widths if num_groups * comb(k, 2) + 2 <= threshold * scale),
        default=1,
    )


def _generate_extended_prefixes(
    ranked: Ragged,
    rows: np.ndarray,
    num_rare: np.ndarray,
    prefix_sizes: np.ndarray,
    num_groups: int,
    max_width: int,
) -> Iterator[Postings]:
    """Yield combination postings for ``rows``, covering the rest of each prefix after its rare shingles."""
    lengths = (
        np.minimum(prefix_sizes + num_groups * comb(max_width, 2), ranked.lengths[rows])
        - num_rare
    )
    prefixes = Ragged.from_ranges(ranked.starts[rows] + num_rare, lengths)
    tokens = ranked.values[prefixes.values]
    row_ids = prefixes.spread(rows)
    width = np.minimum(
        1 + sum(~has_frequency_at_most(tokens, limit) for limit in CLASS_LIMITS),
        max_width,
    )

    group_ids = (row_ids * max_width + width) * num_groups + (
        tokens % np.uint64(num_groups)
    ).astype(np.int64)
    group_order = np.argsort(group_ids, kind="stable")
    rank_in_group = prefixes.holding(group_ids[group_order]).runs().positions()
    # A shingle counts towards the prefix only if it completes a combination in its group.
    completes_combination = np.empty(len(tokens), bool)
    completes_combination[group_order] = rank_in_group >= width[group_order] - 1
    cumulative_counts = np.append(0, np.cumsum(completes_combination))
    prefix_positions = cumulative_counts[:-1] + prefixes.spread(
        num_rare - cumulative_counts[prefixes.starts]
    )
    is_indexed = completes_combination & (
        prefix_positions < prefixes.spread(prefix_sizes)
    )

    for k in range(1, max_width + 1):
        positions = np.flatnonzero((is_indexed & (width == k))[group_order])
        last_indices = group_order[positions]
        keys = tokens[last_indices]
        for _ in range(k - 1):
            candidates = Ragged.from_ranges(
                positions - rank_in_group[positions], rank_in_group[positions]
            )
            positions = candidates.values
            last_indices = candidates.spread(last_indices)
            keys = combine_hashes(
                candidates.spread(keys), tokens[group_order[positions]]
            )
        yield Postings(
            row_ids[last_indices],
            keys,
            tokens[last_indices],
            prefix_positions[last_indices],
        )
