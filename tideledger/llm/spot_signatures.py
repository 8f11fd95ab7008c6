"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008).

Stop words such as articles are frequent in prose and rare in menus, tables and advertising. A spot
signature is one such anchor word plus the chain of content words that follows it, so a page's signatures
describe its main content and not its boilerplate. Fingerprints are compared by multiset Jaccard similarity.
"""

from base64 import b64decode, b64encode
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tideledger.llm.ragged import Ragged
from tideledger.llm.set_join import (
    JoinStrategy,
    Postings,
    SetJoin,
    exact_threshold,
    intersection_size,
    prefix_lengths,
)
from tideledger.llm.tasks import batched_udf, struct_of
from tideledger.llm.words import Words, combine_hashes, normalize_texts

# Articles and forms of 'to be' and 'to have' in English, German, French and Spanish.
ANCHORS = (
    *("a", "an", "the", "is", "are", "was", "were", "be", "has", "have", "had"),
    *("der", "die", "das", "den", "dem", "ein", "eine", "ist", "sind", "war", "hat"),
    *("le", "la", "les", "un", "une", "des", "du", "est", "sont", "ont"),
    *("el", "los", "las", "una", "del", "es", "son", "fue"),
)
# Other function words of those languages, which are skipped when building a chain.
FUNCTION_WORDS = (
    *(
        "of",
        "and",
        "to",
        "in",
        "it",
        "that",
        "this",
        "for",
        "on",
        "with",
        "as",
        "at",
        "by",
        "from",
        "or",
    ),
    *("und", "zu", "von", "mit", "auf", "für", "im", "nicht", "sich"),
    *(
        "de",
        "et",
        "en",
        "que",
        "qui",
        "au",
        "dans",
        "pour",
        "par",
        "sur",
        "pas",
        "avec",
    ),
    *("y", "no", "se", "por", "con", "para", "su", "lo", "al"),
)


@dataclass(frozen=True)
class SpotSigs:
    """Extracts signatures: an anchor plus ``chain_length`` content words, spaced ``distance`` content words apart.

    A chain is truncated at the end of the text, and an anchor whose chain would be empty is ignored.
    In a run of more than ``longest_gap`` words without an anchor, every word becomes an anchor: otherwise
    tables and texts in other languages would be distinguished only by their footers. The same fallback
    applies to a text that would have fewer than ``least_signatures`` signatures. A null text is treated as
    empty, and a text without words has an empty fingerprint. Case and punctuation are ignored.
    """

    anchors: tuple[str, ...] = ANCHORS
    function_words: tuple[str, ...] = FUNCTION_WORDS
    chain_length: int = 2
    distance: int = 1
    longest_gap: int = 40
    least_signatures: int = 5

    def fingerprint(self, text: Column | str) -> Column:
        """Return the text's sorted 64-bit signatures, encoded as base64."""
        return batched_udf(
            lambda texts: _encode_signatures(self.signatures(texts)), "string"
        )(text)

    def compare(
        self, text: Column | str, other: Column | str, threshold: float = 0.8
    ) -> Column:
        """Compare two texts, returning ``fingerprint``, ``other_fingerprint``, ``likeness`` (Jaccard) and ``match``.

        They match if their length partitions are equal or adjacent and the similarity reaches the threshold.
        """
        min_similarity = exact_threshold(threshold)

        def compare_batch(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
            left = self.signatures(texts)
            right = self.signatures(other_texts)
            similarities = np.array(list(map(_jaccard, left, right)), float)
            partition_gap = assign_length_partitions(
                left.lengths, min_similarity
            ) - assign_length_partitions(right.lengths, min_similarity)
            return struct_of(
                fingerprint=_encode_signatures(left),
                other_fingerprint=_encode_signatures(right),
                likeness=similarities,
                match=(np.abs(partition_gap) <= 1)
                & (similarities >= float(min_similarity)),
            )

        return_type = "fingerprint string, other_fingerprint string, likeness double, match boolean"
        return batched_udf(compare_batch, return_type)(text, other)

    def signatures(self, texts: pa.Array) -> Ragged:
        """Return each text's signatures as a sorted set. Duplicates are numbered to preserve multiset semantics."""
        words = Words.split(normalize_texts(texts))
        hashes = words.hashes()
        is_anchor = words.each(
            pc.is_in(words.vocabulary, pa.array(self.anchors, pa.string()))
        ).values
        is_function_word = words.each(
            pc.is_in(words.vocabulary, pa.array(self.function_words, pa.string()))
        ).values
        is_content = ~(is_anchor | is_function_word)
        content = hashes.where(is_content)
        content_cumsum = np.cumsum(is_content)
        is_anchor &= content_cumsum + self.distance <= hashes.spread(content.bounds[1:])
        runs = hashes.holding(is_anchor).runs()
        is_anchor |= runs.spread(runs.lengths > self.longest_gap)
        is_anchor |= hashes.spread(
            hashes.where(is_anchor).lengths < max(self.least_signatures, 1)
        )

        anchor_hashes = hashes.where(is_anchor)
        content_hashes = np.append(content.values, np.uint64(0))
        chain_start = content_cumsum[is_anchor]
        content_end = anchor_hashes.spread(content.bounds[1:])
        chains = anchor_hashes.values
        for step in range(1, self.chain_length + 1):
            index = chain_start + step * self.distance - 1
            chains = combine_hashes(
                chains, content_hashes[np.where(index < content_end, index, -1)]
            )

        sorted_chains = anchor_hashes.holding(chains).sorted()
        return sorted_chains.holding(
            combine_hashes(sorted_chains.values, sorted_chains.runs().positions())
        ).distinct()


def build_spot_join(
    documents: DataFrame, spot_sigs: SpotSigs, threshold: float = 0.8
) -> SetJoin:
    """Build a SpotSigs similarity join indexed by length partition. Call ``groups()`` or ``links()`` for results."""
    return SetJoin(
        documents, JoinStrategy(spot_sigs.signatures, partitioned_postings), threshold
    )


def likeness(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the Jaccard similarity of two stored fingerprints, or 1 if both are empty or null."""

    def compare_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(_jaccard, _decode_fingerprints(left), _decode_fingerprints(right)),
            pa.float64(),
        )

    return batched_udf(compare_batch, "double")(fingerprint, other)


def assign_length_partitions(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Partition sets by size, so that pairs that reach the threshold fall in the same or adjacent partitions."""
    return (np.log(np.maximum(sizes, 1)) / np.log(1.001 / threshold)).astype(np.int64)


def partitioned_postings(ranked: Ragged, threshold: Fraction) -> list[Postings]:
    """Index each set's rarest signatures in the inverted lists of its own length partition and the next.

    The rest are pruned by prefix filtering: a set that shares none of these can't reach the threshold.
    """
    sizes = ranked.lengths
    indices = Ragged.from_ranges(
        ranked.starts, np.minimum(prefix_lengths(sizes, threshold), sizes)
    )
    signatures = ranked.values[indices.values]
    partition = indices.spread(assign_length_partitions(sizes, threshold))
    return [
        Postings(
            indices.row_numbers(),
            combine_hashes(signatures, partition + offset),
            signatures,
            indices.positions(),
        )
        for offset in (0, 1)
    ]


def _jaccard(one: np.ndarray, other: np.ndarray) -> float:
    overlap = intersection_size(one, other)
    return (
        overlap / (len(one) + len(other) - overlap) if len(one) or len(other) else 1.0
    )


def _encode_signatures(signatures: Ragged) -> pa.Array:
    return pa.array(
        [b64encode(row.astype("<u8", copy=False)) for row in signatures], pa.string()
    )


def _decode_fingerprints(fingerprints: pa.Array) -> list[np.ndarray]:
    return [
        np.frombuffer(b64decode(encoded or ""), "<u8")
        for encoded in fingerprints.to_pylist()
    ]
