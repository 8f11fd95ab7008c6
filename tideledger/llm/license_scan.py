"""License detection using MinHash LSH for candidate retrieval and exact containment for verification.

Texts and templates are compared as word bigrams, ignoring case and punctuation. Templates are split into
passages, and texts into sliding windows twice as long with 50% overlap, so a quoted passage always fits
within one window. Short notices and long license texts use different passage lengths. For each length,
the minimum Jaccard similarity between a matching window and passage is known, and the number of bands
is chosen to keep the false negative probability within a given limit.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from tideledger.llm.license_templates import TEMPLATES
from tideledger.llm.ragged import Ragged
from tideledger.llm.tasks import WorkerBroadcast, batched_udf
from tideledger.llm.words import (
    Words,
    combine_hashes,
    normalize_texts,
    shingles,
    word_spans,
)

SHINGLE_WORDS = 2
ROWS_PER_BAND = 2
PASSAGE_LENGTHS = (1, 2, 4, 16)
# Maximum length of a match relative to its template, allowing for inserted names and dates.
MAX_SPAN_RATIO = 1.25

_WINDOWS_PER_BATCH = 512
_FIELD_TYPES = {
    "license": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "containment": pa.float64(),
}


def find_licenses(
    spark: SparkSession,
    text: Column | str,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> Column:
    """Return all license matches in text order, with ``license``, ``start``, ``end`` and ``containment`` fields.

    ``templates`` holds (license, notice text) pairs. A span matches if it contains at least the fraction
    ``containment`` of a template's shingles. Overlaps are resolved by keeping the match with the highest
    count of matched minus missing shingles; ties go to the shorter span, then the earlier template.
    Offsets are in code points, with an exclusive end. A null or empty text has no matches.
    """
    index = WorkerBroadcast(
        spark, TemplateIndex(templates, containment, miss_probability)
    )
    return_type = (
        "array<struct<license string, start long, end long, containment double>>"
    )
    return batched_udf(lambda texts: index.value.scan(texts), return_type)(text)


def compute_num_bands(similarity: float, miss_probability: float) -> int:
    """Return the minimum number of LSH bands that meets ``miss_probability`` at the given Jaccard similarity."""
    return ceil(log(miss_probability) / log(1 - similarity**ROWS_PER_BAND))


@dataclass(frozen=True)
class BandIndex:
    """LSH index for passages of one length, storing sorted band ``keys`` and the template ID for each."""

    passage_length: int
    bands: int
    keys: np.ndarray
    templates: np.ndarray

    @classmethod
    def build(
        cls,
        templates: dict[int, np.ndarray],
        length: int,
        containment: float,
        miss_prob: float,
    ) -> "BandIndex":
        # Upper bound on shingles missing from the best passage of any template that meets the containment threshold.
        max_missing = max(
            (len(seq) - ceil(containment * len(seq))) // (len(seq) // length)
            for seq in templates.values()
        )
        min_overlap = max(length - max_missing, 1)
        num_bands = compute_num_bands(
            min_overlap / (3 * length - min_overlap), miss_prob
        )
        passages = [
            (idx, seq[start : start + length])
            for idx, seq in templates.items()
            for start in (*range(0, len(seq) - length, length), len(seq) - length)
        ]
        keys = _compute_band_keys(
            np.array([passage for _, passage in passages]), num_bands
        ).ravel()
        order = np.argsort(keys)
        return cls(
            length,
            num_bands,
            keys[order],
            np.repeat([idx for idx, _ in passages], num_bands)[order],
        )

    def retrieve(
        self, texts: Ragged, known_positions: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate (text row, template ID) pairs where a window and a passage share a band key.

        Windows with no template shingles can't share a MinHash value with a passage, so they aren't hashed.
        """
        stride = self.passage_length
        template_count = int(self.templates.max()) + 1
        text_starts = texts.bounds[
            np.searchsorted(texts.bounds, known_positions, side="right") - 1
        ]
        aligned_starts = known_positions - (known_positions - text_starts) % stride
        window_starts = np.union1d(
            aligned_starts, np.maximum(aligned_starts - stride, text_starts)
        )
        for offset in range(0, len(window_starts), _WINDOWS_PER_BATCH):
            starts = window_starts[offset : offset + _WINDOWS_PER_BATCH]
            rows = np.searchsorted(texts.bounds, starts, side="right") - 1
            positions = np.minimum(
                starts[:, None] + np.arange(2 * stride),
                texts.bounds[rows + 1, None] - 1,
            )
            keys = _compute_band_keys(texts.values[positions], self.bands).ravel()
            bucket_starts = np.searchsorted(self.keys, keys)
            hits = Ragged.from_ranges(
                bucket_starts,
                np.searchsorted(self.keys, keys, side="right") - bucket_starts,
            )
            pairs = np.unique(
                hits.spread(np.repeat(rows, self.bands)) * template_count
                + self.templates[hits.values]
            )
            yield from (divmod(pair, template_count) for pair in pairs.tolist())


@dataclass(frozen=True)
class _MatchSpan:
    """A word span ``[first, end)`` matching ``found`` of a template's ``wanted`` distinct shingles."""

    template: int
    first: int
    end: int
    found: int
    wanted: int

    def rank(self) -> tuple[int, ...]:
        return (
            self.wanted - 2 * self.found,
            self.end - self.first,
            self.template,
            self.first,
        )


class TemplateIndex:
    """Shingles and LSH indexes for license templates. The index size depends only on the templates."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        containment: float,
        miss_probability: float,
    ):
        if not (0 < containment <= 1 and 0 < miss_probability < 1):
            raise ValueError(
                "containment and miss_probability must lie between 0 and 1"
            )
        self.licenses = [name for name, _ in templates]
        self.containment = containment
        words = Words.split(
            normalize_texts(pa.array([notice for _, notice in templates], pa.string()))
        ).hashes()
        if (words.lengths < SHINGLE_WORDS).any():
            raise ValueError(f"every template needs at least {SHINGLE_WORDS} words")
        self.sequences = shingles(words, SHINGLE_WORDS)
        self.sets = self.sequences.distinct()
        by_length: dict[int, dict[int, np.ndarray]] = {}
        for idx, seq in enumerate(self.sequences):
            by_length.setdefault(
                max(length for length in PASSAGE_LENGTHS if length <= len(seq)), {}
            )[idx] = seq
        self.indexes = [
            BandIndex.build(seqs, length, containment, miss_probability)
            for length, seqs in by_length.items()
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        normalized = normalize_texts(texts)
        bigrams = shingles(Words.split(normalized).hashes(), SHINGLE_WORDS)
        known_positions = np.flatnonzero(
            pc.is_in(bigrams.values, pa.array(self.sets.values))
        )
        candidates: dict[int, set[int]] = {}
        for index in self.indexes:
            for row, template_id in index.retrieve(bigrams, known_positions):
                candidates.setdefault(row, set()).add(template_id)

        matches = [[] for _ in range(len(texts))]
        for row, template_ids in candidates.items():
            positions = known_positions[
                slice(*np.searchsorted(known_positions, bigrams.bounds[row : row + 2]))
            ]
            known_shingles = positions - bigrams.bounds[row], bigrams.values[positions]
            verified = [
                match
                for template_id in template_ids
                for match in self._verify(template_id, *known_shingles)
            ]
            if verified:
                matches[row] = self._without_overlaps(
                    verified, word_spans(normalized[row : row + 1]).values
                )
        return pa.array(matches, pa.list_(pa.struct(_FIELD_TYPES)))

    def _verify(
        self, template_id: int, positions: np.ndarray, hashes: np.ndarray
    ) -> Iterator[_MatchSpan]:
        """Yield every span that meets the containment threshold for the template's distinct shingles."""
        template_shingles = self.sets[template_id]
        in_template = (
            template_shingles.take(template_shingles.searchsorted(hashes), mode="clip")
            == hashes
        )
        if np.count_nonzero(in_template) / len(template_shingles) < self.containment:
            return
        positions = positions[in_template]
        hashes = hashes[in_template]
        # To avoid double counting, a shingle counts only in spans that cover it and start after its last occurrence.
        first_span = np.searchsorted(
            positions,
            positions - MAX_SPAN_RATIO * len(self.sequences[template_id]),
            side="right",
        )
        order = np.argsort(hashes, kind="stable")
        duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
        np.maximum.at(first_span, order[duplicates + 1], order[duplicates] + 1)
        match_counts = np.cumsum(
            np.bincount(first_span, minlength=len(positions))
        ) - np.arange(len(positions))
        ends = np.zeros(len(positions), np.int64)
        np.maximum.at(ends, first_span, positions + SHINGLE_WORDS)
        spans = np.column_stack([positions, np.maximum.accumulate(ends), match_counts])
        for span in spans[
            match_counts / len(template_shingles) >= self.containment
        ].tolist():
            yield _MatchSpan(template_id, *span, len(template_shingles))

    def _without_overlaps(
        self, matches: list[_MatchSpan], spans: np.ndarray
    ) -> list[tuple]:
        is_covered = np.zeros(len(spans), bool)
        selected = []
        for match in sorted(matches, key=_MatchSpan.rank):
            if not is_covered[match.first : match.end].any():
                is_covered[match.first : match.end] = True
                start = spans[match.first, 0]
                end = spans[match.end - 1, 1]
                selected.append(
                    (
                        self.licenses[match.template],
                        start,
                        end,
                        match.found / match.wanted,
                    )
                )
        return sorted(selected, key=lambda record: record[1])


def _compute_band_keys(shingle_rows: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute the MinHash signature of each row of shingles and return one key per band."""
    seeds = combine_hashes(
        np.arange(1, num_bands * ROWS_PER_BAND + 1, dtype=np.uint64), 0
    )
    signatures = np.full(
        (len(shingle_rows), len(seeds)), np.iinfo(np.uint64).max, np.uint64
    )
    for column in shingle_rows.T:
        np.minimum(
            signatures,
            (column[:, None] ^ seeds) * (seeds | np.uint64(1)),
            out=signatures,
        )
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(shingle_rows), 1))
    for band_row in np.split(signatures, ROWS_PER_BAND, axis=1):
        keys = combine_hashes(keys, band_row)
    return keys
