"""A quality classifier: a factorisation machine over hashed words, structure statistics and metadata."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideledger.llm.factorisation_machine import FactorisationMachine
from tideledger.llm.ragged import Ragged
from tideledger.llm.tasks import WorkerBroadcast, batched_udf, struct_of
from tideledger.llm.words import Words, hash_strings, shingles
from tideledger.operators.ranking import best_per_key

MAX_EXAMPLES = 8_000
# Caps the training sample's size even for very long documents. Each feature value takes eight bytes.
MAX_FEATURE_VALUES = 4_000_000

_WORD_FEATURES = 1 << 16
_METADATA_FEATURES = 1 << 12
_NUM_STATISTICS = 12
# Each statistic is interpolated between its two nearest knots so the model can learn a nonlinear effect.
_NUM_KNOTS = 6
_BIAS_INDEX = _WORD_FEATURES + _METADATA_FEATURES + _NUM_STATISTICS * _NUM_KNOTS


@dataclass(frozen=True)
class QualityModel:
    """A binary document quality classifier.

    If either class is missing from the training sample, ``machine`` is None and every text scores ``base_rate``.
    """

    machine: WorkerBroadcast[FactorisationMachine] | None
    metadata: Sequence[Column]
    base_rate: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column] = (),
        rank: int = 8,
        max_examples: int = MAX_EXAMPLES,
        max_feature_values: int = MAX_FEATURE_VALUES,
    ) -> "QualityModel":
        """Fit a model that predicts ``labels.quality`` (1 high, 0 low) from ``text`` and categorical ``metadata``.

        Training uses a uniform sample, selected by a hash of ``doc_id``, of at most
        ``max_examples`` labelled documents and ``max_feature_values`` feature values. Null labels and
        labels with no matching document are ignored, and documents are deduplicated by ``doc_id``.
        Every text scores 1 if the sample has no negative examples, or 0 if it has only negative examples.
        """
        sample = (
            labels.select(
                "doc_id",
                F.col("quality").cast("int"),
                F.xxhash64("doc_id").alias("lot"),
            )
            .where(F.col("quality").isin(0, 1))
            .distinct()
            .join(documents.select("doc_id"), "doc_id", "left_semi")
            .orderBy("lot", "quality")
            .limit(max_examples)
        )
        featurize = batched_udf(
            _build_feature_rows, "features array<int>, values array<float>"
        )
        sample_window = Window.partitionBy(F.lit(0)).orderBy("lot", "quality")
        featurized = (
            documents.select(
                "doc_id", "text", _hash_metadata(metadata).alias("metadata")
            )
            .join(F.broadcast(sample), "doc_id")
            .withColumns(
                {
                    "content": F.xxhash64("text", "metadata"),
                    "row": featurize("text", "metadata"),
                }
            )
            .select("lot", "quality", "content", "row.*")
        )
        examples = (
            best_per_key(featurized, ["lot", "quality"], ["content"])
            .withColumn("values_so_far", F.sum(F.size("values")).over(sample_window))
            .where(F.col("values_so_far") <= max_feature_values)
            .toArrow()
        )
        targets = examples["quality"].to_numpy()
        if len(np.unique(targets)) < 2:
            return cls(None, metadata, float(targets.min(initial=1)))
        features, values = (
            Ragged.from_lists(examples[name].combine_chunks())
            for name in ("features", "values")
        )
        model = FactorisationMachine.fit(
            features, values.values, targets, _BIAS_INDEX + 1, rank
        )
        return cls(
            WorkerBroadcast(documents.sparkSession, model),
            metadata,
            float(targets.mean()),
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality. Null text is scored as an empty string."""
        model_bc = self.machine
        if model_bc is None:
            return F.lit(self.base_rate)

        def score_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            return pa.array(
                model_bc.value.probabilities(*_extract_features(texts, metadata))
            )

        return batched_udf(score_batch, "double")(text, _hash_metadata(self.metadata))


def compute_structure_statistics(
    texts: pa.Array, words: Words, word_counts: Ragged
) -> np.ndarray:
    """Compute per-text statistics in [0, 1] that distinguish prose from lists, all caps, symbols and repetition."""
    num_words = np.maximum(words.codes.lengths, 1)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    lines = Words.from_lists(pc.split_pattern(texts, "\n")).codes
    trigrams = shingles(words.codes.holding(words.codes.values.astype(np.uint64)), 3)

    def mean(vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        return words.each(vocab_values).sums() / num_words

    def duplicate_fraction(items: Ragged) -> np.ndarray:
        return (items.lengths - items.distinct().lengths) / np.maximum(items.lengths, 1)

    statistics = {
        "words": np.log2(num_words) / 15,
        "words_per_line": np.log2(1 + num_words / np.maximum(lines.lengths, 1)) / 10,
        "word_length": mean(word_lengths) / 15,
        "short_words": mean(word_lengths <= 3),
        "upper_case_words": mean(pc.utf8_is_upper(words.vocabulary)),
        "words_of_letters": mean(
            pc.utf8_is_alpha(pc.utf8_rtrim(words.vocabulary, ".,;:"))
        ),
        "words_without_letters": 1
        - mean(pc.match_substring_regex(words.vocabulary, r"\pL")),
        "sentence_ends": mean(pc.ends_with(words.vocabulary, ".")),
        "stuttered_words": words.codes.holding(~words.codes.run_starts()).sums()
        / num_words,
        "repeated_words": word_counts.holding(word_counts.values - 1).sums()
        / num_words,
        "repeated_triples": duplicate_fraction(trigrams),
        "repeated_lines": duplicate_fraction(lines),
    }
    return np.column_stack(list(statistics.values())).clip(0, 1)


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    indices = (
        F.pmod(F.hash(F.lit(i), column), F.lit(_METADATA_FEATURES))
        for i, column in enumerate(metadata)
    )
    return F.array(*indices).cast("array<int>")


def _extract_features(texts: pa.Array, metadata: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's sparse feature indices and values. Word features use relative term frequency."""
    words = Words.split(texts)
    hashed = words.each(
        (hash_strings(words.vocabulary) % np.uint64(_WORD_FEATURES)).astype(np.int32)
    ).sorted()
    is_first = hashed.run_starts()
    distinct = hashed.where(is_first)
    counts = distinct.holding(np.diff(np.flatnonzero(is_first), append=len(is_first)))

    scaled_stats = compute_structure_statistics(texts, words, counts) * (_NUM_KNOTS - 1)
    knot = np.minimum(scaled_stats.astype(int), _NUM_KNOTS - 2)
    lower_indices = (
        _WORD_FEATURES
        + _METADATA_FEATURES
        + _NUM_KNOTS * np.arange(_NUM_STATISTICS)
        + knot
    )
    metadata_indices = _WORD_FEATURES + Ragged.from_lists(metadata).values.reshape(
        len(texts), -1
    )
    indicator_indices = np.column_stack(
        [metadata_indices, np.full(len(texts), _BIAS_INDEX)]
    )
    dense = np.column_stack([lower_indices, lower_indices + 1, indicator_indices])
    dense_values = np.column_stack(
        [
            1 - (scaled_stats - knot),
            scaled_stats - knot,
            np.ones(indicator_indices.shape),
        ]
    )

    offsets = np.repeat(distinct.starts, dense.shape[1])
    indices = Ragged.from_lengths(
        np.insert(distinct.values, offsets, dense.ravel()),
        distinct.lengths + dense.shape[1],
    )
    term_frequencies = (counts.values / counts.spread(hashed.lengths)).astype(
        np.float32
    )
    return indices, np.insert(term_frequencies, offsets, dense_values.ravel())


def _build_feature_rows(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    features, values = _extract_features(texts, metadata)
    return struct_of(
        features=features.to_lists(), values=features.holding(values).to_lists()
    )
