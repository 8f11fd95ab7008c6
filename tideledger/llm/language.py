"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features are prefixes, suffixes, character n-grams, and membership in each language's lexicon
of common words. Corpora only have document-level labels, so code-switched training data is synthesized
by concatenating snippets from documents in different languages; transitions are learned from the
snippet boundaries. A text's language is the one with the highest expected fraction of its words.
"""

from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideledger.llm.adagrad import AdaGrad
from tideledger.llm.crf import split_chains, forward_backward
from tideledger.llm.ragged import Ragged
from tideledger.llm.tasks import SLICE_BYTES, WorkerBroadcast, batched_udf, struct_of
from tideledger.llm.words import (
    Words,
    combine_hashes,
    code_points,
    normalize_texts,
    shingles,
    word_spans,
)
from tideledger.operators.joins import Lookup

UNDETERMINED = "und"

DOCUMENTS_PER_LANGUAGE = 1_000
MAX_DOCUMENTS = 50_000
RUN_WORDS = (4, 100)
LEXICON_WORDS = 200
# Texts are tagged in chains of up to this many words, which take the place of sentences.
CHAIN_WORDS = 128

_FEATURE_BITS = 17
_BATCH_WORDS = 4_096
_MIN_STEPS = 40


@dataclass(frozen=True)
class WordTagger:
    """CRF tagger with parameters ``weights[feature, language]`` and ``transitions[language, next_language]``."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, words: pa.Array, labels: np.ndarray, languages: list[str]
    ) -> "WordTagger":
        """Fit the tagger by maximum likelihood on a single labelled sequence of words."""
        lexicons = [
            _most_frequent_words(words.filter(labels == label))
            for label in range(len(languages))
        ]
        weights = np.zeros((1 << _FEATURE_BITS, len(languages)), np.float32)
        tagger = cls(
            languages, lexicons, weights, np.zeros((len(languages), len(languages)))
        )
        weight_opt = AdaGrad(weights, 0.2, decay=0.02)
        transition_opt = AdaGrad(tagger.transitions, 1.5)
        batch_starts = range(0, len(words), _BATCH_WORDS)
        for start in islice(cycle(batch_starts), max(len(batch_starts), _MIN_STEPS)):
            batch = words[start : start + _BATCH_WORDS].dictionary_encode()
            codes = batch.indices.to_numpy()
            chains = split_chains(
                Ragged(codes, np.array([0, len(codes)])), CHAIN_WORDS // 2
            )
            word_ids, feature_ids = tagger.features(batch.dictionary)
            marginals, expected_counts = forward_backward(
                tagger._emissions(word_ids, feature_ids), chains, tagger.transitions
            )

            targets = np.eye(len(languages))[labels[start : start + _BATCH_WORDS]]
            errors = np.zeros((len(batch.dictionary), len(languages)), np.float32)
            np.add.at(errors, codes, marginals.T - targets)
            weight_opt.descend(feature_ids, errors[word_ids])
            next_idx = np.flatnonzero(chains.positions())
            transition_opt.descend(
                np.arange(len(languages)),
                expected_counts - targets[next_idx - 1].T @ targets[next_idx],
            )
        return tagger

    def features(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of vocabulary indices and hashed feature IDs."""
        chars = code_points(vocabulary)
        chars = chars.holding(chars.values.astype(np.uint64))
        non_empty = np.flatnonzero(chars.lengths)
        groups = [(np.arange(len(vocabulary)), np.zeros(len(vocabulary), np.uint64))]
        for width in (1, 2, 3):
            ngrams = shingles(chars, width)
            prefixes = ngrams.values[ngrams.starts[non_empty]]
            suffixes = ngrams.values[ngrams.bounds[non_empty + 1] - 1]
            groups += [
                (ngrams.row_numbers(), ngrams.values),
                (non_empty, prefixes),
                (non_empty, suffixes),
            ]
        for lexicon in self.lexicons:
            lexicon_word_ids = np.flatnonzero(pc.is_in(vocabulary, lexicon))
            groups.append(
                (lexicon_word_ids, np.zeros(len(lexicon_word_ids), np.uint64))
            )
        hashes = np.concatenate(
            [
                combine_hashes(values, group_id)
                for group_id, (_, values) in enumerate(groups)
            ]
        )
        return np.concatenate([ids for ids, _ in groups]), (
            hashes >> np.uint64(64 - _FEATURE_BITS)
        ).view(np.int64)

    def marginals(self, words: Words) -> Ragged:
        """Return the marginal language probabilities for each word of each text."""
        emissions = self._emissions(*self.features(words.vocabulary))
        marginals, _ = forward_backward(
            emissions, split_chains(words.codes, CHAIN_WORDS), self.transitions
        )
        return words.codes.holding(marginals.T)

    def _emissions(self, word_ids: np.ndarray, feature_ids: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(word_ids, w.take(feature_ids))
                for w in self.weights.T.astype(float, "C")
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Identifies the ``languages`` seen in training. If there are none, every text is undetermined."""

    languages: list[str]
    tagger: WorkerBroadcast[WordTagger]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
        max_documents: int = MAX_DOCUMENTS,
    ) -> "LanguageModel":
        """Train on the ``text`` of documents with a non-null ``lang``; other columns are ignored.

        Documents are sampled by a hash of ``doc_id``: about ``documents_per_language`` for each
        language and at most ``max_documents`` in total. Each contributes one snippet from anywhere in
        its text, with a word count drawn from the ``RUN_WORDS`` range. Duplicate rows count once.
        """
        labelled_df = documents.where(F.col("lang").isNotNull()).select(
            F.xxhash64("doc_id").alias("lot"), F.col("lang").cast("string"), "text"
        )
        sample_df = _sample_by_language(
            labelled_df.select("lot", "lang"), documents_per_language, max_documents
        )
        min_words, max_words = RUN_WORDS
        length = min_words + F.pmod(F.hash("lot"), F.lit(max_words - min_words + 1))
        start = 1 + F.pmod(
            "lot", F.greatest(F.size("words") - length + 1, F.lit(1))
        ).cast("int")
        snippets = (
            labelled_df.join(F.broadcast(sample_df), "lot", "left_semi")
            .withColumn("words", batched_udf(_to_word_lists, "array<string>")("text"))
            .select(
                F.xxhash64("lot").alias("splice_order"),
                "lang",
                F.slice("words", start, length).alias("words"),
            )
            .groupBy("splice_order", "lang")
            .agg(F.max("words").alias("words"))
            .toArrow()
            .sort_by([("splice_order", "ascending"), ("lang", "ascending")])
        )
        words = snippets["words"].combine_chunks()
        word_languages = snippets["lang"].take(pc.list_parent_indices(words))
        languages = sorted(word_languages.unique().to_pylist())
        labels = pc.index_in(
            word_languages, pa.array(languages, pa.string())
        ).to_numpy()
        tagger = WordTagger.fit(words.flatten(), labels, languages or [UNDETERMINED])
        return cls(languages, WorkerBroadcast(documents.sparkSession, tagger))

    def predict(self, text: Column | str = "text") -> Column:
        """Predict each text's ``lang`` and ``score``, the expected fraction of its words in that language.

        A text that is null or contains no letters is undetermined, with score 0. Ties are broken
        alphabetically by language.
        """
        tagger = self.tagger
        is_trained = bool(self.languages)

        def predict(texts: pa.Array) -> pa.Array:
            words = Words.split(normalize_texts(texts))
            marginals = tagger.value.marginals(words.keeping(_has_letter(words)))
            scores = (
                marginals.sums() / np.maximum(marginals.lengths, 1)[:, None]
            ).round(6)
            predictions = pa.array(tagger.value.languages).take(scores.argmax(axis=1))
            return struct_of(
                lang=pc.if_else(marginals.lengths > 0, predictions, UNDETERMINED),
                score=scores.max(axis=1) * is_trained,
            )

        return batched_udf(predict, "lang string, score double", self._slice_bytes())(
            text
        )

    def segments(self, text: Column | str = "text") -> Column:
        """Segment each text by most likely ``lang``, with ``start`` and exclusive ``end`` offsets in code points."""
        tagger = self.tagger

        def segments(texts: pa.Array) -> pa.Array:
            normalized = normalize_texts(texts)
            words = Words.split(normalized)
            has_letter = _has_letter(words)
            spans = word_spans(normalized).values[words.each(has_letter).values]
            marginals = tagger.value.marginals(words.keeping(has_letter))
            labels = marginals.holding(marginals.values.argmax(axis=1))
            is_segment_start = labels.run_starts()
            segment_labels = labels.where(is_segment_start)
            fields = struct_of(
                lang=pa.array(tagger.value.languages).take(segment_labels.values),
                start=spans[is_segment_start, 0],
                end=spans[np.roll(is_segment_start, -1), 1],
            )
            return pa.ListArray.from_arrays(segment_labels.bounds, fields)

        return batched_udf(
            segments,
            "array<struct<lang string, start long, end long>>",
            self._slice_bytes(),
        )(text)

    def _slice_bytes(self) -> int:
        """Return the slice size in bytes, scaled down because memory usage grows with words times languages."""
        return SLICE_BYTES * 4 // max(len(self.languages), 4)


def _sample_by_language(
    hashes_df: DataFrame, per_language: int, max_total: int
) -> DataFrame:
    """Sample the lowest document hashes per language, estimating ranks from distinct counts to avoid a full sort."""
    language_counts = Lookup(hashes_df.distinct().groupBy("lang").count(), ["lang"])
    estimated_rank = (F.col("lot") / 2.0**64 + 0.5) * F.col("count")
    sample_df = (
        language_counts.join_to(hashes_df, "lot", "inner")
        .where(estimated_rank <= per_language)
        .distinct()
    )
    return sample_df.orderBy(estimated_rank, "lot").limit(max_total)


def _has_letter(words: Words) -> pa.Array:
    return pc.match_substring_regex(words.vocabulary, r"\pL")


def _to_word_lists(texts: pa.Array) -> pa.Array:
    words = Words.split(normalize_texts(texts))
    codes = words.keeping(_has_letter(words)).codes
    return pa.ListArray.from_arrays(codes.bounds, words.vocabulary.take(codes.values))


def _most_frequent_words(words: pa.Array) -> pa.Array:
    word_counts = words.value_counts()
    return (
        word_counts.sort("descending", by="counts")
        .field("values")[:LEXICON_WORDS]
        .unique()
    )
