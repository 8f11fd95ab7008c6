"""SentencePiece encoding and decoding with a unigram model.

Each text is prefixed with a space and segmented into the pieces that maximize the total log score,
using the Viterbi algorithm over all matches from a double-array trie. The whitespace marker in a
piece represents a space, and out-of-vocabulary characters fall back to their UTF-8 bytes.
Texts are not normalized, and a literal marker in the input is encoded as bytes, so the round trip
is lossless.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tideledger.llm.ragged import Ragged
from tideledger.llm.tasks import SLICE_BYTES, WorkerBroadcast, batched_udf, struct_of
from tideledger.llm.trie import DoubleArrayTrie

WHITESPACE_MARKER = "▁"

_SPACE = ord(" ")
# Per-character byte fallback penalty, subtracted from the lowest piece score.
_FALLBACK_PENALTY = 10
# Scores are summed as fixed-point integers, so equal paths tie exactly. The low bits store the piece length.
_SCORE_UNITS = 1 << 20
_LENGTH_BITS = 10


@dataclass(frozen=True)
class UnigramModel:
    """Unigram tokenizer with a log score and decoded bytes per token id, and a fallback id per byte."""

    scores: np.ndarray
    spellings: Ragged
    byte_ids: np.ndarray
    trie: DoubleArrayTrie
    spans_words: bool

    @classmethod
    def read(cls, path: str) -> "UnigramModel":
        """Load pieces and scores from a SentencePiece model file, which must include byte pieces.

        BPE models store ranks instead of log probabilities. Their pieces are listed in roughly
        descending frequency, so they are assigned Zipfian log probabilities in that order.
        """
        processor = SentencePieceProcessor(model_file=path)
        ids = range(processor.get_piece_size())
        scores = np.array([processor.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum())
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte pieces to fall back to")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        pieces = {
            i: processor.id_to_piece(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        return cls.of(pieces, scores, byte_ids)

    @classmethod
    def of(
        cls, pieces: dict[int, str], scores: np.ndarray, byte_ids: list[int]
    ) -> "UnigramModel":
        """Build a model from an id-to-piece mapping, per-id log scores and the 256 byte fallback ids."""
        piece_bytes = {
            token_id: piece.replace(WHITESPACE_MARKER, " ").encode()
            for token_id, piece in pieces.items()
        }
        token_bytes = piece_bytes | {
            token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)
        }
        scores = np.array(scores, float)
        is_first_byte = (np.arange(256) & 0xC0) != 0x80
        scores[byte_ids] = (
            scores[list(pieces)].min(initial=0) - _FALLBACK_PENALTY
        ) * is_first_byte
        return cls(
            scores,
            Ragged.from_bytes(
                pa.array(
                    [token_bytes.get(token_id, b"") for token_id in range(len(scores))]
                )
            ),
            np.array(byte_ids, np.int32),
            DoubleArrayTrie.build(
                {piece: token_id for token_id, piece in piece_bytes.items()}
            ),
            spans_words=any(
                b" " in piece.lstrip(b" ") for piece in piece_bytes.values()
            ),
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode texts as token ids. Each distinct word is segmented once per batch, unless pieces can span words."""
        raw = Ragged.from_bytes(texts)
        non_empty = raw.lengths > 0
        prefixed = Ragged.from_lengths(
            np.insert(raw.values, raw.starts[non_empty], _SPACE),
            raw.lengths + non_empty,
        )
        is_boundary = np.zeros(len(prefixed.values) + 1, bool)
        if not self.spans_words:
            is_space = prefixed.values == _SPACE
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[prefixed.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Ragged(prefixed.values, boundaries).to_bytes().dictionary_encode()
        codes = Ragged(
            words.indices.to_numpy(), np.searchsorted(boundaries, prefixed.bounds)
        )
        return codes.expand(self._viterbi(Ragged.from_bytes(words.dictionary)))

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of token ids to bytes, stripping the leading space added by ``encode``."""
        valid_ids = ids.where((ids.values >= 0) & (ids.values < len(self.scores)))
        decoded = valid_ids.holding(valid_ids.values.astype(np.int64)).expand(
            self.spellings
        )
        row_starts = decoded.starts[decoded.lengths > 0]
        prefixes = row_starts[decoded.values[row_starts] == _SPACE]
        return Ragged(
            np.delete(decoded.values, prefixes),
            decoded.bounds - np.searchsorted(prefixes, decoded.bounds),
        )

    def _viterbi(self, texts: Ragged) -> Ragged:
        """Return the highest-scoring segmentation of each row. Ties go to the longer first piece."""
        size = len(texts.values)
        start, length, piece = self._lattice(texts)
        end = start + length

        # Every path passes through the positions that no piece spans, so the segments between them
        # are independent. Solve all segments together in one backward pass.
        span_counts = np.cumsum(
            np.bincount(start + 1, minlength=size + 1)
            - np.bincount(end, minlength=size + 1)
        )
        segments = Ragged(texts.values, np.flatnonzero(span_counts == 0))
        remaining = segments.spread(segments.bounds[1:]) - np.arange(size)
        step = remaining.astype(np.min_scalar_type(remaining.max(initial=0))).take(
            start
        )
        order = np.argsort(step, kind="stable")
        scaled_scores = (self.scores * _SCORE_UNITS).round().astype(
            np.int64
        ) << _LENGTH_BITS
        best = np.full(size + 1, np.iinfo(np.int64).min)
        for lo, hi in pairwise(np.cumsum(np.bincount(step)).tolist()):
            edges = order[lo:hi]
            suffix_scores = (best[end[edges]] >> _LENGTH_BITS << _LENGTH_BITS) * (
                span_counts[end[edges]] > 0
            )
            np.maximum.at(
                best,
                start[edges],
                suffix_scores + scaled_scores[piece[edges]] + length[edges],
            )

        best_length = best & (1 << _LENGTH_BITS) - 1
        best_edges = np.flatnonzero(best_length.take(start) == length)
        best_piece = np.empty(size, np.int32)
        best_piece[start[best_edges]] = piece[best_edges]
        on_path = np.zeros(size, bool)
        positions = segments.starts
        while len(positions):
            on_path[positions] = True
            positions = positions + best_length[positions]
            positions = positions[span_counts[positions] > 0]
        return texts.holding(best_piece).where(on_path)

    def _lattice(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and id of all piece matches, plus fallbacks where no single-byte piece matches."""
        start, length, piece = self.trie.occurrences(texts)
        needs_fallback = np.ones(len(texts.values), bool)
        needs_fallback[start[length == 1]] = False
        fallback_starts = np.flatnonzero(needs_fallback).astype(np.int32)
        return (
            np.append(start, fallback_starts),
            np.append(length, np.ones(len(fallback_starts), length.dtype)),
            np.append(piece, self.byte_ids[texts.values[fallback_starts]]),
        )


class PieceCodec:
    """Column functions for encoding and decoding with a unigram model. Both preserve nulls."""

    def __init__(self, spark: SparkSession, model: UnigramModel):
        self._model = WorkerBroadcast(spark, model)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. An empty text produces an empty array."""
        model = self._model

        def encode(texts: pa.Array) -> pa.Array:
            return _to_token_id_lists(model.value.encode(texts), texts)

        return batched_udf(encode, "array<int>", SLICE_BYTES // 2)(text)

    def encode_checked(self, text: Column | str) -> Column:
        """Return the token ``ids`` and a ``round_trip`` flag indicating whether they decode to the input.

        Selecting both ``encode`` and its ``decode`` would make Spark encode every text twice.
        """
        model = self._model

        def encode_checked(texts: pa.Array) -> pa.Array:
            ids = model.value.encode(texts)
            is_lossless = pc.equal(
                model.value.decode(ids).to_bytes(),
                texts.cast(pa.binary()).fill_null(b""),
            )
            return struct_of(ids=_to_token_id_lists(ids, texts), round_trip=is_lossless)

        return batched_udf(
            encode_checked, "ids array<int>, round_trip boolean", SLICE_BYTES // 2
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Control, unknown and null ids are skipped; invalid UTF-8 becomes U+FFFD."""
        model = self._model

        def decode(id_lists: pa.Array) -> pa.Array:
            return pc.if_else(
                id_lists.is_valid(),
                model.value.decode(Ragged.from_lists(id_lists)).to_bytes(),
                None,
            )

        return F.make_valid_utf8(batched_udf(decode, "binary")(ids).cast("string"))


def _to_token_id_lists(ids: Ragged, texts: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(ids.bounds, ids.values, mask=texts.is_null())
