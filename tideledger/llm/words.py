"""Word tokenization and hashing for batches of texts. Null texts are treated as empty.

Words are dictionary-encoded, so per-word computations run once per distinct word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tideledger.llm.ragged import Ragged

_ASCII_SYMBOLS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. ``codes`` has one row per text, holding indices into ``vocabulary``."""

    vocabulary: pa.Array
    codes: Ragged

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, dropping empty tokens."""
        words = cls.from_lists(pc.ascii_split_whitespace(texts))
        return words.keeping(pc.not_equal(words.vocabulary, ""))

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Words":
        encoded = lists.flatten().dictionary_encode()
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, Ragged.from_lengths(encoded.indices.to_numpy(), lengths)
        )

    def each(self, lookup: np.ndarray | pa.Array) -> Ragged:
        """Map each word to its value in ``lookup``, which is indexed by vocabulary position."""
        return self.codes.holding(np.asarray(lookup).take(self.codes.values, axis=0))

    def keeping(self, vocabulary_mask: np.ndarray | pa.Array) -> "Words":
        return Words(
            self.vocabulary, self.codes.where(self.each(vocabulary_mask).values)
        )

    def hashes(self) -> Ragged:
        return self.each(hash_strings(self.vocabulary))


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace all but letters, marks and digits with spaces, preserving code point offsets."""
    lowered = Ragged.from_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SYMBOL_PATTERN, " ")
    )
    normalized = np.frombuffer(
        lowered.values.tobytes().translate(_ASCII_SYMBOLS_TO_SPACES), np.uint8
    )
    return lowered.holding(normalized).to_bytes().view(pa.string())


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


def combine_hashes(hashes: np.ndarray, next_values: np.ndarray | int) -> np.ndarray:
    """Extend each sequence hash with one more element. The result is order-sensitive."""
    # The multipliers come from the SplitMix64 generator.
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed += np.asarray(next_values).astype(np.uint64, copy=False)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    return mixed


def shingles(hashes: Ragged, width: int) -> Ragged:
    """Hash every n-gram of ``width`` words, in order. Shorter texts yield one shingle; empty texts yield none."""
    words_left = hashes.spread(hashes.bounds[1:]) - np.arange(len(hashes.values))
    padded = np.append(hashes.values, np.zeros(width, np.uint64))
    combined = hashes.values
    for offset in range(1, width):
        combined = combine_hashes(
            combined, padded[offset : offset + len(combined)] * (words_left > offset)
        )
    return hashes.holding(combined).where(
        words_left >= hashes.spread(np.minimum(hashes.lengths, width))
    )


def code_points(strings: pa.Array) -> Ragged:
    decoded = Ragged.from_bytes(strings).values.tobytes().decode()
    lengths = pc.utf8_length(strings).fill_null(0).to_numpy()
    return Ragged.from_lengths(
        np.frombuffer(decoded.encode("utf-32-le"), "<u4"), lengths
    )


def word_spans(normalized_texts: pa.Array) -> Ragged:
    """Return the ``[start, end)`` code point offsets of each word in normalized texts."""
    characters = code_points(normalized_texts)
    runs = characters.holding(characters.values != ord(" ")).runs()
    spans = np.column_stack([runs.starts, runs.bounds[1:]])[runs.values[runs.starts]]
    words = Ragged(spans, np.searchsorted(spans[:, 0], characters.bounds))
    return words.holding(spans - words.spread(characters.starts)[:, None])
