"""Tokenization with a ``tokenizers`` vocabulary file, using a word cache to cut the cost per text."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tideledger.llm.ragged import Ragged
from tideledger.llm.words import Words, hash_strings

# Each cached word takes about 35 bytes.
WORD_CACHE_SIZE = 2_000_000

_TEXTS_PER_CALL = 4_096
_WHITESPACE_PROBE = " One  two,\n\tthree 4 5\r\n\x0b\x0cit 's ! ? "


class DocumentTokenizer:
    """Encodes each text to token ids, without the library's added special tokens, and appends ``end_id``.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. In that case
    each distinct word is encoded once and cached by its 64-bit hash. Null is treated as an empty text.

    The library never frees a vocabulary's memory, so it is loaded lazily, only in processes that encode.
    """

    def __init__(self, path: str, end_id: int, remembered_words: int = WORD_CACHE_SIZE):
        self._definition = Path(path).read_bytes()
        self._library: Tokenizer | None = None
        self._end_id = end_id
        self._remembered_words = remembered_words
        self.id_type = np.dtype(
            "<u2"
            if max(_vocabulary_size(self._definition), end_id + 1) <= 1 << 16
            else "<u4"
        )

    def encode(self, texts: pa.Array) -> Ragged:
        if self._library is None:
            self._load()
        if self._drops_white_space:
            words = Words.split(texts)
            ids = words.codes.expand(self._recall(words.vocabulary))
        else:
            ids = self._encode_each(texts.fill_null("").to_pylist())
        return Ragged.from_lengths(
            np.insert(ids.values, ids.bounds[1:], self._end_id), ids.lengths + 1
        )

    def _load(self) -> None:
        self._library = Tokenizer.from_buffer(self._definition)
        self._library.no_truncation()
        self._library.no_padding()
        full_text_ids = self._encode_each([_WHITESPACE_PROBE])
        per_word_ids = self._encode_each(_WHITESPACE_PROBE.split())
        self._drops_white_space = np.array_equal(
            full_text_ids.values, per_word_ids.values
        )
        self._forget()

    def _recall(self, words: pa.Array) -> Ragged:
        if len(self._hashes) >= self._remembered_words:
            self._forget()
        hashes, first_indices, word_to_hash = np.unique(
            hash_strings(words), return_index=True, return_inverse=True
        )
        positions = np.searchsorted(self._hashes, hashes)
        is_cache_miss = positions == np.searchsorted(self._hashes, hashes, side="right")
        new_ids = self._encode_each(
            words.take(first_indices[is_cache_miss]).to_pylist()
        )
        self._hashes = np.insert(
            self._hashes, positions[is_cache_miss], hashes[is_cache_miss]
        )
        self._rows = np.insert(
            self._rows,
            positions[is_cache_miss],
            len(self._ids) + np.arange(len(new_ids)),
        )
        self._ids = Ragged(
            np.append(self._ids.values, new_ids.values),
            np.append(self._ids.starts, new_ids.bounds + len(self._ids.values)),
        )
        return self._ids.take(
            self._rows[np.searchsorted(self._hashes, hashes)][word_to_hash]
        )

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)
        self._rows = np.empty(0, np.int32)
        self._ids = self._encode_each([])

    def _encode_each(self, texts: list[str]) -> Ragged:
        # A task has one core, so the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, lengths = [], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            for encoding in self._library.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                lengths.append(len(encoding))
        return Ragged.from_lengths(
            np.array(ids, self.id_type), np.array(lengths, np.int64)
        )


def _vocabulary_size(tokenizer_json: bytes) -> int:
    """Count the distinct tokens in a vocabulary file, including added tokens."""
    config = json.loads(tokenizer_json)
    return len(
        dict(config["model"]["vocab"]).keys()
        | {token["content"] for token in config.get("added_tokens", ())}
    )
