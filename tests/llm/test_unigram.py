import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    read_sample_rows,
    to_tuples,
    write_corpus,
)
from tideledger.llm.corpus import tokenizer_file
from tideledger.llm.queries import encode_documents
from tideledger.llm.ragged import Ragged
from tideledger.llm.trie import DoubleArrayTrie
from tideledger.llm.unigram import PieceCodec, UnigramModel

VOCABULARY = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def model():
    return UnigramModel.read(tokenizer_file(VOCABULARY))


def build_small_model(piece_scores):
    """Build a model with byte tokens at IDs 0-255, followed by the given pieces."""
    return UnigramModel.of(
        dict(enumerate(piece_scores, 256)),
        np.array([0] * 256 + list(piece_scores.values())),
        list(range(256)),
    )


def serialize_unigram_model(scores):
    """Serialize the vocabulary with the given scores as a unigram model protobuf."""
    processor = SentencePieceProcessor(model_file=tokenizer_file(VOCABULARY))
    messages = []
    for i, score in enumerate(scores):
        text = processor.id_to_piece(i).encode()
        piece_type = max(
            1,
            2 * processor.is_unknown(i),
            3 * processor.is_control(i),
            6 * processor.is_byte(i),
        )
        piece = struct.pack(
            f"<BB{len(text)}sBfBB", 0x0A, len(text), text, 0x15, score, 0x18, piece_type
        )
        messages.append(bytes([0x0A, len(piece)]) + piece)
    byte_fallback_spec = b"\x12\x03\x98\x02\x01"
    preserve_whitespace_spec = b"\x1a\x02\x20\x00"
    return b"".join(messages) + byte_fallback_spec + preserve_whitespace_spec


def enumerate_segmentations(text, pieces):
    if not text:
        yield []
    for piece in pieces:
        if text.startswith(piece):
            yield from (
                [piece, *rest]
                for rest in enumerate_segmentations(text[len(piece) :], pieces)
            )


def test_trie_occurrences_match_brute_force():
    rng = random.Random(1)
    words = sorted(
        {
            "".join(rng.choices("ab\x00é😀", k=rng.randint(1, 5))).encode()
            for _ in range(400)
        }
    )
    texts = [
        "".join(rng.choices("abc\x00é😀", k=size)).encode() for size in (30, 0, 1, 200)
    ]
    rows = Ragged.from_bytes(pa.array(texts))
    expected = [
        (offset + start, len(word), word_id)
        for offset, text in zip(rows.starts, texts, strict=True)
        for start in range(len(text))
        for word_id, word in enumerate(words)
        if text.startswith(word, start)
    ]
    trie = DoubleArrayTrie.build({word: word_id for word_id, word in enumerate(words)})
    assert sorted(zip(*trie.occurrences(rows), strict=True)) == sorted(expected)


@pytest.mark.parametrize("across_words", [[], ["a▁b", "b▁"]])
def test_viterbi_finds_best_segmentation_and_breaks_ties_by_length(across_words):
    rng = random.Random(2)
    pieces = [
        "▁",
        "a",
        "b",
        "▁a",
        "▁▁",
        "ab",
        "ba",
        "aa",
        "aba",
        "▁bab",
        "bbbb",
        *across_words,
    ]
    piece_scores = {piece: -rng.randint(2, 9) / 2 for piece in pieces}
    texts = ["".join(rng.choices("aabb ", k=rng.randint(1, 11))) for _ in range(300)]
    for text, ids in zip(
        texts, build_small_model(piece_scores).encode(pa.array(texts)), strict=True
    ):
        paths = enumerate_segmentations(f" {text}".replace(" ", "▁"), piece_scores)
        best_path = max(
            paths,
            key=lambda path: (sum(map(piece_scores.get, path)), list(map(len, path))),
        )
        assert [pieces[piece_id - 256] for piece_id in ids] == best_path


def test_out_of_vocabulary_characters_fall_back_to_bytes():
    [ids] = build_small_model({"▁": -1, "é": -30}).encode(pa.array(["é€x▁"]))
    assert ids.tolist() == [256, 257, *"€x▁".encode()]


def test_segmentation_scores_match_sentencepiece(model, small_dir, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(serialize_unigram_model(model.scores))
    words = sorted(
        {word for row in read_sample_rows(small_dir) for word in row["text"].split()}
        | {"日本語😀\n  é"}
    )
    actual = [
        ids.tolist() for ids in UnigramModel.read(str(path)).encode(pa.array(words))
    ]
    expected = SentencePieceProcessor(model_file=str(path)).encode(words, num_threads=1)
    actual_scores, expected_scores = (
        [model.scores[ids].sum() for ids in paths] for paths in (actual, expected)
    )
    assert actual_scores == pytest.approx(expected_scores, rel=1e-6)
    # Ignore token order: SentencePiece breaks ties such as '!' + '!!' in the opposite order.
    assert list(map(sorted, actual)) == list(map(sorted, expected))


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁a\n"), min_size=1))
def test_model_round_trips_arbitrary_text(model, texts):
    assert [
        row.tobytes().decode() for row in model.decode(model.encode(pa.array(texts)))
    ] == texts


def test_codec_round_trips_text_column(spark, model):
    codec = PieceCodec(spark, model)
    assert (
        evaluate_column(spark, EDGE_CASE_TEXTS, codec.decode(codec.encode("text")))
        == EDGE_CASE_TEXTS
    )


def test_decode_handles_special_and_invalid_ids(spark, model):
    hello_ids = model.encode(pa.array(["Hello"]))[0].tolist()
    partial_utf8_id = int(model.byte_ids[0xC3])
    ids = F.when(
        F.col("text") == "",
        F.lit([1, *hello_ids, None, -5, 10**6, 0, partial_utf8_id, 2]),
    )
    assert evaluate_column(spark, ["", None], PieceCodec(spark, model).decode(ids)) == [
        "Hello�",
        None,
    ]


def test_encode_documents_round_trips_every_document(spark, small_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_sample_rows(small_dir)),
    ]
    rows = sorted(
        to_tuples(
            encode_documents(spark, write_corpus(tmp_path, documents=enumerate(texts)))
        )
    )
    assert rows[:2] == [(0, 0, True, None), (1, 0, True, [])]
    assert [row[:3] for row in rows] == [
        (doc_id, len(row[3] or []), True) for doc_id, row in enumerate(rows)
    ]
    assert len(rows) == len(texts)
    assert to_tuples(encode_documents(spark, write_corpus(tmp_path))) == []
