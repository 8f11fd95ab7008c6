import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    prose,
    read_sample_rows,
    to_tuples,
    write_corpus,
)
from tests.support import LARGE_DATA_CONF, settings
from tideledger.llm.corpus import tokenizer_file
from tideledger.llm.packing import Queue, RoundRobin, assemble_sequences, pack
from tideledger.llm.queries import pack_documents
from tideledger.llm.tokens import DocumentTokenizer

WORD_VOCABULARY = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def tokenizer():
    return DocumentTokenizer(tokenizer_file(WORD_VOCABULARY), end_id=2)


def reference_token_ids(texts, name=WORD_VOCABULARY):
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def reference_deficit_round_robin(queues, window):
    """Yield the tokens allocated to each queue per window, using sequential deficit round-robin."""
    remaining = [queue.tokens for queue in queues]
    deficits = [Fraction(0)] * len(queues)
    while sum(remaining):
        capacity = min(window, sum(remaining))
        allocations = []
        for i, queue in enumerate(queues):
            deficits[i] += Fraction(
                capacity * queue.weight, sum(pending.weight for pending in queues[i:])
            )
            allocations.append(
                min(
                    max(deficits[i] // 1, capacity - sum(remaining[i + 1 :]), 0),
                    remaining[i],
                )
            )
            deficits[i] -= allocations[-1]
            remaining[i] -= allocations[-1]
            capacity -= allocations[-1]
        yield allocations


def count_tokens_per_window(pieces, rows, window):
    """Assert that the pieces are complete and contiguous, then return token counts per source and window."""
    pieces = sorted(
        to_tuples(
            pieces.select(
                "sequence_id", "offset", "length", "doc_id", "start", "source", "ids"
            )
        )
    )
    token_counts = defaultdict(lambda: np.zeros(pieces[-1][0] + 1, int))
    ids_by_doc = defaultdict(list)
    total_tokens = 0
    for sequence_id, offset, length, doc_id, start, source, piece_ids in pieces:
        assert (sequence_id, offset, start) == (
            *divmod(total_tokens, window),
            len(ids_by_doc[doc_id]),
        )
        assert 0 < length <= window - offset
        total_tokens += length
        token_counts[source][sequence_id] += length
        ids_by_doc[doc_id] += np.frombuffer(piece_ids, "<u4").tolist()
    assert [ids_by_doc[row[0]] for row in rows] == reference_token_ids(
        row[1] for row in rows
    )
    return token_counts


@pytest.mark.parametrize("name", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_token_ids_match_reference_regardless_of_cache_state(name):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aB'sΣé́ \n \x1f1.😀", k=30)) for _ in range(500)
    ] + EDGE_CASE_TEXTS
    tokenizer = DocumentTokenizer(tokenizer_file(name), end_id=2, remembered_words=700)
    batches = [
        pa.array(texts[start : start + 50], pa.string())
        for start in range(0, len(texts), 50)
    ]
    assert [
        ids.tolist() for batch in batches for ids in tokenizer.encode(batch)
    ] == reference_token_ids(texts, name)


@pytest.mark.parametrize("seed", range(20))
def test_round_robin_matches_reference_from_any_start_window(seed):
    rng = random.Random(seed)
    queues = tuple(
        Queue(str(i), rng.randint(0, 900), rng.randint(1, 50)) for i in range(5)
    )
    expected = np.array(list(reference_deficit_round_robin(queues, window=32)))
    start_window = rng.randrange(len(expected))
    for i in range(len(queues)):
        cumulative_tokens, offsets = RoundRobin(queues, 32).serve(
            i, start_window, len(expected)
        )
        assert (
            cumulative_tokens.tolist() == [0, *expected[:, i].cumsum()][start_window:]
        )
        assert offsets.tolist() == expected[start_window:, :i].sum(axis=1).tolist()


def test_windows_match_target_mixture_until_a_source_is_exhausted(spark, tokenizer):
    rows = [
        (doc_id, prose(doc_id, 5 + doc_id % 40), None, "aabc"[doc_id % 4])
        for doc_id in range(600)
    ]
    shares = {"a": 0.2, "b": 0.5, "c": 0.3}
    pieces = pack(create_df(spark, rows), tokenizer, 64, shares, bucket_tokens=1_000)
    windows = defaultdict(Counter)
    for sequence_id, source, length in to_tuples(
        pieces.select("sequence_id", "source", "length")
    ):
        windows[sequence_id][source] += length
    last_b_window = max(i for i, window in windows.items() if window["b"])
    assert last_b_window > 200
    for source, share in shares.items():
        token_counts = np.array([windows[i][source] for i in range(last_b_window)])
        assert np.abs(token_counts - 64 * share).max() < 2
        assert np.abs((token_counts - 64 * share).cumsum()).max() < 2
    assert {windows[i].total() for i in range(len(windows) - 1)} == {64}


@pytest.mark.parametrize(
    ("window", "sources_per_branch"), [(4_096, None), (64, None), (1_024, 16)]
)
def test_preserves_shares_with_many_small_sources(
    spark, tokenizer, monkeypatch, window, sources_per_branch
):
    if sources_per_branch:
        monkeypatch.setattr(
            "tideledger.llm.packing.SOURCES_PER_BRANCH", sources_per_branch
        )
    sources = [*["hot"] * 100, *(f"s{i}" for i in range(199)), None]
    rows = [
        (doc_id, prose(doc_id, 20 + doc_id * 37 % 160), None, source)
        for doc_id, source in enumerate(sources)
    ]
    token_counts = count_tokens_per_window(
        pack(create_df(spark, rows), tokenizer, window, bucket_tokens=5_000),
        rows,
        window,
    )
    window_totals = sum(token_counts.values())
    deviations = np.array(
        [
            counts - window_totals * counts.sum() / window_totals.sum()
            for counts in token_counts.values()
        ]
    )
    assert np.abs(deviations).max() < 3
    assert np.abs(deviations.cumsum(axis=1)).max() < 2


@pytest.mark.parametrize("shares", [{"a": 0.001}, {"a": 0.001, "b": 0.999}])
def test_small_configured_share_is_not_inflated(spark, tokenizer, shares):
    rows = [
        (doc_id, prose(doc_id, 100), None, "abc"[doc_id % 3]) for doc_id in range(150)
    ]
    token_counts = count_tokens_per_window(
        pack(create_df(spark, rows), tokenizer, 1_000, shares), rows, 1_000
    )
    for source, share in shares.items():
        assert np.abs((token_counts[source][:10] - 1_000 * share).cumsum()).max() <= 1


def test_shares_are_exact_for_trillions_of_tokens():
    queues = (Queue("a", 10**13, 2**50 + 1), Queue(None, 10**14, 2**52 - 3))
    cumulative_tokens, _ = RoundRobin(queues, 4_096).serve(0, 10**9, 10**9 + 99)
    assert cumulative_tokens.tolist() == [
        4_096 * (10**9 + step) * (2**50 + 1) // (2**50 + 2**52 - 2)
        for step in range(100)
    ]


def test_output_is_independent_of_input_partitioning(spark, tokenizer):
    documents = create_df(
        spark,
        [
            (doc_id, prose(doc_id, 30), None, f"s{doc_id % 150}")
            for doc_id in range(300)
        ],
    )
    single_partition_rows, multi_partition_rows = (
        sorted(to_tuples(pack(documents.repartition(num_partitions), tokenizer, 128)))
        for num_partitions in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows


def test_packs_null_and_duplicate_rows_and_pads_last_window(spark, tokenizer):
    pieces = pack(
        create_df(spark, [(None, None), (1, "hello world"), (1, "hello world")]),
        tokenizer,
        4,
    )
    sequences = sorted(to_tuples(assemble_sequences(pieces, 4, pad_id=7)))
    ids = np.frombuffer(b"".join(sequence[1] for sequence in sequences), "<u4").tolist()
    assert sorted(ids) == sorted([2, *reference_token_ids(["hello world"])[0] * 2, 7])
    assert ids[-1] == 7
    assert [sum(sequence[2]) for sequence in sequences] == [4, 3]


@pytest.mark.parametrize("hot_id", [None, 7])
def test_skewed_doc_id_is_spread_across_partitions(spark, tokenizer, hot_id):
    with settings(spark, LARGE_DATA_CONF):
        pieces = pack(
            create_df(spark, [(hot_id, "hello world")] * 3_000),
            tokenizer,
            60,
            bucket_tokens=100,
        )
        placements = to_tuples(
            pieces.select("sequence_id", "offset", F.spark_partition_id())
        )
    assert sorted(60 * window + offset for window, offset, _ in placements) == list(
        range(0, 9_000, 3)
    )
    assert (
        max(Counter(partition_id for *_, partition_id in placements).values()) < 1_000
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_each_token_is_packed_exactly_once_without_gaps(
    spark, medium_dir, tmp_path, is_empty
):
    rows = [
        (row["doc_id"], row["text"], None, row["source"])
        for row in read_sample_rows(medium_dir)
    ]
    rows = (
        []
        if is_empty
        else rows
        + [(-1 - i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    )
    ids_by_doc = dict(
        zip(
            (row[0] for row in rows),
            reference_token_ids(row[1] for row in rows),
            strict=True,
        )
    )
    pieces = pack_documents(spark, write_corpus(tmp_path, documents=rows)).collect()

    tokens_per_doc = Counter()
    tokens_per_window = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            tokens_per_doc[piece.doc_id],
            len(token_ids),
        )
        assert piece.length > 0
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )
        tokens_per_doc[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == tokens_per_window[piece.sequence_id]
        tokens_per_window[piece.sequence_id] += piece.length
    assert tokens_per_doc == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert all(
        tokens_per_window[i] == 4_096 for i in range(tokens_per_doc.total() // 4_096)
    )


@pytest.mark.parametrize(("added", "id_bytes"), [("w7", 2), ("extra", 4)])
def test_vocabulary_is_loaded_lazily_and_only_once(
    monkeypatch, tmp_path, added, id_bytes
):
    reference_tokenizer = Tokenizer(
        WordLevel({f"w{token_id}": token_id for token_id in range(1 << 16)}, "w0")
    )
    reference_tokenizer.add_tokens([added])
    reference_tokenizer.save(path := str(tmp_path / "vocabulary.json"))
    monkeypatch.setattr(
        "tideledger.llm.tokens.Tokenizer", loader := Mock(wraps=Tokenizer)
    )

    tokenizer = DocumentTokenizer(path, end_id=2)
    assert (tokenizer.id_type.itemsize, len(loader.method_calls)) == (id_bytes, 0)
    for word in (added, "w9"):
        assert tokenizer.encode(pa.array([word])).values.tolist() == [
            reference_tokenizer.token_to_id(word),
            2,
        ]
    assert len(loader.method_calls) == 1
