import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    apply_random_edits,
    create_df,
    reference_connected_components,
    prose,
    to_tuples,
)
from tideledger.llm.spot_signatures import SpotSigs, likeness, build_spot_join

SAMPLE_TEXT = "At a rally to kick off a weeklong campaign, the mayor said that the harbour is open again."


def reference_signatures(text, scheme):
    words = re.findall(r"[^\W_]+", text.lower())
    stopwords = {*scheme.anchors, *scheme.function_words}
    signatures = Counter()
    for position, word in enumerate(words):
        if word in scheme.anchors:
            content_words = [
                token for token in words[position:] if token not in stopwords
            ]
            signatures[
                word,
                *content_words[scheme.distance - 1 :: scheme.distance][
                    : scheme.chain_length
                ],
            ] += 1
    return signatures


def reference_jaccard(left, right):
    return (left & right).total() / (left | right).total()


@pytest.mark.parametrize("scheme", [SpotSigs(), SpotSigs(chain_length=3, distance=2)])
def test_similarity_equals_multiset_jaccard_of_signatures(spark, scheme):
    original = prose(1, 200, vocabulary=6)
    texts = [apply_random_edits(original, seed, 5 * seed) for seed in range(12)] + [
        SAMPLE_TEXT
    ]
    expected = [
        reference_jaccard(
            reference_signatures(text, scheme), reference_signatures(original, scheme)
        )
        for text in texts
    ]
    results = evaluate_column(spark, texts, scheme.compare("text", F.lit(original)))
    assert [row["likeness"] for row in results] == pytest.approx(expected)
    assert [row["match"] for row in results] == [value >= 0.8 for value in expected]
    similarity_col = likeness(
        scheme.fingerprint("text"), F.lit(results[0]["other_fingerprint"])
    )
    assert evaluate_column(spark, texts, similarity_col) == pytest.approx(expected)


def test_fingerprint_ignores_boilerplate_case_and_punctuation(spark):
    texts = [
        SAMPLE_TEXT,
        f"Home | News | Sport\n{SAMPLE_TEXT.upper()}\nContact | Imprint",
        SAMPLE_TEXT.replace("harbour", "market"),
    ]
    original, with_boilerplate, edited = evaluate_column(
        spark, texts, SpotSigs().fingerprint("text")
    )
    assert original == with_boilerplate != edited


def test_distinguishes_long_tables_with_same_footer(spark):
    def make_page(first_row):
        return (
            " | ".join(f"row{i}" for i in range(first_row, first_row + 100))
            + " The end of a page."
        )

    results = evaluate_column(
        spark,
        [make_page(2), make_page(500)],
        SpotSigs().compare("text", F.lit(make_page(0))),
    )
    assert [row["match"] for row in results] == [True, False]


@pytest.mark.parametrize(
    "texts",
    [
        ("boats leave harbour before the", "prices rose sharply after the"),
        (
            "boats leave harbour in the early morning",
            "prices rose sharply in the early morning",
        ),
        ("it is", "this was"),
    ],
)
def test_distinguishes_short_texts_using_all_words(texts):
    left, right = (
        set(signatures) for signatures in SpotSigs().signatures(pa.array(texts))
    )
    assert len(left) == len(texts[0].split())
    assert len(left & right) / len(left | right) < 0.5


def test_ignores_anchors_without_following_content_words():
    original, with_trailing_anchors = SpotSigs().signatures(
        pa.array([SAMPLE_TEXT, f"{SAMPLE_TEXT} It is the"])
    )
    assert original.tolist() == with_trailing_anchors.tolist()


def test_fingerprint_handles_edge_case_texts(spark):
    results = evaluate_column(
        spark, EDGE_CASE_TEXTS, SpotSigs().compare("text", F.col("text"))
    )
    assert [row["fingerprint"] for row in results[:3]] == ["", "", ""]
    assert len({row["fingerprint"] for row in results[3:]}) == len(results[3:]) - 1
    assert all(row["likeness"] == 1 and row["match"] for row in results)
    assert evaluate_column(spark, [], SpotSigs().fingerprint("text")) == []


def test_length_partitioned_join_matches_brute_force(spark):
    texts = [
        apply_random_edits(prose(length, length), seed, seed % 9)
        for length in (30, 90, 200, 1_100)
        for seed in range(20)
    ]
    signatures = [reference_signatures(text, SpotSigs()) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if reference_jaccard(signatures[a], signatures[b]) >= 0.8
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)
    groups_df = build_spot_join(create_df(spark, enumerate(texts)), SpotSigs()).groups()
    assert 4 < len(set(component_ids.values())) < 40
    assert sorted(to_tuples(groups_df)) == [
        (i, counts.total(), component_ids[i]) for i, counts in enumerate(signatures)
    ]
