import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    create_df,
    read_sample_rows,
    to_tuples,
    write_corpus,
)
from tideledger.llm.crf import forward_backward
from tideledger.llm.language import LanguageModel
from tideledger.llm.queries import identify_languages
from tideledger.llm.ragged import Ragged

SYLLABLES = {
    "ka": ["ka", "ri", "to", "ku", "mi"],
    "zö": ["zö", "sch", "ben", "ung", "ter"],
}


def generate_text(language, seed, num_words):
    """Generate text in a synthetic language. Both languages share the word 'ok'."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join("ok" if i % 7 == 3 else word for i, word in enumerate(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(lang, doc_id, 80), lang)
        for doc_id, lang in enumerate(["ka", "zö"] * 60)
    ]
    edge_case_rows = [
        (200, None, "xx"),
        (201, "123", "yy"),
        (202, "no label", None),
        (None, "kari", "ka"),
        rows[0],
    ]
    return LanguageModel.fit(create_df(spark, rows + edge_case_rows))


def test_forward_backward_matches_sum_over_all_label_sequences():
    rng = np.random.default_rng(2)
    emissions = rng.normal(size=(3, 6))
    transitions = rng.normal(size=(3, 3))
    chains = Ragged.from_lengths(rng.integers(6, size=10), np.array([2, 0, 4, 1, 3]))
    marginals = np.zeros((3, 10))
    transition_counts = np.zeros((3, 3))
    for start, symbols in zip(chains.starts, chains, strict=True):
        paths = [list(path) for path in product(range(3), repeat=len(symbols))]
        path_weights = np.exp(
            [
                emissions[path, symbols].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(
            paths, path_weights / path_weights.sum(), strict=True
        ):
            marginals[path, start + np.arange(len(path))] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    actual_marginals, actual_transition_counts = forward_backward(
        emissions, chains, transitions
    )
    assert actual_marginals == pytest.approx(marginals)
    assert actual_transition_counts == pytest.approx(transition_counts)


def test_code_switched_text_is_segmented_at_language_boundaries(spark, model):
    expected_segments = [
        ("ka", generate_text("ka", 1, 30)),
        ("zö", generate_text("zö", 2, 9).upper()),
        ("ka", generate_text("ka", 3, 300)),
    ]
    text = " 😀 42, ".join(segment_text for _, segment_text in expected_segments)
    [segments, *empty_results] = evaluate_column(
        spark, [text, None, "42"], model.segments()
    )
    assert [
        (segment["lang"], text[segment["start"] : segment["end"]])
        for segment in segments
    ] == expected_segments
    assert empty_results == [[], []]


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    [predicted] = evaluate_column(
        spark,
        [f"{generate_text('ka', 1, 10_000)} {generate_text('zö', 2, 30_000)}"],
        model.predict(),
    )
    assert predicted == {"lang": "zö", "score": pytest.approx(0.75, abs=0.02)}


def test_only_texts_without_letters_are_undetermined(spark, model):
    predicted = evaluate_column(spark, EDGE_CASE_TEXTS, model.predict())
    assert model.languages == ["ka", "zö"]
    assert (
        predicted[:4]
        == [{"lang": "und", "score": 0}] * 4
        == evaluate_column(spark, [None] * 4, model.predict())
    )
    assert all(
        row["lang"] in model.languages and 0.5 <= row["score"] <= 1
        for row in predicted[4:]
    )


def test_duplicate_rows_do_not_count_toward_sample_limit(spark):
    rows = [
        (doc_id, generate_text(lang, doc_id, 80), lang)
        for doc_id, lang in enumerate(SYLLABLES)
    ]
    assert LanguageModel.fit(
        create_df(spark, rows * 100), max_documents=2
    ).languages == ["ka", "zö"]


@pytest.mark.parametrize("hot_id", [None, 0])
def test_sampling_retains_language_of_heavily_duplicated_row(spark, hot_id):
    rows = [
        (doc_id, generate_text(lang, doc_id, 20), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 5)
    ]
    duplicates = [(hot_id, *rows[0][1:])] * 20_000
    assert LanguageModel.fit(
        create_df(spark, rows + duplicates), documents_per_language=10
    ).languages == ["ka", "zö"]


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0)), ([(1, "word", "ka")], ("ka", 1))]
)
def test_predicts_with_zero_or_one_training_language(spark, rows, answer):
    [predicted] = evaluate_column(
        spark, ["other"], LanguageModel.fit(create_df(spark, rows)).predict()
    )
    assert tuple(predicted.values()) == answer


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    documents = {row["doc_id"]: row for row in read_sample_rows(medium_dir)}
    predicted = sorted(to_tuples(identify_languages(spark, medium_dir)))
    held_out = {
        doc_id: lang for doc_id, is_held_out, lang, _ in predicted if is_held_out
    }
    assert (
        sum(documents[doc_id]["lang"] == lang for doc_id, lang in held_out.items())
        >= 0.97 * len(held_out)
        > 0
    )

    relabelled = [
        (doc_id, row["text"], "xx" if doc_id in held_out else row["lang"])
        for doc_id, row in documents.items()
    ]
    assert (
        sorted(
            to_tuples(
                identify_languages(
                    spark, write_corpus(tmp_path, documents=relabelled[::-1])
                )
            )
        )
        == predicted
    )
