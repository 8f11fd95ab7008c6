import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    create_df,
    prose,
    read_sample_rows,
    to_tuples,
    write_corpus,
)
from tideledger.llm.factorisation_machine import FactorisationMachine
from tideledger.llm.quality import QualityModel
from tideledger.llm.queries import score_quality
from tideledger.llm.ragged import Ragged


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.4, (30, 5))
    values = rng.normal(size=12)
    features = Ragged.from_lengths(rng.permutation(30)[:12], np.array([7, 0, 1, 4]))
    expected = []
    for feature_ids, feature_values in zip(
        features, features.holding(values), strict=True
    ):
        terms = weights[feature_ids] * feature_values[:, None]
        margin = terms[:, 0].sum() + sum(
            a[1:] @ b[1:] for a, b in combinations(terms, 2)
        )
        expected.append(1 / (1 + np.exp(-margin)))
    assert FactorisationMachine(weights).probabilities(
        features, values
    ) == pytest.approx(expected)


def test_feature_interactions_learn_xor():
    features = Ragged.from_lengths(np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.full(4, 2))
    values = np.ones(8, np.float32)
    xor_labels = np.array([0, 1, 1, 0])
    model = FactorisationMachine.fit(
        features, values, xor_labels, feature_count=4, rank=4
    )
    assert model.probabilities(features, values) == pytest.approx(xor_labels, abs=0.2)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(medium_dir, "labels")
    }
    scored = sorted(to_tuples(score_quality(spark, medium_dir)))
    assert [row[1] for row in scored] == [
        zlib.crc32(str(row[0]).encode()) % 4 == 2 for row in scored
    ]
    assert all(predicted == (score >= 0.7) for _, _, score, predicted in scored)
    for label in (0, 1):
        predictions = [
            row[3] for row in scored if row[1] and labels.get(row[0]) == label
        ]
        assert predictions.count(label) >= 0.85 * len(predictions) > 0

    held_out = {row[0] for row in scored if row[1]}
    relabelled_dir = write_corpus(
        tmp_path,
        documents=[
            (row["doc_id"], row["text"], "xx", None, row["n_chars"])
            for row in read_sample_rows(medium_dir)[::-1]
        ],
        labels=[
            (doc_id, label ^ (doc_id in held_out)) for doc_id, label in labels.items()
        ],
    )
    assert sorted(to_tuples(score_quality(spark, relabelled_dir))) == scored


def test_learns_metadata_features_and_scores_edge_case_rows(spark):
    rows = [
        (doc_id, prose(doc_id, 30), None, "spam" if doc_id % 2 else "news")
        for doc_id in range(60)
    ]
    edge_case_rows = [(100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(40)] + [
        (0, 1),
        (41, None),
        (None, 0),
        (100, 1),
        (999, 0),
    ]
    documents = create_df(spark, [*rows, *edge_case_rows, rows[0], (None, "no id")])
    model = QualityModel.fit(
        documents, create_df(spark, labels, "labels"), metadata=[F.col("source")]
    )
    scores = dict(to_tuples(documents.select("doc_id", model.score())))
    assert all((scores[doc_id] > 0.5) == (doc_id % 2 == 0) for doc_id in range(40, 60))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[100] == scores[101]


def test_low_quality_suffix_lowers_score_of_long_text(spark):
    def generate_low_quality_text(seed, num_words):
        return " ".join(f"{word.upper()}!!" for word in prose(seed, num_words).split())

    rows = [
        (
            doc_id,
            (prose if doc_id % 2 else generate_low_quality_text)(
                doc_id, 20 + 30 * doc_id
            ),
        )
        for doc_id in range(60)
    ]
    model = QualityModel.fit(
        create_df(spark, rows),
        create_df(spark, [(doc_id, doc_id % 2) for doc_id in range(60)], "labels"),
    )
    high_quality_score, low_quality_score = evaluate_column(
        spark,
        [prose(1, 5_000), f"{prose(1, 5_000)} {generate_low_quality_text(2, 50_000)}"],
        model.score(),
    )
    assert high_quality_score > 0.7 > low_quality_score


def test_duplicate_rows_do_not_count_toward_sample_limit(spark):
    rows = [
        (doc_id, prose(doc_id, 30).upper() if doc_id % 2 else prose(doc_id, 30))
        for doc_id in range(20)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(20)]

    def fit_and_score(num_copies):
        tables = create_df(spark, rows * num_copies), create_df(
            spark, labels * num_copies, "labels"
        )
        model = QualityModel.fit(*tables, max_examples=20, max_feature_values=1_200)
        return evaluate_column(spark, [text for _, text in rows[:2]], model.score())

    high_quality_score, low_quality_score = fit_and_score(1)
    assert high_quality_score > 0.7 > low_quality_score
    assert fit_and_score(50) == [high_quality_score, low_quality_score]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_score_is_constant_with_zero_or_one_label(spark, labels, score):
    model = QualityModel.fit(
        create_df(spark, [(1, "text")]), create_df(spark, labels, "labels")
    )
    assert evaluate_column(spark, [None, "other"], model.score()) == [score, score]
