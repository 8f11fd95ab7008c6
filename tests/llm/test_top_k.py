import math
import random

import numpy as np
import pytest

from tests.llm.support import run_sql, to_tuples, write_corpus
from tideledger.llm.queries import BEST_INNER_PRODUCTS_SQL, search_embeddings
from tideledger.llm.top_k import SortedLists, top_k


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


@pytest.mark.parametrize(
    ("spread", "block_components"), [(1, 60), (100, 60), (10**9, 10_000)]
)
def test_top_k_matches_brute_force_with_many_ties_and_blocks(
    spark, spread, block_components
):
    rng = random.Random(spread)
    rows = [
        (vec_id, [rng.randint(-spread, spread) for _ in range(3)])
        for vec_id in range(150)
    ] + [(150, [0, 0, 0])]
    expected = []
    for query_id, query in rows[::3]:
        ranked = sorted(
            (-math.sumprod(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:4], 1)
        ]
    result_df = top_k(
        vectors(spark, rows[::3]), vectors(spark, rows), 4, True, block_components
    )
    assert sorted(to_tuples(result_df)) == expected


def test_sorted_list_search_terminates_early():
    block = np.random.default_rng(1).normal(0, 100, (20_000, 3)).round()
    query = np.array([3.0, -2.0, 1.0])
    indices, _, num_scored = SortedLists(block).search(
        query, 5, np.zeros(len(block), bool)
    )
    assert indices.tolist() == np.argsort(-(block @ query), kind="stable")[:5].tolist()
    assert num_scored < len(block) / 5


def test_deduplicates_ids_and_clamps_overflowing_scores(spark):
    candidates_df = vectors(
        spark,
        [(1, [5]), (1, [5]), (1, [9]), (2, [3]), (3, [2]), (None, [7]), (4, [None])],
    )
    result_df = top_k(
        vectors(spark, [(1, [1]), (1, [1]), (2, [2**62])]), candidates_df, 2
    )
    assert sorted(to_tuples(result_df)) == [
        (1, 1, 1, 9),
        (1, 2, 2, 3),
        (2, 1, 1, 2**63 - 1),
        (2, 2, 2, 2**63 - 1),
    ]


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
def test_search_embeddings_matches_reference_sql(spark, medium_dir, tmp_path, corpus):
    invalid = [
        (50, None),
        (100, [0.5, None]),
        (150, [math.nan, 1]),
        (1, [math.inf, 1]),
        (2, [-math.inf, 1]),
    ]
    edge_cases = (
        [*invalid, (0, [0.5, -0.001]), (-50, []), (3, [0.25]), (4, [0.25, 0, 9])]
        if corpus == "odd"
        else []
    )
    data_dir = (
        medium_dir
        if corpus == "sample"
        else write_corpus(tmp_path, embeddings=edge_cases)
    )
    actual = search_embeddings(spark, data_dir)
    expected = run_sql(data_dir, BEST_INNER_PRODUCTS_SQL)
    assert actual.columns == expected.column_names
    assert sorted(to_tuples(actual)) == sorted(to_tuples(expected))
