import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_sql,
    apply_random_edits,
    create_df,
    reference_connected_components,
    prose,
    to_tuples,
    write_corpus,
)
from tests.plans import written_plans
from tests.support import LARGE_DATA_CONF, settings
from tideledger.llm import set_join
from tideledger.llm.jaccard_join import (
    combination_postings,
    build_shingle_join,
    shingle_sets,
)
from tideledger.llm.queries import SIMILAR_DOCUMENT_GROUPS_SQL, group_similar_documents
from tideledger.llm.ragged import Ragged
from tideledger.llm.token_counts import TokenCounts, has_frequency_at_most


def reference_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def find_similar_pairs(sets, threshold):
    pairs = combinations(range(len(sets)), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def generate_near_duplicate_texts():
    """Generate duplicates, variants with and without their original, sliding windows, and texts sharing a passage."""
    originals = [
        prose(seed, num_words) for seed, num_words in enumerate((12, 40, 150, 300))
    ]
    variants = [
        apply_random_edits(text, seed, seed % 7)
        for text in originals
        for seed in range(25)
    ]
    variants_without_original = [
        apply_random_edits(prose("lost", 150), seed, 2 + seed % 3) for seed in range(40)
    ]
    sliding_windows = [
        " ".join(prose("drift", 400).split()[start : start + 100])
        for start in range(0, 120, 4)
    ]
    shared_passage_texts = [
        f"{prose('passage', 60)} {prose(100 + seed, seed)}" for seed in range(30)
    ]
    return [
        *variants,
        *variants_without_original,
        *sliding_windows,
        *shared_passage_texts,
        *[originals[2]] * 20,
        *EDGE_CASE_TEXTS[:-1],
    ]


@pytest.mark.parametrize(
    "threshold",
    [Fraction(3, 10), Fraction(7, 10), Fraction(4, 5), Fraction(9, 10), Fraction(1)],
)
@pytest.mark.parametrize(
    "counts",
    [[1], [1_000], [10**6], [1, 1_000, 1_000, 10**6, 10**6, 10**6, 10**7, 10**8] * 8],
)
def test_similar_sets_share_enough_join_keys_across_frequency_classes(
    threshold, counts
):
    rng = random.Random(1)
    sets = []
    for size in (1, 2, 3, 5, 8, 15, 17, 31, 64, 130, 250, 290, 520):
        tokens = [rng.getrandbits(64) for _ in range(size)]
        for _ in range(12):
            num_dropped, num_added = (
                rng.randint(0, int(size * (1 - threshold) * 0.6) + 1) for _ in range(2)
            )
            sets.append(
                {
                    *rng.sample(tokens, max(size - num_dropped, 1)),
                    *(rng.getrandbits(64) for _ in range(num_added)),
                }
            )
    flat_tokens = np.array([token for tokens in sets for token in tokens], np.uint64)
    token_counts = TokenCounts((1024 * np.log2(1 + np.array(counts))).astype(np.uint16))
    ranked = token_counts.rarest_first(
        Ragged.from_lengths(flat_tokens, np.array([len(tokens) for tokens in sets]))
    )

    min_missed = defaultdict(dict)
    for postings in combination_postings(ranked, threshold):
        for row, key, count in zip(
            postings.row.tolist(),
            postings.key.tolist(),
            postings.missed.tolist(),
            strict=True,
        ):
            min_missed[row][key] = min(count, min_missed[row].get(key, count))

    def get_eligible_keys(left, right):
        max_missed = len(sets[left] - sets[right]) + (
            len(sets[left]) >= set_join.LARGE_SET_SIZE
        )
        return {key for key, count in min_missed[left].items() if count <= max_missed}

    similar_pairs = find_similar_pairs(sets, threshold)
    assert similar_pairs
    for a, b in similar_pairs:
        assert len(get_eligible_keys(a, b) & get_eligible_keys(b, a)) > (
            min(len(sets[a]), len(sets[b])) >= set_join.LARGE_SET_SIZE
        )


@pytest.mark.parametrize(
    ("width", "threshold", "class_limits"), [(3, 0.9, (64, 4_096)), (5, 0.8, (1, 10))]
)
def test_groups_and_links_match_brute_force(
    spark, monkeypatch, width, threshold, class_limits
):
    monkeypatch.setattr("tideledger.llm.jaccard_join.CLASS_LIMITS", class_limits)
    texts = generate_near_duplicate_texts()
    sets = [reference_shingles(text, width) for text in texts]
    similar_pairs = find_similar_pairs(sets, Fraction(str(threshold)))
    component_ids = reference_connected_components(range(len(texts)), similar_pairs)
    with settings(spark, LARGE_DATA_CONF):
        join = build_shingle_join(
            create_df(spark, enumerate(texts)), width, threshold, count_cells=1 << 18
        )
        assert sorted(to_tuples(join.groups())) == [
            (doc_id, len(shingles), component_ids[doc_id])
            for doc_id, shingles in enumerate(sets)
        ]
    canonical_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    assert sorted(to_tuples(join.members.drop("size"))) == list(
        enumerate(canonical_ids)
    )
    assert sorted(to_tuples(join.links())) == [
        (a, b)
        for a, b in similar_pairs
        if canonical_ids[a] == a and canonical_ids[b] == b
    ]


@pytest.mark.parametrize(
    "class_limits", [(64, 4_096), (0, 0)], ids=["small corpus", "no shingle seems rare"]
)
def test_large_near_duplicate_group_has_few_candidate_pairs_per_document(
    spark, monkeypatch, class_limits
):
    row_counts = Counter()

    def materialize_and_count(df, label, materialize=set_join.materialize):
        materialized_df = materialize(df, label)
        row_counts[label] += materialized_df.count()
        return materialized_df

    monkeypatch.setattr(set_join, "materialize", materialize_and_count)
    monkeypatch.setattr("tideledger.llm.jaccard_join.CLASS_LIMITS", class_limits)
    original = prose("hot", 200)
    near_duplicates = [
        apply_random_edits(original, seed, seed % 3) for seed in range(3_000)
    ]
    words = original.split()
    below_threshold = [
        " ".join(f"x{n}" if (i + n) % 40 == 0 else word for i, word in enumerate(words))
        for n in range(500)
    ]
    groups = build_shingle_join(
        create_df(spark, enumerate(near_duplicates + below_threshold)),
        3,
        0.9,
        count_cells=1 << 18,
    ).groups()
    assert dict(to_tuples(groups.groupBy("component_id").count())) == {
        0: 3_000
    } | dict.fromkeys(range(3_000, 3_500), 1)
    assert row_counts["candidates"] < 10 * 3_000


def test_plans_stay_small_when_buckets_and_documents_are_salted(spark, monkeypatch):
    monkeypatch.setattr(set_join, "ROWS_PER_SALT", 4)
    texts = generate_near_duplicate_texts()
    component_ids = reference_connected_components(
        range(len(texts)),
        find_similar_pairs(
            [reference_shingles(text, 5) for text in texts], Fraction(4, 5)
        ),
    )
    with written_plans() as plans:
        groups = build_shingle_join(
            create_df(spark, enumerate(texts)), count_cells=1 << 18
        ).groups()
    assert sorted(to_tuples(groups.drop("size"))) == [
        (doc_id, component_ids[doc_id]) for doc_id in range(len(texts))
    ]
    assert {plan.count("FileScan") for plan in plans("/links-")} == {3}
    assert max(plan.count("FileScan") for plan in plans("")) <= 4


def test_token_counts_distinguish_rare_and_frequent_shingles_despite_collisions(spark):
    unique_texts = [prose(seed, 1_000) for seed in range(1_500)]
    passage = prose("passage", 50)
    to_shingle_sets = partial(shingle_sets, width=5)
    counts = TokenCounts.of(
        create_df(spark, enumerate(unique_texts + [passage] * 200)),
        to_shingle_sets,
        cells=1 << 12,
    )
    assert not has_frequency_at_most(
        counts.rarest_first(to_shingle_sets(pa.array([passage]))).values, 64
    ).any()
    ranked = counts.rarest_first(to_shingle_sets(pa.array(unique_texts)))
    assert sum(
        len(postings.key) for postings in combination_postings(ranked, Fraction(4, 5))
    ) < 0.21 * len(ranked.values)


def test_groups_handle_duplicate_rows_and_null_ids(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (None, "A b c"),
        (None, "other"),
        (7, None),
        (8, None),
    ]
    groups = build_shingle_join(create_df(spark, rows), count_cells=1 << 12).groups()
    assert Counter(to_tuples(groups)) == {
        (5, 1, 5): 2,
        (None, 1, 5): 1,
        (None, 1, None): 1,
        (7, 0, 7): 1,
        (8, 0, 8): 1,
    }


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(spark, medium_dir, tmp_path, corpus):
    texts = (
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            apply_random_edits(EDGE_CASE_TEXTS[-1], 1, 500),
        ]
        if corpus == "odd"
        else []
    )
    data_dir = (
        medium_dir
        if corpus == "sample"
        else write_corpus(tmp_path, documents=enumerate(texts))
    )
    actual = group_similar_documents(spark, data_dir)
    expected = run_sql(data_dir, SIMILAR_DOCUMENT_GROUPS_SQL)
    assert actual.columns == expected.column_names
    assert sorted(to_tuples(actual)) == sorted(to_tuples(expected))
