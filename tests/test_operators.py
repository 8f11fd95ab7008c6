"""Test operators against brute-force references, with thresholds lowered to exercise large-data code paths."""

import random
from collections import Counter
from itertools import accumulate, combinations, groupby, pairwise, product

import pytest
from pyspark.sql import functions as F

from tests.support import LARGE_DATA_CONF, to_multiset, settings, values
from tideledger.operators import components, similarity
from tideledger.operators.edit_distance import one_edit_links, one_edit_pairs
from tideledger.operators.joins import Lookup, Salts, salted_join, semi_join
from tideledger.operators.sequences import detect_state_changes
from tideledger.operators.series import fill_gaps, with_running_total
from tideledger.operators.similarity import similar_texts


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def get_components(edges):
    component_by_node = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def is_one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def create_text_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "text string")


@pytest.fixture
def skewed_facts(spark):
    """Return a DataFrame where a third of the rows have key 1, a third have null keys, and the rest are unique."""
    key = F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(6_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed_facts, how):
    dim_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (4, "c"), (None, "d"), (-1, "e")], "key int, tag string"
    )
    joined_df = salted_join(skewed_facts, dim_df, ["key"], "id", how, hot_key_rows=50)
    assert to_multiset(joined_df) == to_multiset(skewed_facts.join(dim_df, "key", how))


def test_salted_join_distributes_hot_and_null_keys(skewed_facts):
    joined_df = salted_join(
        skewed_facts,
        skewed_facts.groupBy("key").count(),
        ["key"],
        "id",
        hot_key_rows=20,
    )
    assert (
        max(
            to_multiset(
                joined_df.select(F.spark_partition_id(), F.col("count") * 0)
            ).values()
        )
        < 1_000
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
@pytest.mark.parametrize(("hot_key_rows", "is_hot"), [(50, True), (5_000, False)])
def test_precomputed_salts_join_correctly_and_scan_facts_once(
    spark, skewed_facts, capsys, how, hot_key_rows, is_hot
):
    dim_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (4, "c"), (None, "d"), (-1, "e")], "key int, tag string"
    )
    joined_df = Salts.measured(skewed_facts, ["key"], hot_key_rows).join(
        skewed_facts, dim_df, ["key"], "id", how
    )
    joined_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("Range ("), "Broadcast" in plan) == (1, is_hot)
    assert to_multiset(joined_df) == to_multiset(skewed_facts.join(dim_df, "key", how))


def test_precomputed_salts_distribute_hot_and_null_keys(skewed_facts):
    salts = Salts.measured(skewed_facts, ["key"], hot_key_rows=20)
    joined_df = salts.join(
        skewed_facts, skewed_facts.groupBy("key").count(), ["key"], "id"
    )
    assert (
        max(
            to_multiset(
                joined_df.select(F.spark_partition_id(), F.col("count") * 0)
            ).values()
        )
        < 1_000
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, skewed_facts):
    lookup_df = spark.range(100).select(
        F.col("id").alias("key"), F.lit("tag").alias("tag")
    )
    small = Lookup(lookup_df, ["key"])
    large = Lookup(lookup_df, ["key"], max_bytes=1_000)
    assert (small.is_small, large.is_small) == (True, False)
    assert to_multiset(small.join_to(skewed_facts, "id")) == to_multiset(
        large.join_to(skewed_facts, "id")
    )


def test_salted_join_detects_hot_key_at_default_threshold(spark):
    facts_df = spark.range(3_000_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 999)
    )
    joined_df = salted_join(facts_df, facts_df.groupBy("key").count(), ["key"], "id")
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("count").alias("rows")
    )
    assert partition_counts_df.agg(F.sum("rows"), F.max("rows") < 700_000).first() == (
        3_000_000,
        True,
    )


@pytest.mark.parametrize(
    ("max_bytes", "is_broadcast"), [(100_000, True), (1_000, False)]
)
def test_semi_join_is_exact_and_broadcasts_only_within_size_limit(
    spark, skewed_facts, capsys, max_bytes, is_broadcast
):
    keys_df = spark.range(200).select(F.nullif("id", F.lit(1)).cast("int").alias("key"))
    matched_df = semi_join(skewed_facts, keys_df, "key", max_bytes)
    matched_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert to_multiset(matched_df) == to_multiset(
        skewed_facts.where("key IS NULL OR key BETWEEN 2 AND 199")
    )


@pytest.mark.parametrize("large_side_is_left", [True, False])
def test_skewed_bucket_is_joined_by_multiple_tasks(
    spark, monkeypatch, large_side_is_left
):
    pairs_per_partition = Counter()
    original_candidates = similarity._candidates

    def spy_candidates(members, threshold):
        pairs_df = original_candidates(members, threshold)
        pairs_per_partition.update(to_multiset(pairs_df.select(F.spark_partition_id())))
        return pairs_df

    monkeypatch.setattr(similarity, "_candidates", spy_candidates)
    monkeypatch.setattr(similarity, "TILE_TEXTS", 5)
    input_dfs = [
        create_text_df(spark, ["a" * length for length in range(4, 204)]),
        create_text_df(spark, ["aaa"]),
    ]
    assert (
        similar_texts(
            *input_dfs[:: 1 if large_side_is_left else -1], threshold=1
        ).count()
        == 200
    )
    assert max(pairs_per_partition.values()) < 80


def test_connected_components_converge_quickly_on_chain_star_and_random_edges(
    spark, monkeypatch
):
    randrange = random.Random(1).randrange
    edges = [
        *pairwise(range(1_000)),
        *((5_000, leaf) for leaf in range(4_500, 5_500)),
        *((randrange(10_000, 10_600), randrange(10_000, 10_600)) for _ in range(300)),
        *[(7, 8), (-1, -1), (None, 3), (-2, None)],
    ]
    shrink_calls = []
    original_shrink = components._shrink
    monkeypatch.setattr(
        components,
        "_shrink",
        lambda *args: shrink_calls.append(1) or original_shrink(*args),
    )
    edges_df = spark.createDataFrame(edges, "a long, b long")
    labels = components.connected_components(edges_df, edges_per_piece=10_000).collect()

    assert get_components(labels) == get_components(edges)
    assert len(labels) == sum(map(len, get_components(edges)))
    assert len({row.component for row in labels}) == len(get_components(edges))
    assert 1 < len(shrink_calls) < 15
    shrink_calls.clear()
    assert get_components(
        components.connected_components(edges_df).collect()
    ) == get_components(edges)
    assert len(shrink_calls) == 1


def test_connected_components_when_partition_exceeds_edge_limit(spark):
    edges = [(f"é{number}", f"é{number // 2}") for number in range(200)] + [("", "x")]
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
        "spark.sql.shuffle.partitions": "1",
    }
    with settings(spark, small_batch_conf):
        labels = components.connected_components(
            spark.createDataFrame(edges), edges_per_piece=60
        ).collect()
    assert sorted(Counter(row.component for row in labels).values()) == [2, 200]


@pytest.mark.parametrize("block_length", [1, 3, 1_024])
def test_one_edit_pairs_and_links(spark, block_length):
    rng = random.Random(2)
    texts = sorted(
        {"".join(rng.choices("ab🐚", k=rng.randrange(8))) for _ in range(150)}
    )
    expected = [pair for pair in combinations(texts, 2) if is_one_edit(*pair)]
    pairs = one_edit_pairs(
        create_text_df(spark, [*texts, None]), "text", block_length
    ).collect()
    assert sorted((a.text, b.text) for a, b in pairs) == expected

    links = one_edit_links(create_text_df(spark, texts), block_length).collect()
    assert all(is_one_edit(*link) for link in links)
    assert get_components(links) == get_components(expected)


def test_one_edit_pairs_detects_edits_anywhere_in_long_strings(spark):
    long_text = "".join(random.Random(6).choices("abcdef", k=40_000))
    texts = [
        long_text,
        long_text[:-1],
        long_text[:30_000] + "x" + long_text[30_001:],
        "yy" + long_text,
    ]
    pairs = one_edit_pairs(create_text_df(spark, texts), "text").collect()
    assert sorted((texts.index(a.text), texts.index(b.text)) for a, b in pairs) == [
        (0, 2),
        (1, 0),
    ]


@pytest.mark.parametrize(
    ("threshold", "split_factor"), [(0.75, 100), (0.75, 0), (0.6, 0.5)]
)
def test_similar_texts_finds_all_pairs_regardless_of_bucket_splits(
    spark, threshold, split_factor
):
    rng = random.Random(3)

    def generate_texts():
        # Use a small alphabet so that many synthetic addresses are similar. Include very short and long strings.
        prefixes = (
            "".join(rng.choices("abc🐚", k=rng.randrange(9))) for _ in range(120)
        )
        return {text + rng.choice(["", "@harbour.example"]) for text in prefixes} | {
            "abc",
            "abcd",
            "xyz" * 400,
        }

    def jaccard(a, b):
        trigrams_a, trigrams_b = (
            {text[i : i + 3] for i in range(len(text) - 2)} for text in (a, b)
        )
        return len(trigrams_a & trigrams_b) / max(len(trigrams_a | trigrams_b), 1)

    left, right = generate_texts(), generate_texts()
    expected = sorted(
        (a, b, score)
        for a, b in product(left, right)
        if (score := jaccard(a, b)) >= threshold
    )
    pairs_df = similar_texts(
        create_text_df(spark, [*left, None]),
        create_text_df(spark, right),
        threshold,
        split_factor,
    )
    assert sorted(map(tuple, pairs_df.collect())) == expected


@pytest.mark.parametrize("hot_key_rows", [10, 10_000])
def test_state_changes_match_for_hot_and_regular_keys(spark, hot_key_rows):
    rng = random.Random(4)
    keys = ["hot"] * 300 + ["steady"] * 200 + [f"k{i % 20}" for i in range(100)]
    rows = [
        (
            key,
            rng.randrange(150),
            ("same" if key == "steady" else rng.choice(["a", "a", "b", None]),),
            1,
            tiebreaker,
        )
        for tiebreaker, key in enumerate(keys)
    ]
    expected = []
    for key in set(keys):
        states = {
            position: state for row_key, position, state, _, _ in rows if row_key == key
        }
        runs = [
            (next(positions), state)
            for state, positions in groupby(sorted(states), states.get)
        ]
        for change_no, (position, state) in enumerate(runs, start=1):
            previous_state = runs[change_no - 2][1][0] if change_no > 1 else None
            next_position = runs[change_no][0] if change_no < len(runs) else None
            expected.append(
                (key, change_no, position, state[0], previous_state, next_position)
            )

    events_df = spark.createDataFrame(
        rows, "key string, position int, state struct<name:string>, weight int, tie int"
    )
    changes_df = detect_state_changes(events_df, "key", [F.desc("tie")], hot_key_rows)
    columns = (
        "key",
        "change_no",
        "position",
        "state.name",
        F.col("previous_state.name").alias("was"),
        "next_position",
    )
    assert values(changes_df, *columns) == sorted(expected)


def test_running_totals_span_blocks_and_handle_null_groups(spark):
    steps = list(range(-9_000, 30_000, 700))
    rows = [(group, step, abs(step) % 5) for group in (None, "a") for step in steps]
    expected = list(accumulate(abs(step) % 5 for step in steps))
    totals_df = with_running_total(
        spark.createDataFrame(rows, "name string, step int, n int"),
        ["name"],
        "step",
        "n",
    )
    assert values(totals_df, "name", "step", "running_total", "group_total") == [
        (group, step, total, expected[-1])
        for group in (None, "a")
        for step, total in zip(steps, expected, strict=True)
    ]


def test_fill_gaps_pads_both_ends(spark):
    series_df = spark.createDataFrame(
        [("a", 2, 5), ("a", 4, 7)], "name string, period int, amount int"
    )
    filled_df = fill_gaps(series_df, ["name"], "period", F.lit(1), F.lit(5))
    assert values(filled_df, "period", "amount") == [
        (1, 0),
        (2, 5),
        (3, 0),
        (4, 7),
        (5, 0),
    ]
