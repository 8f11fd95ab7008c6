import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, create_df, to_tuples, write_corpus
from tideledger.llm.queries import shard_documents
from tideledger.llm.sharding import (
    compute_num_buckets,
    fisher_yates,
    shuffle_into_shards,
)


def test_fisher_yates_matches_reference_implementation(spark):
    swap_indices_col = F.transform(
        F.sequence(F.lit(0), F.lit(49)), lambda i: F.pmod(F.xxhash64("id", i), i + 1)
    )
    for permutation, indices in (
        spark.range(5)
        .select(fisher_yates(F.lit(50), F.col("id")), swap_indices_col)
        .collect()
    ):
        expected = list(range(50))
        for i, j in enumerate(indices):
            expected[i], expected[j] = expected[j], expected[i]
        assert permutation == expected


def test_all_permutations_are_equally_likely(spark):
    counts = (
        spark.range(24_000)
        .groupBy(fisher_yates(F.lit(4), F.col("id")).alias("order"))
        .count()
        .collect()
    )
    assert len(counts) == 24
    assert sum((row["count"] - 1_000) ** 2 / 1_000 for row in counts) < 50


def test_shards_are_balanced_contiguous_and_shuffled_despite_duplicates(spark):
    df = create_df(
        spark,
        [
            (doc_id, "copy" if doc_id < 1_500 else f"text {doc_id}")
            for doc_id in range(3_001)
        ],
    )
    rows = to_tuples(
        shuffle_into_shards(df, ["doc_id"], 7, 13).select(
            "shard", "slot", "record.doc_id"
        )
    )
    sizes = Counter(shard for shard, _, _ in rows)
    assert sorted(doc_id for _, _, doc_id in rows) == list(range(3_001))
    assert set(sizes.values()) == {428, 429}
    assert sorted(row[:2] for row in rows) == [
        (shard, slot) for shard in range(7) for slot in range(sizes[shard])
    ]
    assert all(
        170 < count < 260
        for count in Counter(
            shard for shard, _, doc_id in rows if doc_id < 1_500
        ).values()
    )


def test_order_depends_on_seed_not_partitioning(spark):
    def collect_shards(num_partitions, seed):
        return sorted(
            shuffle_into_shards(
                spark.range(0, 300, 1, num_partitions), ["id"], 4, 5, seed
            ).collect()
        )

    assert (
        collect_shards(1, seed=1)
        == collect_shards(7, seed=1)
        != collect_shards(7, seed=2)
    )


def test_preserves_records_with_null_and_duplicate_keys(spark):
    df = create_df(spark, [(None, None), (None, "a"), (1, "b"), (1, "b"), (1, "c")])
    sharded_df = shuffle_into_shards(df, ["doc_id"], 2, 3)
    assert Counter(to_tuples(sharded_df.select("record.*"))) == Counter(to_tuples(df))
    assert sorted(to_tuples(sharded_df.select("shard", "slot"))) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
    ]


def test_skewed_key_is_distributed_across_all_shards(spark):
    df = spark.range(30_000).withColumn("key", F.when(F.col("id") % 3 > 0, F.col("id")))
    by_shard = shuffle_into_shards(df, ["key"], 10, 60).groupBy("shard")
    counts = to_tuples(
        by_shard.agg(
            F.count_distinct("slot"),
            F.count_distinct("record.id"),
            F.count("record.key"),
        )
    )
    assert all(
        slots == rows == 3_000 and 1_850 < non_null_keys < 2_150
        for _, slots, rows, non_null_keys in counts
    )


def test_buckets_are_sized_by_bytes_and_by_rows(spark):
    assert (
        compute_num_buckets(
            spark.range(100), F.lit(10), bucket_bytes=100, bucket_rows=50
        )
        == 10
    )
    assert (
        compute_num_buckets(
            spark.range(100), F.lit(10), bucket_bytes=1_000, bucket_rows=25
        )
        == 4
    )


def test_plan_has_no_python_udfs(spark, capsys):
    shuffle_into_shards(spark.range(10), ["id"], 2, 2).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []])
def test_manifest_matches_written_files(spark, tmp_path, texts):
    manifest_df = shard_documents(
        spark,
        write_corpus(tmp_path, documents=enumerate(texts)),
        str(tmp_path / "shards"),
    )
    encoded = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", 0, None)
        for doc_id, text in enumerate(encoded)
    ]
    assert sorted(to_tuples(manifest_df.drop("shard"))) == expected
    assert len(list((tmp_path / "shards").glob("shard=*"))) == len(texts)
