"""Exact text similarity join using trigram Jaccard similarity.

With each text's trigrams sorted by ascending frequency, two similar texts must share one of their
first few (prefix filtering). At scale even rare trigrams occur in many texts, so oversized buckets
are recursively split on the next trigram that a similar pair would have to share, until joining is
cheaper than splitting again. Splitting introduces no false negatives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideledger.functions.numbers import bit_mask
from tideledger.functions.text import character_ngrams
from tideledger.operators.joins import Lookup
from tideledger.sources.scratch import materialize

# Split a bucket if joining it would produce this many times more rows than splitting it.
SPLIT_FACTOR = 100
# Stop splitting and join once texts have been bucketed on this many of their rarest trigrams.
MAX_DEPTH = 6
# Salt both sides of a bucket so each tile has about this many texts per side, whichever side is larger.
TILE_TEXTS = 2_000

_BITMAP_WORDS = ("low_bits", "high_bits")


def similar_texts(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    split_factor: float = SPLIT_FACTOR,
) -> DataFrame:
    """Return ``left_text``, ``right_text`` and ``similarity`` for all pairs at or above the threshold.

    Each input must be one column of distinct texts. Nulls and texts under three characters never match.
    """
    combined = left.toDF("text").withColumn("is_left", F.lit(True))
    combined = combined.union(right.toDF("text").withColumn("is_left", F.lit(False)))
    texts = materialize(combined.where(F.length("text") >= 3), "texts")
    members = _build_trigram_prefixes(texts, threshold).withColumn("bucket", F.lit(0))

    candidates = []
    for depth in range(1, MAX_DEPTH + 1):
        members = materialize(_split_buckets(members), "bucket-members")
        buckets = materialize(
            _buckets(members, split_factor, may_split=depth < MAX_DEPTH), "buckets"
        )
        members_with_stats = Lookup(buckets, ["bucket"]).join_to(
            members, "text", "inner"
        )
        # A very short text may share no further trigram with its match, so pair it at this depth.
        ready_to_join = members_with_stats.where(
            ~F.col("is_crowded") | (F.col("needed") <= depth)
        )
        candidates.append(_candidates(ready_to_join, threshold))
        if buckets.where("is_crowded").isEmpty():
            break
        members = members_with_stats.where("is_crowded").select(*members.columns)

    pairs = reduce(DataFrame.union, candidates).distinct()
    scored = pairs.withColumn(
        "similarity", trigram_similarity("left_text", "right_text")
    )
    return scored.where(F.col("similarity") >= threshold)


def trigram_similarity(a: Column | str, b: Column | str) -> Column:
    """Return the Jaccard similarity of two texts' trigram sets, or null if both sets are empty."""
    trigrams_a = character_ngrams(a, 3)
    trigrams_b = character_ngrams(b, 3)
    return F.try_divide(
        F.size(F.array_intersect(trigrams_a, trigrams_b)),
        F.size(F.array_union(trigrams_a, trigrams_b)),
    )


def _build_trigram_prefixes(texts: DataFrame, threshold: float) -> DataFrame:
    """Compute each text's trigram count (``size``), minimum overlap (``needed``) and rarest trigrams.

    ``slack`` is the number of trigrams a match may still be missing. Each trigram also flips one bit
    of a bitmap, so the Hamming distance of two bitmaps is a lower bound on the differing trigrams.
    """
    trigrams = texts.withColumn("gram", F.explode(character_ngrams("text", 3)))
    frequencies = materialize(
        trigrams.groupBy("gram").agg(F.count("*").alias("frequency")), "trigrams"
    )
    sorted_trigrams = F.sort_array(F.collect_list(F.struct("frequency", "gram")))[
        "gram"
    ]
    # The epsilon prevents floating-point error from rounding the minimum overlap up by one.
    min_overlap = F.ceil(F.col("size") * threshold - 1e-9).cast("int")
    slack = F.col("size") - min_overlap
    bit_index = F.pmod(F.hash("gram"), F.lit(64 * len(_BITMAP_WORDS)))
    bitmap = (
        F.bit_xor(
            F.when(
                F.shiftright(bit_index, 6) == word_index, bit_mask(bit_index)
            ).otherwise(0)
        ).alias(name)
        for word_index, name in enumerate(_BITMAP_WORDS)
    )
    return (
        Lookup(frequencies, ["gram"])
        .join_to(trigrams, "text", "inner")
        .groupBy("text", "is_left")
        .agg(
            sorted_trigrams.alias("upcoming"),
            F.count("*").cast("int").alias("size"),
            *bitmap,
        )
        .withColumns(
            {
                "needed": min_overlap,
                "slack": slack,
                "upcoming": F.slice("upcoming", 1, slack + MAX_DEPTH),
            }
        )
    )


def _split_buckets(members: DataFrame) -> DataFrame:
    """Assign each text to one sub-bucket per trigram that could be the next one shared with a match."""
    next_trigrams = F.posexplode(F.slice("upcoming", 1, F.col("slack") + 1)).alias(
        "skipped", "gram"
    )
    return (
        members.select("*", next_trigrams)
        .withColumns(
            {
                "bucket": F.xxhash64("bucket", "gram"),
                "slack": F.col("slack") - F.col("skipped"),
                "upcoming": F.slice(
                    "upcoming", F.col("skipped") + 2, F.size("upcoming")
                ),
            }
        )
        .drop("skipped", "gram")
    )


def _buckets(members: DataFrame, split_factor: float, may_split: bool) -> DataFrame:
    """Return buckets with texts from both sides, with a split flag (``is_crowded``) and per-side salt counts."""
    bucket_sizes = members.groupBy("bucket").agg(
        F.count_if("is_left").alias("left"),
        F.count_if(~F.col("is_left")).alias("right"),
        F.sum(F.col("slack") + 1).alias("splits"),
    )
    pair_count = F.col("left").cast("double") * F.col("right")
    should_split = F.lit(may_split) & (pair_count > F.col("splits") * split_factor)
    salt_counts = (
        F.ceil(F.col(side) / TILE_TEXTS).alias(f"{side}_salts")
        for side in ("left", "right")
    )
    return bucket_sizes.where(pair_count > 0).select(
        "bucket", should_split.alias("is_crowded"), *salt_counts
    )


def _candidates(members: DataFrame, threshold: float) -> DataFrame:
    """Return the candidate pairs in each bucket that pass the positional and bitmap filters."""

    def prepare_join_side(side: str, other_side: str, df: DataFrame) -> DataFrame:
        return df.select(
            "bucket",
            F.pmod(F.hash("text"), F.col(f"{side}_salts")).alias(f"{side}_salt"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_salts") - 1)).alias(
                f"{other_side}_salt"
            ),
            F.col("text").alias(f"{side}_text"),
            F.col("size").alias(f"{side}_size"),
            (F.col("needed") + F.col("slack")).alias(f"{side}_unskipped"),
            *(F.col(word).alias(f"{side}_{word}") for word in _BITMAP_WORDS),
        )

    left = prepare_join_side("left", "right", members.where("is_left"))
    right = prepare_join_side("right", "left", members.where("NOT is_left"))
    total_size = F.col("left_size") + F.col("right_size")
    hamming_distance = sum(
        F.bit_count(F.col(f"left_{word}").bitwiseXOR(F.col(f"right_{word}")))
        for word in _BITMAP_WORDS
    )
    max_overlap = F.least(
        "left_unskipped", "right_unskipped", (total_size - hamming_distance) / 2
    )
    max_similarity = max_overlap / (total_size - max_overlap)
    pairs = right.join(left, ["bucket", "left_salt", "right_salt"])
    return pairs.where(max_similarity >= threshold).select("left_text", "right_text")
