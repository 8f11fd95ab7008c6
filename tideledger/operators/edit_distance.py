"""Find texts at edit distance 1 without comparing all pairs.

Two distinct texts differ by one substitution if and only if deleting the same position from both
gives the same deletion variant, and by one insertion if and only if one is a deletion variant of
the other. The variants therefore serve as join keys. Each variant comes from at most one text per
position and alphabet character, which bounds group size regardless of the number of texts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Long texts are processed in blocks, with each block's prefix and suffix hashed. Generating every
# deletion variant in full would be quadratic in the text length.
BLOCK_LENGTH = 1_024

_NO_DELETION = 0
_VARIANT_COLUMNS = ("inside", "before", "after")


def text_key(text: Column) -> Column:
    """Return the text if it is shorter than a SHA-256 hex digest, otherwise its digest."""
    return F.when(F.length(text) < 64, text).otherwise(F.sha2(text, 256))


def one_edit_pairs(
    df: DataFrame, text_col: str, block_length: int = BLOCK_LENGTH
) -> DataFrame:
    """Return all row pairs at edit distance 1 as structs ``a`` and ``b``, where ``a``'s text sorts first.

    The texts must be distinct. The input is read three times.
    """
    # Hashing the variants halves the shuffle size; the final distance check removes collisions.
    variants = _generate_deletion_variants(df.select(text_col), block_length).select(
        "key", "dropped", F.xxhash64(*_VARIANT_COLUMNS).alias("rest")
    )
    is_substitution = (F.col("x.dropped") == F.col("y.dropped")) & (
        F.col("x.key") < F.col("y.key")
    )
    is_insertion = (F.col("x.dropped") == _NO_DELETION) & (
        F.col("y.dropped") != _NO_DELETION
    )
    # Spark's size estimate ignores the explode, so without the hint it might broadcast all variants.
    candidates = (
        variants.alias("x")
        .join(variants.alias("y").hint("merge"), "rest")
        .where(is_substitution | is_insertion)
    )
    pairs = candidates.select("x.key", "y.key").toDF("x_key", "y_key").distinct()

    records = df.select(
        text_key(F.col(text_col)), F.struct(text_col, *df.drop(text_col).columns)
    )
    for side in "xy":
        pairs = pairs.join(records.toDF(f"{side}_key", side), f"{side}_key")
    verified = pairs.where(
        F.levenshtein(F.col("x")[text_col], F.col("y")[text_col], 1) == 1
    )
    return verified.select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
    )


def one_edit_links(texts: DataFrame, block_length: int = BLOCK_LENGTH) -> DataFrame:
    """Return a linear number of ``text_key`` edges with the same connectivity as all pairs at distance 1."""
    min_substitution_key = F.min("key").over(
        Window.partitionBy(*_VARIANT_COLUMNS, "dropped")
    )
    shorter_text_key = F.min(
        F.when(F.col("dropped") == _NO_DELETION, F.col("key"))
    ).over(Window.partitionBy(*_VARIANT_COLUMNS))
    return (
        _generate_deletion_variants(texts.distinct(), block_length)
        .repartition(*_VARIANT_COLUMNS)
        .select(
            "key", F.array(min_substitution_key, shorter_text_key).alias("partners")
        )
        .select("key", F.explode("partners").alias("partner"))
        .where(F.col("key") != F.col("partner"))
    )


def _generate_deletion_variants(texts: DataFrame, block_length: int) -> DataFrame:
    """Return each block of each text unchanged, plus one deletion variant per ``dropped`` position."""
    text = F.col("text")
    start = F.col("start")
    deleted_pos = F.col("dropped")
    block_starts = F.explode(F.sequence(F.lit(0), F.length(text), F.lit(block_length)))
    # The window is one character longer than a block because a deletion shifts the next character in.
    blocks = (
        texts.toDF("text")
        .withColumn("start", block_starts)
        .select(
            text_key(text).alias("key"),
            text_key(F.left(text, start)).alias("before"),
            F.substr(text, start + 1, F.lit(block_length + 1)).alias("window"),
            text_key(F.substr(text, start + block_length + 1)).alias("after_block"),
            text_key(F.substr(text, start + block_length + 2)).alias("after_window"),
        )
    )
    shortened = F.concat(
        F.left("window", deleted_pos - 1), F.substr("window", deleted_pos + 1)
    )
    block_variant = F.when(
        deleted_pos == _NO_DELETION, F.left("window", F.lit(block_length))
    ).otherwise(shortened)
    suffix_key = F.when(deleted_pos == _NO_DELETION, F.col("after_block")).otherwise(
        F.col("after_window")
    )
    return (
        blocks.withColumn(
            "dropped", F.explode(F.sequence(F.lit(_NO_DELETION), F.length("window")))
        )
        .select(
            "key",
            "dropped",
            "before",
            block_variant.alias("inside"),
            suffix_key.alias("after"),
        )
        .withColumn("inside", text_key(F.col("inside")))
    )
