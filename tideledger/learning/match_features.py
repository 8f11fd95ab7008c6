"""Field-level comparison features for booking pairs. Every comparison is symmetric and never null."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideledger.entities.boats import MIN_HULL_LENGTH
from tideledger.functions.identity import name_words
from tideledger.functions.text import null_if_empty, words
from tideledger.operators.joins import partitioned_join

# Shorter values are radio channels or fragments of a malformed email, not phone numbers.
MIN_PHONE_DIGITS = 7

PROFILES_PER_TASK = 1_000_000
# Serialization assumes that no field is an empty string and that only the last can contain a space.
_PROFILE_FIELDS = (
    "given",
    "family",
    "email",
    "handle",
    "phone",
    "hull",
    "boat",
    "marina",
)

# A linear model needs explicit interaction terms, e.g. a name match is stronger evidence when the hull matches too.
_FEATURE_CROSSES = (
    ("names", "hulls"),
    ("names", "contacts"),
    ("contacts", "hulls"),
    ("names", "name_in_email"),
)
MATCH_FEATURES = (
    "family_names",
    "given_names",
    "names",
    "contacts",
    "name_in_email",
    "hulls",
    "boats",
    "marinas",
    *("_and_".join(pair) for pair in _FEATURE_CROSSES),
)


def build_booking_profiles(bookings: DataFrame) -> DataFrame:
    """Return ``booking_id`` and a ``profile`` struct of comparison fields, with uninformative values set to null."""
    tokenized = bookings.withColumn("name_words", name_words("customer_full_name"))
    # People tend to reuse a suffix, like the 77 in 'ann.lee.77', across email providers.
    local_part_suffix = F.slice(
        words(F.substring_index("customer_email", "@", 1)), -1, 1
    )
    handle = F.get(
        F.array_except(local_part_suffix, F.coalesce("name_words", F.array())), 0
    )
    profile = F.struct(
        F.try_element_at("name_words", F.lit(1)).alias("given"),
        F.try_element_at("name_words", F.lit(-1)).alias("family"),
        F.col("customer_email").alias("email"),
        handle.alias("handle"),
        F.when(
            F.length("customer_phone") >= MIN_PHONE_DIGITS, F.col("customer_phone")
        ).alias("phone"),
        F.when(F.length("hull_id") >= MIN_HULL_LENGTH, F.col("hull_id")).alias("hull"),
        null_if_empty(F.array_join(words(F.lower("boat_name")), "")).alias("boat"),
        null_if_empty("marina_code").alias("marina"),
    )
    return tokenized.select("booking_id", profile.alias("profile"))


@contextmanager
def partitioned_profiles(bookings: DataFrame) -> Iterator[DataFrame]:
    """Yield booking profiles, cached within the context and partitioned by id so joins shuffle only the pairs.

    Each profile is serialized to one string, ``packed``, which is much smaller than a struct to shuffle and cache.
    """
    num_partitions = max(
        bookings.sparkSession.sparkContext.defaultParallelism,
        bookings.count() // PROFILES_PER_TASK,
    )
    serialized = F.array_join(
        F.array(*(F.col("profile")[name] for name in _PROFILE_FIELDS)),
        " ",
        null_replacement="",
    )
    packed = build_booking_profiles(bookings).select(
        "booking_id", serialized.alias("packed")
    )
    packed = (
        packed.repartition(num_partitions, "booking_id")
        .sortWithinPartitions("booking_id")
        .persist()
    )
    try:
        packed.count()
        yield _unpack_profile(packed, "packed", "profile")
    finally:
        packed.unpersist()


def compare_pairs(pairs: DataFrame, profiles: DataFrame, row_id: str) -> DataFrame:
    """Add ``MATCH_FEATURES`` to the materialized pairs whose ``booking_a`` and ``booking_b`` have profiles.

    ``profiles`` must come from ``partitioned_profiles``.
    """
    joined = pairs
    for side in "ab":
        key = f"booking_{side}"
        joined = partitioned_join(
            joined,
            profiles.select("booking_id", "packed").toDF(key, side),
            key,
            row_id,
            pairs,
        )
    for side in "ab":
        joined = _unpack_profile(joined, side, side)
    a, b = F.col("a"), F.col("b")
    features = joined.select(
        *pairs.columns,
        _compare_spelling(a["family"], b["family"], typos=1).alias("family_names"),
        _compare_given_names(a["given"], b["given"]).alias("given_names"),
        _compare_contacts(a, b).alias("contacts"),
        _agreement_label(
            F.greatest(
                a["email"].contains(b["family"]), b["email"].contains(a["family"])
            )
        ).alias("name_in_email"),
        _compare_spelling(a["hull"], b["hull"], typos=2).alias("hulls"),
        _compare_spelling(a["boat"], b["boat"], typos=2).alias("boats"),
        _agreement_label(a["marina"] == b["marina"]).alias("marinas"),
    ).withColumn("names", F.concat_ws("/", "family_names", "given_names"))
    return features.withColumns(
        {"_and_".join(pair): F.concat_ws("+", *pair) for pair in _FEATURE_CROSSES}
    )


def _unpack_profile(df: DataFrame, packed_col: str, output_col: str) -> DataFrame:
    """Deserialize ``packed_col`` into a profile struct in ``output_col``."""
    profile = F.struct(
        *(
            null_if_empty(F.col(output_col)[i]).alias(field)
            for i, field in enumerate(_PROFILE_FIELDS)
        )
    )
    return df.withColumn(
        output_col, F.split(packed_col, " ", len(_PROFILE_FIELDS))
    ).withColumn(output_col, profile)


def _agreement_label(is_match: Column) -> Column:
    return F.coalesce(is_match.cast("string"), F.lit("missing"))


def _compare_spelling(a: Column, b: Column, typos: int) -> Column:
    return (
        F.when(a.isNull() | b.isNull(), "missing")
        .when(a == b, "same")
        .when(F.levenshtein(a, b, typos) > 0, "typo")
        .otherwise("different")
    )


def _compare_given_names(a: Column, b: Column) -> Column:
    is_initial = (F.substring(a, 1, 1) == b) | (F.substring(b, 1, 1) == a)
    return F.when(is_initial, "initial").otherwise(_compare_spelling(a, b, typos=1))


def _compare_contacts(a: Column, b: Column) -> Column:
    # Match on substrings to allow for country codes and extensions.
    phones_match = a["phone"].contains(b["phone"]) | b["phone"].contains(a["phone"])
    return (
        F.when((a["email"] == b["email"]) | phones_match, "same")
        .when(a["handle"] == b["handle"], "same_handle")
        .when(a["email"] != b["email"], "other_email")
        .when(a["phone"] != b["phone"], "other_phone")
        .otherwise("incomparable")
    )
