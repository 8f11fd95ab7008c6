"""Train a pairwise match model on manual reviews and use it to resolve bookings to owners."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.entities.boats import name_sort_key
from tideledger.functions.identity import surrogate_key
from tideledger.functions.numbers import bit_mask
from tideledger.functions.text import null_if_empty
from tideledger.jobs import job
from tideledger.learning.match_features import (
    MATCH_FEATURES,
    MIN_PHONE_DIGITS,
    compare_pairs,
    partitioned_profiles,
)
from tideledger.learning.training import OddsModel, is_held_out
from tideledger.operators.components import connected_components
from tideledger.operators.concurrency import run_concurrently
from tideledger.operators.joins import salted_join, with_group_aggregates
from tideledger.operators.reshape import explode_variants, union_all
from tideledger.sources.raw import read_raw
from tideledger.sources.scratch import materialize
from tideledger.sources.warehouse import Warehouse
from tideledger.staging.bookings import dedupe_bookings, read_bookings

# Matches are transitive and one false positive merges two owners, so the threshold is well above 0.5.
MATCH_THRESHOLD = 0.8

FIELD_BITS = {
    name: 1 << i
    for i, name in enumerate(("contact", "family", "given", "hull", "boat", "marina"))
}
# Bookings are compared only if they agree on one of these field pairs.
BLOCKING_KEYS = (
    ("contact", "family"),
    ("contact", "given"),
    ("contact", "hull"),
    ("hull", "family"),
    ("hull", "given"),
)
NAME_BLOCKING_KEYS = (("boat", "family"), ("given", "family"))
# Members that don't match their anchor are compared with the whole block up to this count, and sub-blocked above it.
MAX_UNMATCHED_PER_BLOCK = 32


def compare_reviews(reviews: DataFrame, profiles: DataFrame) -> DataFrame:
    """Materialize the reviews whose bookings both exist, with match features and a ``held_out`` flag."""
    id_cols = {
        f"booking_{side}": F.col(f"booking_id_{side}").cast("string") for side in "ab"
    }
    features = compare_pairs(reviews.withColumns(id_cols), profiles, "review_id").drop(
        *id_cols
    )
    return materialize(
        features.withColumn("held_out", is_held_out()), "compared-reviews"
    )


def fit_match_model(review_features: DataFrame) -> OddsModel:
    """Fit the match model on the reviews that are labelled and not held out."""
    training = review_features.where(~F.col("held_out") & F.isnotnull("same_owner"))
    return OddsModel.fit(training, MATCH_FEATURES, "same_owner", prior_weight=1.0)


def assign_blocks(profiles: DataFrame) -> DataFrame:
    """Return one row per booking and ``block``, a group of bookings that share a blocking key.

    ``agreed`` is the bitmask of the key's fields, and ``parts`` holds the field hashes.

    A typo, a new contact or a new boat affects only some of a booking's blocks, and a shared front-desk
    email alone never forms a block. Name collisions increase with data size, so a block keyed only on
    names is split by marina when it contains different people's emails.
    """
    get_field = F.col("profile").getField
    fields = _get_profile_fields()
    personal_handle = F.when(
        get_field("email").contains(fields["family"]), F.xxhash64(get_field("handle"))
    )

    def build_key_columns(first: str, second: str) -> dict[str, Column | None]:
        is_name_key = (first, second) in NAME_BLOCKING_KEYS
        first_value = (
            _null_if_initial(fields[first])
            if is_name_key and first == "given"
            else fields[first]
        )
        key_mask = F.when(
            first_value.isNotNull() & fields[second].isNotNull(),
            FIELD_BITS[first] | FIELD_BITS[second],
        )
        return {
            "agreed": key_mask,
            "own_handle": personal_handle if is_name_key else None,
        }

    def build_block_members(keys: tuple[tuple[str, str], ...]) -> DataFrame:
        members = _with_field_hashes(profiles).select(
            "*", explode_variants(*(build_key_columns(*key) for key in keys))
        )
        return members.where(F.isnotnull("agreed")).withColumn(
            "block", _block(F.col("agreed"))
        )

    # Compute both candidate block ids up front to avoid shuffling the field hashes.
    mask_with_marina = F.col("agreed").bitwiseOR(FIELD_BITS["marina"])
    by_name = build_block_members(NAME_BLOCKING_KEYS).withColumn(
        "marina_block", _block(mask_with_marina)
    )
    by_name = with_group_aggregates(
        by_name,
        "block",
        "booking_id",
        low=F.min("own_handle"),
        high=F.max("own_handle"),
    )
    is_ambiguous = F.col("low") < F.col("high")
    overrides = {"agreed": mask_with_marina, "block": F.col("marina_block")}
    by_name = by_name.withColumns(
        {
            name: F.when(is_ambiguous, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    return union_all([build_block_members(BLOCKING_KEYS), by_name]).select(
        "booking_id", "gaps", "parts", "agreed", "block"
    )


def find_matched_pairs(
    members: DataFrame,
    filter_matches: Callable[[DataFrame], DataFrame],
    field_hashes: DataFrame | None = None,
) -> DataFrame:
    """Return the matching pairs (``booking_a``, ``booking_b``) found in the materialized blocks.

    Each member is compared with its block's anchor, the most complete booking. If at most
    ``MAX_UNMATCHED_PER_BLOCK`` members don't match it, they are compared with all other members,
    which gives the same connected components as an all-pairs comparison. Otherwise they are
    sub-blocked on each additional field and get new anchors, until they are within the limit or no
    two share another field. A match across sub-blocks is found only through another block.
    This keeps the number of comparisons linear in the number of bookings, regardless of block size.

    Only sub-blocked members need the ``parts`` column. It can be passed separately in
    ``field_hashes``, along with ``gaps``, as one row per booking.
    """
    if field_hashes is None:
        field_hashes = members.select("booking_id", "gaps", "parts").distinct()
    key_mask = F.col("agreed")
    refined_masks = F.array_remove(
        F.array(*map(key_mask.bitwiseOR, FIELD_BITS.values())), key_mask
    )
    pair_cols = ["booking_id", "anchor"]
    matches = []
    remaining_pairs = []
    while True:
        non_anchors = materialize(_get_non_anchor_members(members), "followers")
        if matches and non_anchors.isEmpty():
            break
        matches.append(
            filter_matches(
                non_anchors.select(*pair_cols).toDF("booking_a", "booking_b")
            )
        )
        unmatched = non_anchors.join(
            matches[-1].toDF(*pair_cols), pair_cols, "left_anti"
        )
        unmatched = materialize(
            unmatched.select(*pair_cols, F.explode("agreements").alias("agreed")),
            "unmatched",
        )
        unmatched = unmatched.withColumn("block", F.concat_ws(" ", "anchor", "agreed"))
        unmatched = with_group_aggregates(
            unmatched, "block", "booking_id", misses=F.count("*")
        )
        unmatched = materialize(unmatched.drop("block"), "unmatched")
        within_limit = F.col("misses") <= MAX_UNMATCHED_PER_BLOCK
        remaining_pairs.append(
            _generate_block_pairs(non_anchors, unmatched.where(within_limit))
        )
        oversized = unmatched.where(~within_limit)
        if oversized.isEmpty():
            break
        sub_block_masks = F.array_distinct(
            F.flatten(F.collect_list(refined_masks))
        ).alias("splits")
        oversized = (
            oversized.groupBy("booking_id")
            .agg(sub_block_masks)
            .join(field_hashes, "booking_id")
        )
        oversized = oversized.withColumn("agreed", F.explode("splits"))
        members = materialize(
            oversized.select(
                "booking_id", "gaps", "agreed", _block(key_mask).alias("block")
            ),
            "blocks",
        )
    return union_all(
        [
            *matches,
            filter_matches(
                materialize(union_all(remaining_pairs).distinct(), "block-pairs")
            ),
        ]
    )


def predict_owner_assignments(
    bookings: DataFrame, reviews: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Assign an ``owner_id`` to each materialized booking, one per connected component of predicted matches.

    The id is derived from ``owner_key``, the owner's minimum booking_id.
    """
    with partitioned_profiles(bookings) as profiles:
        links = _predict_links(profiles, reviews, threshold)
    components = materialize(connected_components(links), "components")
    components = with_group_aggregates(
        components, "component", "node", owner_key=F.min("node")
    )
    assignments = bookings.join(
        components.select(F.col("node").alias("booking_id"), "owner_key"),
        "booking_id",
        "left",
    )
    assignments = assignments.withColumn(
        "owner_key", F.coalesce("owner_key", "booking_id")
    )
    return assignments.withColumn(
        "owner_id", surrogate_key(F.lit("owner"), "owner_key")
    )


def build_learned_owner_dimension(assignments: DataFrame) -> DataFrame:
    """Return one row per owner with the most complete name, latest email and phone, and booking count."""

    def latest_non_null(value: Column) -> Column:
        return F.max(
            F.when(value.isNotNull(), F.struct("synced_at", value.alias("value")))
        )["value"]

    return assignments.groupBy("owner_id").agg(
        F.min(name_sort_key("customer_full_name"))["name"].alias("owner_name"),
        latest_non_null(F.col("customer_email")).alias("owner_email"),
        latest_non_null(null_if_empty("customer_phone")).alias("owner_phone"),
        F.count("*").alias("bookings"),
    )


@job
def score_owner_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reviewed pair of existing bookings with the probability that they have the same owner."""
    reviews = read_raw(spark, data_dir, "owner_pair_reviews")
    with partitioned_profiles(dedupe_bookings(spark, data_dir)) as profiles:
        review_features = compare_reviews(reviews, profiles)
    scored = fit_match_model(review_features).with_probability(
        review_features, "match_probability"
    )
    return scored.select(*reviews.columns, "held_out", "match_probability")


@job
def resolve_owners_learned(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Resolve all bookings with the match model, store the owners, and return each booking's owner."""
    warehouse = Warehouse(spark, warehouse_dir)
    bookings = materialize(
        read_bookings(spark, data_dir).drop("slip_fee", "record_id"), "bookings"
    )
    assignments = predict_owner_assignments(
        bookings, read_raw(spark, data_dir, "owner_pair_reviews")
    )
    stored = (
        warehouse["learned_booking_owners"]
        .replace(assignments.drop("owner_key"))
        .read()
    )
    warehouse["learned_owners"].replace(build_learned_owner_dimension(stored))
    return stored.select(
        "booking_id",
        "owner_id",
        "customer_full_name",
        "customer_email",
        "customer_phone",
        "hull_id",
    )


def _predict_links(
    profiles: DataFrame, reviews: DataFrame, threshold: float
) -> DataFrame:
    """Fit a model on the reviews and return the materialized booking pairs predicted to have the same owner."""
    model, members = run_concurrently(
        profiles.sparkSession,
        lambda: fit_match_model(compare_reviews(reviews, profiles)),
        lambda: materialize(assign_blocks(profiles).drop("parts"), "blocks"),
    )

    def filter_matches(pairs: DataFrame) -> DataFrame:
        features = compare_pairs(
            pairs.withColumn("pair", F.hash("booking_a", "booking_b")), profiles, "pair"
        )
        # The model can't be fitted without labels of both classes, so fall back to a deterministic rule.
        is_rule_match = (F.col("family_names") == "same") & (
            F.col("contacts") == "same"
        )
        is_link = F.coalesce(F.col("match_probability") >= threshold, is_rule_match)
        scored = model.with_probability(features, "match_probability").select(
            *pairs.columns, is_link.alias("is_link")
        )
        return materialize(scored, "judged-pairs").where("is_link").drop("is_link")

    return find_matched_pairs(members, filter_matches, _with_field_hashes(profiles))


def _get_non_anchor_members(members: DataFrame) -> DataFrame:
    """Return one row per member and ``anchor``, excluding self-pairs.

    ``agreements`` lists the key masks of the blocks they share. An anchor and a key mask identify
    a block, and most of a booking's blocks have the same anchor.
    """
    # ``gaps`` is a single digit, so the concatenated strings sort by gaps and then by id.
    ranked = members.select(
        "block",
        "agreed",
        F.concat(F.col("gaps").cast("string"), "booking_id").alias("member"),
    )
    with_anchor = with_group_aggregates(
        ranked, "block", "member", fullest=F.min("member")
    ).where("member != fullest")
    pair_cols = F.substr("member", F.lit(2)).alias("booking_id"), F.substr(
        "fullest", F.lit(2)
    ).alias("anchor")
    pairs = with_anchor.groupBy(*pair_cols).agg(
        F.bit_or(bit_mask(F.col("agreed"))).alias("met")
    )
    all_masks = F.sequence(F.lit(0), F.lit(sum(FIELD_BITS.values())))
    return pairs.withColumn(
        "agreements", F.filter(all_masks, lambda mask: F.bit_get("met", mask) == 1)
    ).drop("met")


def _generate_block_pairs(non_anchors: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Pair each unmatched member with every other non-anchor member of its block, with the greater id first."""
    grouped = unmatched.groupBy("anchor", F.col("booking_id").alias("other")).agg(
        F.collect_list("agreed").alias("missed")
    )
    pairs = salted_join(non_anchors, grouped, ["anchor"], "booking_id", "inner")
    pairs = pairs.where(F.arrays_overlap("agreements", "missed"))
    return pairs.where("booking_id != other").select(
        F.greatest("booking_id", "other").alias("booking_a"),
        F.least("booking_id", "other").alias("booking_b"),
    )


def _get_profile_fields() -> dict[str, Column]:
    """Return the blocking fields of the ``profile`` struct, keyed by name."""
    get_field = F.col("profile").getField
    contact = F.coalesce(
        get_field("handle"),
        get_field("email"),
        F.right(get_field("phone"), F.lit(MIN_PHONE_DIGITS)),
    )
    return {
        name: contact if name == "contact" else get_field(name) for name in FIELD_BITS
    }


def _null_if_initial(given_name: Column) -> Column:
    return F.when(F.length(given_name) > 1, given_name)


def _with_field_hashes(profiles: DataFrame) -> DataFrame:
    """Add ``parts`` (the field hashes) and ``gaps`` (how many of given name, contact and hull are missing)."""
    fields = _get_profile_fields()
    null_count = sum(
        value.isNull().cast("int")
        for value in (
            _null_if_initial(fields["given"]),
            fields["contact"],
            fields["hull"],
        )
    )
    return profiles.withColumns(
        {"gaps": null_count, "parts": F.array(*map(F.xxhash64, fields.values()))}
    )


def _block(key_mask: Column) -> Column:
    """Hash the fields selected by ``key_mask`` into a block id. A field that is null in two bookings counts as equal."""
    bits = enumerate(FIELD_BITS.values())
    return F.xxhash64(
        key_mask,
        *(F.when(key_mask.bitwiseAND(bit) > 0, F.col("parts")[i]) for i, bit in bits),
    )
