"""Predict a category for free-text service types that are missing from the lookup table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideledger.functions.text import character_ngrams, words
from tideledger.jobs import job
from tideledger.learning.training import PREDICTION_PLACES, is_held_out
from tideledger.operators.joins import Lookup
from tideledger.sources.raw import read_raw
from tideledger.sources.scratch import materialize
from tideledger.staging.work_orders import UNKNOWN_CATEGORY, dedupe_work_orders

NGRAM_LENGTH = 4
# Fraction of a text's n-grams assumed to be independent of its category.
SMOOTHING = 0.05

# Decimal sums are exact, so identical texts get identical scores regardless of summation order.
_DECIMAL_TYPE = "decimal(18,9)"


def predict_categories(reviews: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a ``predicted_category`` and its ``confidence`` to each distinct row with a ``raw_service_type``.

    Naive Bayes is trained in one pass on character n-grams of the reviewed texts, which are more robust
    to typos than whole words. The model is a table with one row per n-gram and category, so it has
    no limit on either. Both columns are null if no review has both a text and a category.
    """
    labelled = reviews.dropna(subset=["raw_service_type", "reviewed_category"])
    labelled = labelled.select(
        "raw_service_type", F.col("reviewed_category").alias("category")
    )
    priors = labelled.groupBy("category").agg(
        (F.count("*") / labelled.agg(F.count("*")).scalar()).alias("prior")
    )
    top_category, top_prior = priors.orderBy(F.desc("prior"), "category").first() or (
        None,
        None,
    )
    log_ratios = Lookup(
        materialize(_compute_ngram_log_ratios(labelled, priors), "gram-evidence"),
        ["gram"],
    )

    # Categories sharing no n-gram with a text are scored by prior alone, so only the most frequent is a candidate.
    fallback = texts.withColumns(
        {
            "category": F.lit(top_category),
            "prior": F.lit(top_prior),
            "evidence": F.lit(0),
        }
    )
    matched = log_ratios.join_to(
        _explode_ngrams(texts), "raw_service_type", "inner"
    ).select(*fallback.columns)
    # Overlapping n-grams count each character several times, so scale the evidence down to compensate.
    score = F.log("prior") + F.sum("evidence").cast("double") / NGRAM_LENGTH
    scores = (
        matched.union(fallback)
        .groupBy(*texts.columns, "category", "prior")
        .agg(score.alias("score"))
    )

    unmatched_mass = F.greatest(1 - F.sum("prior"), F.lit(0.0)) * F.exp(-F.max("best"))
    confidence = 1 / (F.sum(F.exp(F.col("score") - F.col("best"))) + unmatched_mass)
    return (
        scores.withColumn(
            "best", F.max("score").over(Window.partitionBy(*texts.columns))
        )
        .groupBy(*texts.columns)
        .agg(
            F.min_by("category", F.struct(-F.col("score"), "category")).alias(
                "predicted_category"
            ),
            F.round(confidence, PREDICTION_PLACES).alias("confidence"),
        )
    )


@job
def classify_service_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each 'Unknown' service type and for the texts of held-out reviews."""
    reviews = read_raw(spark, data_dir, "service_type_reviews")
    uncategorized = dedupe_work_orders(spark, data_dir).where(
        F.col("service_category") == UNKNOWN_CATEGORY
    )
    texts = (
        uncategorized.select("raw_service_type", F.lit(True).alias("is_job"))
        .union(reviews.where(is_held_out()).select("raw_service_type", F.lit(False)))
        .where(F.isnotnull("raw_service_type"))
        .groupBy("raw_service_type")
        .agg(F.count_if("is_job").alias("jobs"))
    )
    return predict_categories(reviews.where(~is_held_out()), texts)


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode each text into one row per distinct ``gram``. ``weight`` sums to 1 per text, regardless of length."""
    padded = F.concat(
        F.lit(" "), F.array_join(words(F.lower("raw_service_type")), " "), F.lit(" ")
    )
    ngrams = df.withColumn("grams", character_ngrams(padded, NGRAM_LENGTH))
    weighted = ngrams.withColumn(
        "weight", F.try_divide(F.lit(1), F.size("grams")).cast(_DECIMAL_TYPE)
    )
    return weighted.select(*df.columns, "weight", F.explode("grams").alias("gram"))


def _compute_ngram_log_ratios(labelled: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute the log-likelihood ratio of each observed n-gram and category, against a category where it is unseen."""
    weights = (
        _explode_ngrams(labelled)
        .groupBy("gram", "category")
        .agg(F.sum("weight").alias("weight"))
    )
    weights = materialize(weights, "gram-weights")
    categories = (
        weights.groupBy("category")
        .agg(F.sum("weight").alias("in_category"))
        .join(priors, "category")
    )
    total_weight = weights.agg(F.sum("weight").cast("double")).scalar()
    background_frequency = (
        F.sum("weight").over(Window.partitionBy("gram")) / total_weight
    )
    lift = F.col("weight").cast("double") / F.col("in_category") / background_frequency
    log_ratio = F.log1p(lift * (1 - SMOOTHING) / SMOOTHING).cast(_DECIMAL_TYPE)
    joined = Lookup(materialize(categories, "categories"), ["category"]).join_to(
        weights, "gram", "inner"
    )
    return joined.select("gram", "category", "prior", log_ratio.alias("evidence"))
