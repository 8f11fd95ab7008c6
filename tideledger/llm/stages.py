"""Pipeline stages that apply the operators to a documents table. Each cleaning stage preserves its input columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.llm.corpus import read_table
from tideledger.llm.jaccard_join import build_shingle_join
from tideledger.llm.queries import (
    QUALITY_THRESHOLD,
    fit_language_model,
    fit_quality_model,
    build_packed_pieces,
)
from tideledger.llm.secret_scan import redact_secrets
from tideledger.operators.joins import Lookup
from tideledger.operators.ranking import best_per_key
from tideledger.sources.scratch import materialize

# Below 0.5, so that a text that is evenly split between two languages is kept.
MIN_LANGUAGE_SHARE = 0.45


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no dominant language.

    The model is trained on these documents' ``lang`` column. If it learns no languages, only documents
    without letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(model.predict()["score"] >= MIN_LANGUAGE_SHARE)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. If none is labelled as junk, all are kept."""
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return docs.where(model.score() >= QUALITY_THRESHOLD)


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates (five-word shingles, Jaccard 0.8), keeping the lowest doc_id per cluster.

    Documents without words match no other document and are kept. Among rows that share a ``doc_id``,
    including null, the one whose text sorts first is kept.
    """
    dedup_status = (
        build_shingle_join(docs)
        .groups()
        .groupBy(F.struct("doc_id").alias("id"))
        .agg(
            F.bool_and(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias(
                "stays"
            ),
            F.count("*").alias("n"),
        )
    )
    duplicates = materialize(dedup_status.where("not stays or n > 1"), "copies")
    keyed_docs = docs.select(F.struct("doc_id").alias("id"), F.struct("*").alias("row"))
    deduplicated = Lookup(duplicates.select("id"), ["id"]).join_to(
        keyed_docs, "id", "left_anti"
    )
    repeated_ids = duplicates.where("stays").select("id")
    if not repeated_ids.isEmpty():
        deduplicated = deduplicated.union(
            best_per_key(
                Lookup(repeated_ids, ["id"]).join_to(keyed_docs, "id", "left_semi"),
                ["id"],
                ["row.text"],
            )
        )
    return deduplicated.select("row.*")


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret with a redaction marker, and update ``n_chars`` where the text changed."""
    redacted = redact_secrets("text")
    n_chars = F.when(redacted != F.col("text"), F.length(redacted)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns({"text": redacted, "n_chars": n_chars})


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Final stage: pack the documents' token ids into pieces of context windows that all have the same source mix."""
    return build_packed_pieces(docs)
