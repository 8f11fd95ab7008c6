"""Queries that run each operator with production settings on a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.llm.corpus import is_held_out, read_table, tokenizer_file
from tideledger.llm.jaccard_join import build_shingle_join
from tideledger.llm.language import LanguageModel
from tideledger.llm.license_scan import find_licenses
from tideledger.llm.packing import pack
from tideledger.llm.quality import QualityModel
from tideledger.llm.secret_scan import LITERAL, PATTERNS, find_secrets
from tideledger.llm.sharding import (
    compute_num_buckets,
    shuffle_into_shards,
    write_shards,
)
from tideledger.llm.spot_signatures import SpotSigs, build_spot_join
from tideledger.llm.tokens import DocumentTokenizer
from tideledger.llm.top_k import quantize, top_k
from tideledger.llm.unigram import PieceCodec, UnigramModel
from tideledger.sources.scratch import scratch_path

NUM_SHARDS = 24
QUALITY_THRESHOLD = 0.7
WINDOW_TOKENS = 4_096
END_OF_DOCUMENT = 2

# DuckDB SQL equivalent of group_similar_documents.
SIMILAR_DOCUMENT_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_zip(w, w[2:], w[3:])[:greatest(len(w) - 2, 1)])::VARCHAR AS s FROM words
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (s) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 90 * (x.n + y.n - common.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

# DuckDB SQL equivalent of search_embeddings.
BEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0) AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score::BIGINT AS score
FROM scored QUALIFY rank <= 5
"""


def shard_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Shuffle documents into 24 shards with equal row counts, write them, and return a manifest of their records.

    Pass a new ``output_dir`` to keep the shards; otherwise they exist only for the lifetime of the application.
    """
    documents = read_table(spark, data_dir, "documents")
    num_buckets = compute_num_buckets(documents, _stored_size(F.col("text")))
    sharded = shuffle_into_shards(documents, ["doc_id"], NUM_SHARDS, num_buckets)
    return write_shards(sharded, output_dir or scratch_path(spark, "shards")).select(
        "record.doc_id",
        _stored_size(F.col("record.text")).alias("size"),
        F.crc32(F.coalesce("record.text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def match_spot_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with SpotSigs similarity of at least 0.8."""
    groups = build_spot_join(
        read_table(spark, data_dir, "documents"), SpotSigs()
    ).groups()
    return groups.withColumnRenamed("size", "n_signatures")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a model fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(documents, read_table(spark, data_dir, "labels"))
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with word trigram Jaccard similarity of at least 0.9."""
    groups = build_shingle_join(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    ).groups()
    return groups.withColumnRenamed("size", "n_shingles")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and its notice spans, formatted as ``license:start:end``."""
    documents = read_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", find_licenses(spark, "text").alias("found")
    ).select(
        "doc_id",
        F.size("found").cast("long").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct("found.license")), ",").alias(
            "licenses"
        ),
        F.array_max("found.containment").alias("best_containment"),
        _format_spans(F.col("found"), "license").alias("spans"),
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, counts by kind, and a hash of the regex spans."""

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("found", lambda finding: finding.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_findings = F.filter("found", lambda finding: finding.kind != LITERAL)
    documents = read_table(spark, data_dir, "documents")
    return documents.select("doc_id", find_secrets("text").alias("found")).select(
        "doc_id",
        *map(count_findings, PATTERNS),
        F.sha2(_format_spans(pattern_findings, "kind"), 256).alias("base_sha256"),
        _format_spans(F.col("found"), "kind").alias("spans"),
        count_findings(LITERAL),
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token windows that each match the corpus's source mixture."""
    return build_packed_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split, then predict each document's primary language and the fraction of words in it."""
    documents = read_table(spark, data_dir, "documents")
    predicted = documents.select(
        "doc_id", fit_language_model(documents).predict().alias("best")
    )
    return predicted.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("best.lang").alias("lang_pred"),
        "best.score",
    )


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they round-trip to the original text."""
    codec = PieceCodec(
        spark, UnigramModel.read(tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    )
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.encode_checked("text").alias("encoded")
    )
    n_tokens = F.coalesce(F.array_size("encoded.ids"), F.lit(0)).cast("long")
    return encoded.select(
        "doc_id", n_tokens.alias("n_tokens"), "encoded.round_trip", "encoded.ids"
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for every 50th ``vec_id``, quantized to 8 fractional bits."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k(
        vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5, skip_own_id=True
    )


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Fit the language identification model, excluding held-out documents."""
    return LanguageModel.fit(documents.where(~is_held_out()))


def fit_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model, excluding held-out labels.

    Recorded length is the only metadata feature: language and source would bias scores by document origin.
    """
    length_bucket = F.floor(F.log2(F.coalesce("n_chars", F.length("text"))))
    return QualityModel.fit(
        documents, labels.where(~is_held_out()), metadata=[length_bucket]
    )


def build_packed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents and return each piece with its token ids and their CRC32 checksum."""
    tokenizer = DocumentTokenizer(
        tokenizer_file("word_bpe_49k.json", tokenizer_dir), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack(documents, tokenizer, WINDOW_TOKENS).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def _stored_size(text: Column) -> Column:
    """Return the text's UTF-8 byte length plus 8 bytes for its id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def _format_spans(spans: Column, label: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span[label], span.start, span.end)
        ),
        ",",
    )
