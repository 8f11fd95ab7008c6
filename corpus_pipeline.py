"""Convert raw documents into training windows: filter, deduplicate, redact and pack.

Each stage takes the Spark session, the previous stage's output DataFrame, and the directory
containing the corpus tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tideledger.llm import stages
from tideledger.llm.corpus import read_table
from tideledger.sources.scratch import materialize

STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("quality_classifier", stages.keep_good_quality),
    ("near_duplicates", stages.keep_one_per_group),
    ("secret_scan", stages.remove_secrets),
    ("packing", stages.pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed pieces.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    executor loss only reruns tasks from the current stage. Empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
