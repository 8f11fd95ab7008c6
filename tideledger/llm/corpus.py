"""Helpers for reading corpus tables, locating public tokenizer files, and selecting the holdout set."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a single file or a directory.

    * ``documents``: doc_id, text, lang, source, n_chars
    * ``labels``: doc_id, quality (1 for high quality, 0 for low quality)
    * ``embeddings``: vec_id, embedding
    """
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents excluded from training and reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
