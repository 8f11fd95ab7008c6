"""Scratch storage for intermediate results that must survive executor loss.

Each application gets its own directory under the cluster's shared ``spark.checkpoint.dir``.
The directory is deleted when the application exits.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tideledger.sources.files import COMPRESSION, Folder

_application_dirs: dict[str, str] = {}
_creation_lock = Lock()
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, fall back to a temp directory in local mode only."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not configured_dir and sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return configured_dir or _create_local_temp_dir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the application or enclosing scratch context exits."""
    return f"{_scoped_scratch_dir.get() or _get_application_dir(spark)}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute the DataFrame once, write it to scratch storage and read it back.

    This truncates lineage like a checkpoint. Parquet also provides accurate size statistics for
    join planning and enables column pruning in downstream reads.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope a scratch directory to this context, so long-running streams don't accumulate temporary files."""
    scratch_dir = Folder(spark, scratch_path(spark, "block"))
    with scratch_dir.created_for_block():
        token = _scoped_scratch_dir.set(scratch_dir.path)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


@cache
def _create_local_temp_dir() -> str:
    return f"file:{Path(tempfile.mkdtemp(prefix='tideledger-')).resolve()}"


def _get_application_dir(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _creation_lock:
        if app_id not in _application_dirs:
            app_dir = Folder(
                spark,
                f"{get_checkpoint_dir(spark).rstrip('/')}/tideledger-{uuid4().hex}",
            )
            app_dir.create_until_exit()
            _application_dirs[app_id] = app_dir.path
    return _application_dirs[app_id]
