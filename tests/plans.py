"""Helpers for inspecting the physical plans of the DataFrames a job writes."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def written_plans():
    """Capture the plans of Parquet writes in the block and yield a function that filters them by path substring."""
    writes = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path, **options):
        writes.append(
            (path, writer._df._jdf.queryExecution().executedPlan().toString())
        )
        original_write(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_and_write)
        yield lambda substring: [plan for path, plan in writes if substring in path]


def get_shuffle_keys(plan):
    """Return the partitioning keys of each hash shuffle in a plan."""
    return re.findall(r"Exchange hashpartitioning\((.*)", plan)
