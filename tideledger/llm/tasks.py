"""Helpers for running vectorized code inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Value = TypeVar("Value")

# Working memory is about 30 times this value or the size of the longest text, whichever is larger.
SLICE_BYTES = 2 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 16


class WorkerBroadcast(Generic[Value]):
    """A broadcast value of bounded size that each Python worker deserializes once and caches across tasks."""

    def __init__(self, spark: SparkSession, value: Value):
        self._parcel = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )
        _release_freed_memory()

    @property
    def value(self) -> Value:
        payload = self._parcel.value
        if "pickled" in payload:
            payload["value"] = cloudpickle.loads(payload.pop("pickled"))
        return payload["value"]


def slices(*columns: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split string, binary or list columns into row ranges of about ``slice_bytes`` each."""
    row_sizes = sum(map(_row_bytes, columns)) + _ROW_OVERHEAD_BYTES
    boundaries = np.flatnonzero(np.diff(np.cumsum(row_sizes) // slice_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(row_sizes)])
    )


def batched_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to its input one slice at a time."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        ranges = slices(*columns, slice_bytes=slice_bytes)
        results = [func(*(column[rows] for column in columns)) for rows in ranges]
        _release_freed_memory()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_slices, return_type)


def struct_of(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for steps with few but expensive rows that must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _release_freed_memory() -> None:
    """Release unused memory to the OS. Arrow and NumPy each retain freed memory, so their peaks would add up."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return pc.list_value_length(column).fill_null(0).to_numpy() * np.int64(
            column.type.value_type.byte_width
        )
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
