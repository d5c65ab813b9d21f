"""Helpers for running Python on executors: size-bounded Arrow UDFs and per-worker model caching."""

import itertools
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

SLICE_SIZE = 2 << 20


class WorkerSingleton:
    """An object that is lazily initialized once per Python worker and reused across tasks.

    The arguments are broadcast, so the caller must bound their size.
    """

    def __init__(self, spark: SparkSession, build: Callable, *arguments):
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps((build, arguments))}
        )

    def get(self):
        """Return this worker's instance, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            build, arguments = pickle.loads(cache["recipe"])
            cache["built"] = build(*arguments)
        return cache["built"]


def _slice_by_size(values: pa.Array) -> Iterator[slice]:
    """Return row slices that each hold about `SLICE_SIZE` bytes or list elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
        // SLICE_SIZE
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return itertools.starmap(slice, itertools.pairwise(boundaries))


def make_batch_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on batches sliced by the first column's data size."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in _slice_by_size(columns[0]):
                yield func(*(column[row_slice] for column in columns)).cast(return_type)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
    return arrow_udf(process_batches, from_arrow_type(return_type)).asNondeterministic()


def make_row_udf(func: Callable, return_type: pa.DataType) -> Callable[..., Column]:
    """Like `make_batch_udf`, but call `func` once per row. Intended for expensive per-row work."""

    def map_rows(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), return_type
        )

    return make_batch_udf(map_rows, return_type)
