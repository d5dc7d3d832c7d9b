"""Helpers for running NumPy code on text inside Spark tasks with bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)

from tickerloom.llm.ragged import run_starts, to_contiguous_array

# Intermediate arrays take about 20 times the size of the input text, plus a fixed overhead per row.
SLICE_BYTES = 4 << 20
_ROW_BYTES = 128


def normalized_text(column: Column | str = "text") -> Column:
    """Normalize text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    text = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def estimated_row_bytes(column: Column | str = "text") -> Column:
    """Estimate a row's size for partitioning work: its text bytes plus a fixed overhead."""
    return coalesce(octet_length(column), lit(0)).cast("long") + _ROW_BYTES


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices that exceed ``max_bytes`` by at most one text. Texts are never split."""
    row_bytes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    starts = np.flatnonzero(run_starts((np.cumsum(row_bytes) - row_bytes) // max_bytes))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of bounded size, measured on their ``text`` column."""
    return (batch[rows] for batch in batches for rows in text_slices(batch["text"]))


class WorkerBroadcast:
    """A value of bounded size that is broadcast once per executor and deserialized once per Python worker."""

    def __init__(self, value: Any):
        self._cell = SparkSession.active().sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    def get(self) -> Any:
        """Return this worker's cached copy, including any mutations made by earlier tasks of the job."""
        cache = self._cell.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["pickled"])
        return cache["value"]


def map_text(
    function: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *extra_cols: Column
) -> Column:
    """Compute a column by applying ``function(texts, *extra_cols)`` to slices of Arrow batches, without a shuffle."""
    function_broadcast = WorkerBroadcast(function)

    def apply(*columns: pa.Array) -> pa.Array:
        arrays = [to_contiguous_array(column) for column in columns]
        slices = list(text_slices(arrays[0])) or [slice(0, 0)]
        return pa.concat_arrays(
            [
                function_broadcast.get()(*(array[rows] for array in arrays))
                for rows in slices
            ]
        )

    return arrow_udf(apply, result_type)(normalized_text(text), *extra_cols)
