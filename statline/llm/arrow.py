"""Helpers for functions that Spark maps over Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Rows handled at once, so that long texts don't pile up in a worker's memory.
SLICE_ROWS = 500
#: Bytes of text handled at once; a longer single text is still handled whole.
SLICE_BYTES = 4 << 20
#: Returns freed memory of the C library to the system; absent where that does so by itself.
_TRIM = getattr(ctypes.pythonapi, "malloc_trim", None)


def release_memory() -> None:
    """Return freed memory to the system.

    Workers live on between tasks.  What Arrow and the C library keep there
    for later use counts against the memory of their executor.
    """
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Let the jobs inside send rows to Python in small batches, each of which is held several times on its way."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def utf8(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text", release_after: int = 0) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, bounded by rows and by bytes of text.

    Freed memory returns to the system whenever more than ``release_after`` bytes of text have passed.
    """
    passed = 0
    for batch in batches:
        start = taken = 0
        for row, size in enumerate(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()):
            if row > start and (taken + size > SLICE_BYTES or row - start >= SLICE_ROWS):
                yield batch.slice(start, row - start)
                passed += taken
                if passed >= release_after:
                    release_memory()
                    passed = 0
                start, taken = row, 0
            taken += size
        if batch.num_rows:
            yield batch.slice(start)
            passed += taken
            if passed >= release_after:
                release_memory()
                passed = 0


def lists(values: np.ndarray, lengths: list[int] | np.ndarray) -> pa.ListArray:
    """One flat array cut into lists of the given lengths."""
    offsets = np.append(0, np.cumsum(np.asarray(lengths, np.int64))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
