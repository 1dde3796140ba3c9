"""Helpers for operators that work on Arrow batches inside tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Text handled at once inside a task; the working arrays are about ten times as large.
SLICE_BYTES = 2 << 20
#: Data that Spark hands to a Python worker at once; the worker and the JVM, beside its heap, hold a copy each.
BATCH_BYTES = 8 << 20


def small_batches(spark: SparkSession) -> None:
    """From now on the session sends batches of about ``BATCH_BYTES`` to Python workers (a longer row is alone)."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def release_memory() -> None:
    """Give freed memory back to the system, which Arrow and the C library otherwise keep for a worker's next task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``max_bytes`` of ``column`` each (a longer row is alone)."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(edges, edges[1:]):
            if stop > start:
                yield batch.slice(start, stop - start)


def texts(batch: pa.RecordBatch, column: str) -> pa.Array:
    """The column with nulls as empty texts."""
    return pc.fill_null(batch.column(column), "")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can serve as a hash."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each ``key`` from batches sorted by it."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table]).combine_chunks()
        keys = table.column(key).to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        for start, stop in zip(edges, edges[1:]):
            yield table.slice(start, stop - start)
        held = table.slice(edges[-1])
    if held is not None and held.num_rows:
        yield held


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches sorted by ``key``, cut anew so that no key is in two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


class Words:
    """The words of some texts: what stands between spaces, tabs and line breaks.

    ``vocabulary`` holds each distinct word once, ``code`` the position there of every word in reading
    order, ``doc`` the row it stands in.
    """

    def __init__(self, column: pa.Array):
        pieces = pc.ascii_split_whitespace(column)
        flat = pieces.flatten()
        doc = np.repeat(np.arange(len(column)), pc.list_value_length(pieces).to_numpy(zero_copy_only=False))
        encoded = flat.dictionary_encode()
        self.vocabulary = encoded.dictionary
        code = encoded.indices.to_numpy(zero_copy_only=False)
        filled = pc.greater(pc.binary_length(self.vocabulary), 0).to_numpy(zero_copy_only=False)
        real = filled[code] if len(code) else np.zeros(0, bool)
        self.code, self.doc, self.rows = code[real], doc[real], len(column)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in all tasks."""
        from pandas.util import hash_array

        own = hash_array(self.vocabulary.to_numpy(zero_copy_only=False), categorize=False)
        return own[self.code] if len(self.code) else np.zeros(0, np.uint64)

    def per_row(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum of ``values`` (one for each word; default: their number) over each row."""
        return np.bincount(self.doc, values, self.rows).astype(np.int64)


def windows(hashes: np.ndarray, doc: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words that stay in one row, and where they start."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
        out += hashes[k : k + n]
    start = np.flatnonzero(doc[:n] == doc[width - 1 :])
    return mix(out[start]), start
