"""Texts of an Arrow column as flat byte arrays, with vectorised words and hashes.

A text column already lies in memory as one run of UTF-8 bytes with offsets. The functions
here find words, hash every word or n-gram and assemble strings on that run with numpy, so
no Python object is made for a word. Batches and slices bound the memory, a longer text comes alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20  # of rows that Spark hands to Python at once
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
SLICE_BYTES = 1 << 19  # of text that is worked on at once; the arrays made for it are many times larger

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values; every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def slices(batches: Iterable[pa.RecordBatch], text: str | int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each hold at most ``most`` bytes, or one text."""
    for batch in batches:
        ends = np.cumsum(np.nan_to_num(pc.binary_length(batch.column(text)).to_numpy(zero_copy_only=False)).astype(np.int64))
        row, done = 0, 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(row, stop - row)
            row, done = stop, int(ends[stop - 1])


def map_batches(
    rows: DataFrame, run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType
) -> DataFrame:
    """``mapInArrow`` for rows of any length: a batch ends after ``BATCH_BYTES``, not only after a number of rows.

    Spark reads this limit when the plan runs, so it stays set in the session. One that the session has already is kept.
    """
    conf = rows.sparkSession.conf
    if BATCH_LIMIT not in conf.getAll:
        conf.set(BATCH_LIMIT, str(BATCH_BYTES))
    return rows.mapInArrow(run, schema)


def map_texts(
    docs: DataFrame, text: str, schema: str, each: Callable[[pa.RecordBatch], pa.RecordBatch], most: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``each`` to bounded slices of the rows; the function returns Arrow batches of ``schema``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, most):
            yield each(part)

    return map_batches(docs, run, schema)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the n + 1 offsets of the texts in them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    first, last = int(offsets[0]), int(offsets[-1])
    found = np.frombuffer(data, np.uint8)[first:last] if data is not None and last > first else np.zeros(0, np.uint8)
    return found, offsets - first


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes marked in ``inside`` (a table of 256), and the n + 1
    positions of the texts in the list of words. No word crosses from one text into the next."""
    marked = np.zeros(len(data) + 2, bool)
    marked[1:-1] = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(marked[1:-1] & (~marked[:-2] | edge[:-1]))
    ends = np.flatnonzero(marked[1:-1] & (~marked[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` takes the hash of any substring."""
    global _powers, _inverses
    if len(_powers) < len(data) + 1:
        size = max(len(data) + 1, SLICE_BYTES + 1)
        powers, inverses = np.full(size, _MULTIPLIER), np.full(size, _INVERSE)
        powers[0] = inverses[0] = 1
        _powers, _inverses = np.multiply.accumulate(powers), np.multiply.accumulate(inverses)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * _powers[: len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the substrings; equal strings have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64))


def word_grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; the last size - 1 entries are missing."""
    count = max(0, len(hashes) - size + 1)
    found = np.zeros(count, np.uint64)
    for i in range(size):
        found = found * _MULTIPLIER + hashes[i : i + count]
    return mix(found)


def gather(data: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the picked strings; returns the bytes and the ends' running positions."""
    lengths = (offsets[1:] - offsets[:-1])[picks]
    ends = np.zeros(len(picks) + 1, np.int64)
    np.cumsum(lengths, out=ends[1:])
    source = np.arange(ends[-1]) + np.repeat(offsets[:-1][picks] - ends[:-1], lengths)
    return data[source], ends


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow string column over flat bytes."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))
    ).cast(pa.string())
