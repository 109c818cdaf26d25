"""Whitening of embeddings: uncorrelated components of equal variance, from exact sums.

Entries are rounded down to 64ths, so every sum of products is an integer and can be exact.
Each block of rows is stored bit by bit: one plane holds one bit of one dimension for all its
rows, packed into machine words. Two planes share as many rows as their AND has bits, and
these counts, weighted by powers of two, add up to the cross-products. They are centred as
integers, so nothing is lost to rounding before the eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE = 64
SHIFT = 1_000_000  # added to every scaled entry; no covariance depends on it
BLOCK_ROWS = 1 << 14
LARGEST = 2.0**40  # entries beyond it count as not finite; sums of products stay below 38 digits


class Scatter(NamedTuple):
    """Rows, sums by dimension and centred cross-products times rows squared, all as exact integers."""

    rows: int
    sums: np.ndarray
    centred: np.ndarray


def scaled_entries(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors with ``size`` entries, and their scaled integer entries."""
    there = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False))
    vectors = column.take(pa.array(there)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    usable = (np.abs(vectors) <= LARGEST).all(axis=1)  # false for NaN too, which also stands for null
    return there[usable], np.floor(vectors[usable] * SCALE).astype(np.int64) + SHIFT


def cross_products(entries: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of the products of all pairs of columns; entries aren't negative."""
    rows, size = entries.shape
    bits = max(1, int(entries.max()).bit_length())
    planes = np.zeros((size, bits, -(-rows // 64) * 8), np.uint8)
    for bit in range(bits):
        packed = np.packbits((entries >> bit & 1).astype(np.uint8).T, axis=1)
        planes[:, bit, : packed.shape[1]] = packed
    planes = planes.view(np.uint64)
    weights = np.array([1 << bit for bit in range(bits)], np.int64 if 2 * bits + rows.bit_length() < 63 else object)
    products = np.zeros((size, size), weights.dtype)
    for i in range(size):
        for bit, plane in enumerate(planes[i]):
            shared = np.bitwise_count(planes[i:] & plane).sum(axis=2, dtype=np.int64)
            products[i, i:] += weights[bit] * shared.astype(weights.dtype).dot(weights)
        products[i:, i] = products[i, i:]
    return products


def scatter(vectors: DataFrame, vector: str, size: int) -> Scatter:
    """Exact sums over all usable vectors; only the sums of each task leave it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums, products = 0, np.zeros(size, object), np.zeros((size, size), object)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                _, entries = scaled_entries(batch.column(0).slice(start, BLOCK_ROWS), size)
                if len(entries):
                    least = entries.min(axis=0)
                    above = entries - least  # few bits are left
                    extra, least = above.sum(axis=0).astype(object), least.astype(object)
                    products += cross_products(above) + np.outer(least, extra) + np.outer(extra, least) + len(entries) * np.outer(least, least)
                    sums += extra + len(entries) * least
                    rows += len(entries)
        first, second = np.triu_indices(size)
        totals = [rows, *sums, *products[first, second]]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.r_[-1, np.full(size, -1), first], pa.int32()), pa.array(np.r_[-1, np.arange(size), second], pa.int32()),
                pa.array([Decimal(int(t)) for t in totals], pa.decimal128(38, 0)),
            ],
            names=["first", "second", "total"],
        )

    partial = vectors.select(vector).mapInArrow(run, "first int, second int, total decimal(38,0)")
    rows, sums, products = 0, np.zeros(size, object), np.zeros((size, size), object)
    for i, j, total in partial.groupBy("first", "second").agg(F.sum("total")).collect():  # as many rows as pairs of dimensions
        if i >= 0:
            products[i, j] = products[j, i] = int(total)
        elif j >= 0:
            sums[j] = int(total)
        else:
            rows = int(total)
    return Scatter(rows, sums, rows * products - np.outer(sums, sums))


def whiten(vectors: DataFrame, components: int = 32, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """A row for every usable vector and each of its first ``components`` whitened coordinates.

    ``deviation`` is the squared distance from the mean, times the rows squared, exactly;
    ``explained`` the component's share of the variance; ``identity_error`` the largest entry
    by which the covariance of the whitened vectors differs from the identity.

    Vectors that are null, or that hold a null, a NaN, an infinite entry or one beyond 2**40,
    give no row and don't count. Nor do vectors of another length than the most frequent one
    (the longer of two). Components without variance are left out: equal vectors give no rows.
    Repeated vectors and keys count each time; other columns are ignored.
    """
    vectors = vectors.select(key, F.col(vector).cast("array<double>").alias("vector"))
    usual = vectors.filter(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = usual["size"] if usual else 1
    rows, sums, centred = scatter(vectors, "vector", size)
    covariance = np.array([[int(c) / max(rows, 1) ** 2 for c in line] for line in centred], np.float64)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1], directions[:, ::-1]
    kept = np.flatnonzero(variances[:components] > variances[0] * size * np.finfo(np.float64).eps)
    axes = directions[:, kept] / np.sqrt(variances[kept])
    explained = variances[kept] / max(np.trace(covariance), np.finfo(np.float64).tiny)
    error = float(np.abs(axes.T @ covariance @ axes - np.eye(len(kept))).max(initial=0))
    key_type = vectors.schema[key].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                there, entries = scaled_entries(part.column(1), size)
                most = int(np.abs(entries - SHIFT).max(initial=0)) + max((abs(int(s) - SHIFT * rows) for s in sums), default=0) // max(rows, 1) + 1
                exact = np.int64 if size * (rows * most) ** 2 < 1 << 63 else object
                apart = (entries - SHIFT).astype(exact) * rows - (sums - SHIFT * rows).astype(exact)
                squares = (apart * apart).sum(axis=1)
                squares = pa.array(squares).cast(pa.decimal128(38, 0)) if exact is np.int64 else pa.array([Decimal(s) for s in squares], pa.decimal128(38, 0))
                whitened = (apart.astype(np.float64) / max(rows, 1)) @ axes
                row = pa.array(np.repeat(np.arange(len(there)), len(kept)))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(there)).take(row), pa.array(np.tile(kept + 1, len(there)), pa.int32()),
                        pa.array(np.full(len(row), rows), pa.int64()), squares.take(row), pa.array(whitened.ravel()),
                        pa.array(np.tile(explained, len(there)), pa.float64()), pa.array(np.full(len(row), error), pa.float64()),
                    ],
                    names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    columns = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    return vectors.mapInArrow(run, f"`{key}` {key_type}, {columns}")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding. A deviation too large for a long is null."""
    return whiten(spark.read.parquet(f"{base_dir}/embeddings.parquet")).withColumn("deviation", F.col("deviation").try_cast("long"))
