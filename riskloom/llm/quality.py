"""Text quality from a byte-level convolutional network, trained and applied with numpy.

Learned filters of ``WIDTH`` bytes slide over the whole text. Their activations are averaged
within overlapping chunks, so a chunk full of debris stands out from one with a stray sign;
the strongest chunk of each filter counts for the document (max-pooling), and a logistic
layer combines the filters into one probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.textbytes import flat, map_batches, map_texts, slices

FILTERS, WIDTH, STEP = 12, 5, 2
HALF_CHUNK = 64  # filter places; a chunk is two halves, and each half but the ends is in two chunks
PAD = 256  # what a filter reads beyond the end of a text

TRAINING_ROWS = 3_000  # labelled texts that the driver trains on
TRAINING_CHARS = 16_384  # of a longer text a part of this length is learned from; scoring reads all texts whole
LEAST_STEPS = 240  # small training sets are repeated until the weights have moved so often
ACCEPTED = 0.7


class QualityNetwork:
    """Weights of the network; new ones are random until ``fit`` has seen labelled texts."""

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.filters = draw.normal(0, 0.3, (WIDTH, PAD + 1, FILTERS)).astype(np.float32)
        self.filters[:, PAD] = 0
        self.offset = np.zeros(FILTERS, np.float32)
        self.combine = draw.normal(0, 0.5, FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def _pool(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pooled filters of each text; and for training where each maximum lies."""
        sizes = np.diff(offsets)
        places = np.maximum(1, -(-sizes // STEP))
        padded = np.full(len(data) + (len(sizes) + 1) * WIDTH, PAD, np.int16)
        padded[np.arange(len(data)) + np.repeat(np.arange(len(sizes)) * WIDTH, sizes)] = data
        first = np.cumsum(places) - places
        at = np.arange(places.sum()) * STEP + np.repeat(offsets[:-1] + np.arange(len(sizes)) * WIDTH - first * STEP, places)
        active = self.offset + self.filters[0][padded[at]]
        for i in range(1, WIDTH):
            active += self.filters[i][padded[at + i]]
        np.clip(active, 0, 1, out=active)
        halves = -(-places // HALF_CHUNK)
        half_first = np.cumsum(halves) - halves
        starts = np.repeat(first - half_first * HALF_CHUNK, halves) + np.arange(halves.sum()) * HALF_CHUNK
        counts = np.diff(np.r_[starts, len(at)])
        own = np.add.reduceat(active, starts)
        paired = np.ones(len(starts), bool)
        paired[half_first + halves - 1] = False  # the last half has no next one
        both = np.flatnonzero(paired)
        sums, spans = own.copy(), counts.copy()
        sums[both] += own[both + 1]
        spans[both] += counts[both + 1]
        means = sums / spans[:, None]
        alone = np.zeros(len(starts), bool)
        alone[(half_first + halves - 1)[halves > 1]] = True
        means[alone] = -1  # it is already in the chunk before
        return np.maximum.reduceat(means, half_first), means, half_first, halves, starts, spans, at, padded, active

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of good quality for each text."""
        if len(offsets) < 2:
            return np.zeros(0)
        logit = self._pool(data, offsets)[0] @ self.combine + self.bias
        return 1 / (1 + np.exp(-logit.astype(np.float64)))

    def fit(self, texts: pa.Array, good: np.ndarray, epochs: int = 5, batch: int = 64, rate: float = 0.02, seed: int = 2) -> QualityNetwork:
        """Train on labelled texts with Adam; both classes weigh the same in total."""
        draw = np.random.default_rng(seed)
        epochs = max(epochs, -(-LEAST_STEPS * batch // max(len(good), 1)))
        weight = np.where(good, 0.5 / max(good.mean(), 1e-3), 0.5 / max(1 - good.mean(), 1e-3)).astype(np.float32)
        weights = [self.filters, self.offset, self.combine, self.bias]
        mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for epoch in range(epochs):
            order = draw.permutation(len(good))
            for rows in np.split(order, range(batch, len(order), batch)):
                step += 1
                pooled, means, half_first, halves, starts, spans, at, padded, active = self._pool(*flat(texts.take(pa.array(rows))))
                wrong = (1 / (1 + np.exp(-(pooled @ self.combine + self.bias))) - good[rows]) * weight[rows] / len(rows)
                filters, offset = np.zeros_like(self.filters), np.zeros_like(self.offset)
                for text, (low, many) in enumerate(zip(half_first, halves, strict=True)):
                    best = low + means[low : low + many].argmax(0)
                    for f, chunk in enumerate(best):
                        inside = slice(starts[chunk], starts[chunk] + spans[chunk])
                        moving = at[inside][(active[inside, f] > 0) & (active[inside, f] < 1)]
                        pull = wrong[text] * self.combine[f] / spans[chunk]
                        offset[f] += pull * len(moving)
                        for i in range(WIDTH):
                            filters[i, :, f] += pull * np.bincount(padded[moving + i], minlength=PAD + 1)
                filters[:, PAD] = 0
                slopes = [filters, offset, wrong @ pooled, np.array([wrong.sum()], np.float32)]
                now = rate * (1 - epoch / epochs)
                for w, g, m, s in zip(weights, slopes, mean, square, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= (now * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        return self


def held_out(key: str | Column) -> Column:
    """The fourth of all documents that no classifier learns from."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityNetwork:
    """Fit the network to ``TRAINING_ROWS`` labelled texts, none of them held out.

    The rows are those with the smallest hash of their key, so runs agree. Without any
    labelled text nothing speaks against a document, and the network accepts all.
    """
    start = F.pmod(F.xxhash64(key, "_text"), F.greatest(F.length("_text") - TRAINING_CHARS, F.lit(0)) + 1).cast("int") + 1
    chosen = (
        labels.filter(~held_out(key) & F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("_good"))
        .orderBy(F.xxhash64(key), key).limit(TRAINING_ROWS)
    )
    rows = (
        docs.select(key, F.coalesce(text, F.lit("")).alias("_text")).join(F.broadcast(chosen), key)
        .select("_good", F.substring("_text", start, F.lit(TRAINING_CHARS)).alias("_text"), F.xxhash64(key, "_text").alias("_order"))
        .orderBy("_order").limit(TRAINING_ROWS).collect()
    )
    network = QualityNetwork()
    if not rows:
        network.combine[:], network.bias[:] = 0, 9
        return network
    return network.fit(pa.array([r[1] for r in rows], pa.string()), np.array([r[0] == 1 for r in rows]))


def score_quality(docs: DataFrame, network: QualityNetwork, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1; ``predicted`` is 1 from ``ACCEPTED`` on.

    Null counts as the empty text, which has a score as well. Repeated keys give a row each;
    a null key isn't held out; other columns are ignored.
    """
    weights = docs.sparkSession.sparkContext.broadcast(network)

    def each(part: pa.RecordBatch) -> pa.RecordBatch:
        score = weights.value.score(*flat(part.column(1)))
        return pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(score), pc.cast(pa.array(score >= ACCEPTED), pa.int32())], names=[key, "held_out", "score", "predicted"])

    rows = docs.select(key, text, held_out(key).alias("_held_out"))
    return map_texts(rows, text, f"`{key}` {docs.schema[key].dataType.simpleString()}, held_out boolean, score double, predicted int", each)


def keep_good(docs: DataFrame, network: QualityNetwork, text: str = "text") -> DataFrame:
    """The documents that the network accepts, with all their columns. Null counts as the empty
    text; repeated rows are judged alike."""
    weights, place = docs.sparkSession.sparkContext.broadcast(network), docs.columns.index(text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, place):
            yield part.filter(pa.array(weights.value.score(*flat(part.column(place))) >= ACCEPTED))

    return map_batches(docs, run, docs.schema)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores by which low-quality documents are kept out of a training corpus."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_quality(docs, train_quality(docs, labels))
