"""Removal of byte strings that occur more than once in a corpus.

Every window of ``length`` bytes has an anchor: the piece of ``PIECE`` bytes in it with the
least hash. Equal windows have equal anchors at equal places, so only texts that share an
anchor need to be compared. Windows that follow each other mostly have the same anchor; they
form a segment. Anchors that occur once are counted out first. Where all segments of an
anchor are equal, all of their windows are repeated; where they differ, their windows are
compared one by one. What remains of a document is joined from its own repeated segments, so
neither a document's copies nor a frequent passage is gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.textbytes import flat, map_texts, prefix_hash, span_hash

PIECE = 32
PLACE_BITS = 28  # low bits that hold a piece's place while minima are taken; a text may have 256 MB
SIEVE_BITS = 1 << 26
CROWDED, PARTS = 1_000, 16  # segments of an anchor from which its windows are dealt to several tasks


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For each segment: its text, its first window, its number of windows, its anchor's place in it,
    the anchor's hash and the hash of all bytes that the windows cover."""
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),) * 2
    sums, places = prefix_hash(data), np.arange(len(data) - PIECE + 1)
    pieces = span_hash(sums, places, places + PIECE)
    low = np.uint64(PLACE_BITS)
    least, width, wide = (pieces >> low << low) | places.astype(np.uint64), 1, length - PIECE + 1
    while width < wide:  # the minimum over ``width`` pieces, doubled until it spans the window
        more = min(width, wide - width)
        least, width = np.minimum(least[:-more], least[more:]), width + more
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + length <= offsets[1:][text])
    anchors = (least[starts] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (np.diff(starts) != 1)][: len(starts)])
    windows = np.diff(np.r_[first, len(starts)])
    begin, anchor = starts[first], anchors[first]
    return text[begin], begin, windows, anchor - begin, pieces[anchor], span_hash(sums, begin, begin + windows + length - 1)


def repeated_anchors(docs: DataFrame, text: str, length: int) -> DataFrame:
    """Anchors that occur more than once, how often, and whether their segments differ."""

    def each(part: pa.RecordBatch) -> pa.RecordBatch:
        found = segments(*flat(part.column(0)), length)
        return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in found[4:]], names=["anchor", "segment"])

    pairs = map_texts(docs.select(text), text, "anchor long, segment long", each)
    pairs = pairs.groupBy("anchor").agg(F.count("*").alias("often"), F.min("segment").alias("low"), F.max("segment").alias("high"))
    return pairs.filter("often > 1").select("anchor", "often", (F.col("low") != F.col("high")).alias("mixed"))


def anchored_segments(docs: DataFrame, anchors: DataFrame, length: int) -> DataFrame:
    """Segments of the given anchors. A bit array of fixed size holds back most others before the join."""
    places = anchors.select((F.col("anchor").bitwiseAND(F.lit(SIEVE_BITS - 1))).alias("at"), "mixed").groupBy("at").agg(F.max("mixed").alias("mixed"))
    bits = F.expr("bit_or(shiftleft(1L, int(at & 31)))")
    words = places.groupBy(F.shiftright("at", 5).alias("i")).agg(bits.alias("bits"), F.expr("bit_or(shiftleft(1L, int(at & 31))) filter (where mixed)").alias("mixed")).toArrow()
    sieve = np.zeros((2, SIEVE_BITS >> 5), np.uint32)
    sieve[0, words.column("i").to_numpy()] = words.column("bits").to_numpy()
    sieve[1, words.column("i").to_numpy()] = words.column("mixed").fill_null(0).to_numpy()
    sieve = docs.sparkSession.sparkContext.broadcast(sieve)

    def each(part: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flat(part.column(2))
        text, begin, windows, place, anchor, segment = segments(data, offsets, length)
        at = (anchor & np.uint64(SIEVE_BITS - 1)).astype(np.int64)
        known, mixed = ((bits[at >> 5] >> (at & 31).astype(np.uint32) & 1).astype(bool) for bits in sieve.value)
        rows, content = np.flatnonzero(known), data.tobytes()
        ends = begin + windows + length - 1
        covered = [content[a:b] if m else None for a, b, m in zip(begin[rows].tolist(), ends[rows].tolist(), mixed[rows].tolist(), strict=True)]
        owner = pa.array(text[rows])
        return pa.RecordBatch.from_arrays(
            [
                part.column(0).take(owner), part.column(1).take(owner), pa.array((begin - offsets[text])[rows]), pa.array(windows[rows]), pa.array(place[rows]),
                pa.array(anchor[rows].view(np.int64)), pa.array(segment[rows].view(np.int64)), pa.array(covered, pa.binary()),
            ],
            names=["key", "mark", "begin", "windows", "place", "anchor", "segment", "covered"],
        )

    columns = "mark long, begin long, windows long, place long, anchor long, segment long, covered binary"
    return map_texts(docs, "text", f"key {docs.schema['key'].dataType.simpleString()}, {columns}", each).join(anchors, "anchor")


def repeated_windows(found: DataFrame, length: int) -> DataFrame:
    """The first and last repeated window of each segment whose anchor has different segments."""
    distinct = found.filter("mixed").groupBy("anchor", "segment").agg(
        F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("windows", "place", "often", "covered")]
    )
    parts = F.when(F.col("often") > CROWDED, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(-1)))
    dealt = distinct.withColumn("part", F.explode(parts)).repartition("anchor", "part")
    window = dealt.select("anchor", "part", "segment", "copies", "place", "covered", F.explode(F.sequence(F.lit(0), F.col("windows").cast("int") - 1)).alias("i"))
    window = window.filter((F.col("part") < 0) | (F.pmod(F.col("place") - F.col("i"), F.lit(PARTS)) == F.col("part")))
    window = window.select("anchor", "part", "segment", "copies", "i", F.xxhash64(F.substring("covered", F.col("i") + 1, F.lit(length))).alias("window"))
    same = F.sum("copies").over(Window.partitionBy("anchor", "part", "window"))
    return window.withColumn("same", same).filter("same > 1").groupBy("anchor", "segment").agg(F.min("i").alias("low"), F.max("i").alias("high"))


def remove_repeats(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Returns each row's key, ``n_bytes``, ``n_spans`` (separate cuts) and ``kept``, the remaining
    bytes; a cut may split a letter. Strings don't cross documents, and all are judged on the
    whole input. Null and short texts stay whole; rows that repeat a key count as documents of
    their own; other columns are ignored.
    """
    docs = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("mark"), F.coalesce(text, F.lit("")).alias("text"))
    anchors = repeated_anchors(docs, "text", length).checkpoint()
    found = anchored_segments(docs, anchors, length).checkpoint()
    bounds = repeated_windows(found, length)
    plain = found.filter("not mixed").select("key", "mark", "begin", (F.col("begin") + F.col("windows") - 1).alias("last"))
    mixed = found.filter("mixed").select("key", "mark", "begin", "anchor", "segment").join(bounds, ["anchor", "segment"])
    mixed = mixed.select("key", "mark", (F.col("begin") + F.col("low")).alias("begin"), (F.col("begin") + F.col("high")).alias("last"))
    cuts = plain.unionByName(mixed).distinct().groupBy(F.struct("key", "mark").alias("id")).agg(F.sort_array(F.collect_list(F.struct("begin", "last"))).alias("cuts"))
    joined = docs.withColumn("id", F.struct("key", "mark")).join(cuts, "id", "left").select("key", "text", "cuts")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for content, own in zip(batch.column(1), batch.column(2), strict=True):
                content, pieces, done, count = content.as_buffer().to_pybytes(), [], 0, 0
                edge = -1
                for cut in own.as_py() or ():
                    begin, end = cut["begin"], cut["last"] + length
                    if begin > edge:
                        pieces.append(content[max(done, 0) : begin])
                        count += 1
                    edge = done = max(edge, end)
                kept.append(b"".join([*pieces, content[done:]]))
                spans.append(count)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(c.as_buffer()) for c in batch.column(1)], pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], names=[key, "n_bytes", "n_spans", "kept"])

    return joined.mapInArrow(run, f"`{key}` {docs.schema['key'].dataType.simpleString()}, n_bytes long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document adds to the corpus beyond passages that occur elsewhere."""
    found = remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    removed = (F.col("n_bytes") - F.length("kept")).alias("n_removed")
    return found.select("doc_id", "n_bytes", removed, "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
