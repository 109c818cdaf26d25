"""Document fingerprints from closed syncmers, with column functions only.

A syncmer is a run of ``RUN`` words of which the least word pair, by hash, is the first or
the last one. Whether a run is chosen depends on nothing outside it, so equal passages give
equal anchors in any document. A fingerprint keeps the ``ANCHORS`` anchors with the least
hashes and where they stand; two texts are alike as far as their anchors agree in place.
Short texts have too few runs of words, so runs of characters are chosen by the same rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN = 5  # words of a syncmer; its inner pieces are the four pairs of neighbours
ANCHORS = 64
FEW = 8  # anchors of words below which a text has those of its characters, too
LONG = 40  # characters of the longest word that counts as one
SHIFT = 2_000  # words by which an anchor may have moved and still agree
PLACE_BITS = 24  # low bits of an anchor hold its place, the others its hash


def with_anchors(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the column ``name``, the anchors of ``text`` in ascending order.

    Words of more than ``LONG`` characters, as in scripts without spaces, count as a word a character.
    A text with fewer than ``FEW`` anchors of words has those of its characters, too, which come after
    them in order. Only null, empty and blank texts have none.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t\r\n]+"), lambda w: w != "")
    docs = docs.withColumn("_words", words)
    cut = F.flatten(F.transform("_words", lambda w: F.when(F.length(w) > LONG, F.split(w, "")).otherwise(F.array(w))))
    docs = docs.withColumn("_units", F.when(F.exists("_words", lambda w: F.length(w) > LONG), cut).otherwise(F.col("_words")))
    docs = _with_syncmers(docs, "_of_words", lambda hashed: F.bitwise_not(F.shiftrightunsigned(hashed, 1)))
    # the blanks in front give the first characters runs of their own, so that the shortest texts have anchors
    characters = F.concat(F.array_repeat(F.lit(""), RUN - 1), F.split(F.array_join("_words", " "), ""))
    few = (F.size("_of_words") < FEW) & (F.size("_words") > 0)
    docs = docs.withColumn("_units", F.when(few, characters).otherwise(F.array().cast("array<string>")))
    docs = _with_syncmers(docs, "_of_characters", lambda hashed: F.shiftrightunsigned(hashed, 1))
    return docs.withColumn(name, F.slice(F.concat("_of_words", "_of_characters"), 1, ANCHORS)).drop("_words", "_units", "_of_words", "_of_characters")


def _with_syncmers(docs: DataFrame, name: str, ranked) -> DataFrame:
    """Add the least anchors of ``_units``; ``ranked`` gives their hashes the sign of their kind."""
    docs = docs.withColumn("_hashes", F.transform("_units", lambda w: F.xxhash64(w)))
    docs = docs.withColumn("_pairs", F.transform("_hashes", lambda w, i: F.xxhash64(w, F.get("_hashes", i + 1))))
    pair = lambda i: F.get("_pairs", i)
    last = F.size("_hashes") - RUN

    def anchor(first: Column, i: Column) -> Column:
        closed = F.least(first, pair(i + 3)) <= F.least(pair(i + 1), pair(i + 2))
        return F.when((i <= last) & closed, _placed(ranked(F.xxhash64(first, pair(i + 2), pair(i + 3))), i))

    docs = docs.withColumn("_found", F.sort_array(F.array_compact(F.transform("_pairs", anchor))))
    once = F.filter("_found", lambda a, i: (i == 0) | (_hash(a) != _hash(F.get("_found", i - 1))))
    return docs.withColumn(name, F.slice(once, 1, ANCHORS)).drop("_hashes", "_pairs", "_found")


def _placed(hashed: Column, place: Column) -> Column:
    return F.shiftleft(F.shiftright(hashed, PLACE_BITS), PLACE_BITS).bitwiseOR(place.cast("bigint").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)))


def _hash(anchor: Column) -> Column:
    return F.shiftright(anchor, PLACE_BITS)


def shown(anchors: str) -> Column:
    """A fingerprint as text: hash and place of each anchor."""
    low = F.lit((1 << PLACE_BITS) - 1)
    return F.array_join(F.transform(anchors, lambda a: F.concat(F.hex(F.shiftrightunsigned(a, PLACE_BITS)), F.lit(":"), a.bitwiseAND(low).cast("string"))), " ")


def with_likeness(docs: DataFrame, left: str, right: str, name: str) -> DataFrame:
    """Add how alike two fingerprints are: the share of their least anchors that both have, in about
    the same place. 1 for equal fingerprints, empty ones too; 0 where only one is empty.

    Anchors of characters count only where no text has enough of words."""
    words_only = lambda anchors: F.coalesce(F.get(anchors, F.size(anchors) - 1) < 0, F.lit(False))
    hashes = lambda own, other: F.transform(F.when(words_only(other), F.filter(own, lambda a: a < 0)).otherwise(F.col(own)), _hash)
    docs = docs.withColumn("_left", hashes(left, right)).withColumn("_right", hashes(right, left))
    docs = docs.withColumn("_least", F.slice(F.sort_array(F.array_union("_left", "_right")), 1, ANCHORS))
    place = lambda anchors, hashes, h: F.get(anchors, (F.array_position(hashes, h) - 1).cast("int")).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    shared = F.filter(
        F.array_intersect(F.array_intersect("_left", "_right"), "_least"), lambda h: F.abs(place(left, "_left", h) - place(right, "_right", h)) <= SHIFT
    )
    return docs.withColumn(name, F.when(F.size("_least") == 0, 1.0).otherwise(F.size(shared) / F.size("_least"))).drop("_left", "_right", "_least")


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the document with the next lower key; the last one gets the first's.

    Documents are sorted within ranges of keys, several for each shuffle partition. The first
    document of a range is also put at the end of the range before, so no range needs another's rows.
    Equal keys follow each other in a fixed order.
    """
    ranges = 3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0]
    cuts = F.lit(sorted(set(cuts or [])) or [0])
    docs = docs.withColumn("_range", F.size(F.filter(cuts, lambda c: c < F.col(key))))
    heads = sorted(tuple(r) for r in docs.groupBy("_range").agg(F.max(key)).collect() if r[1] is not None)
    before = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)]
    before = docs.sparkSession.createDataFrame(before, f"`{key}` {docs.schema[key].dataType.simpleString()}, _before int")
    places = F.array(F.struct(F.col("_range"), F.lit(False).alias("_copy")), F.struct(F.col("_before").alias("_range"), F.lit(True).alias("_copy")))
    docs = docs.join(F.broadcast(before), key, "left").withColumn("_place", F.explode(F.filter(places, lambda p: p["_range"].isNotNull())))
    order = Window.partitionBy("_place._range").orderBy("_place._copy", F.desc_nulls_last(key), F.xxhash64(*columns))
    docs = docs.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return docs.filter(~F.col("_place._copy")).drop("_range", "_before", "_place")


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare.

    The edited copy ends with the start of the next document instead of its own last third. Null
    counts as the empty text; repeated keys give a row each; other columns are ignored.
    """
    docs = docs.select(key, F.coalesce(text, F.lit("")).alias("text"))
    docs = with_next(with_anchors(docs, "text", "anchors"), key, ["text", "anchors"])
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("next_text", F.lit(1), third))
    docs = docs.select(key, F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "anchors", "next_anchors")
    docs = with_anchors(docs, "edited", "edited_anchors")
    docs = with_likeness(with_likeness(docs, "anchors", "edited_anchors", "near_edited"), "anchors", "next_anchors", "near_next")
    return docs.select(
        key, "n_chars", F.sha2("edited", 256).alias("edited_sha256"), shown("anchors").alias("fingerprint"), shown("edited_anchors").alias("edited_fingerprint"),
        "near_edited", "near_next",
    )


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of the corpus, with how well they tell an edited copy from another document."""
    return compare_with_edits(spark.read.parquet(f"{base_dir}/documents.parquet"))
