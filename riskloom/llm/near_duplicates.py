"""Near-duplicate documents by an exact Jaccard join of their word n-grams.

Texts with the same set of n-grams form one class, and classes are what is compared. Two
similar sets share many of their first n-grams in any common order, so only prefixes are
indexed, in two steps:

1. In order of hash, each set gives a prefix long enough that similar sets share ``matches``
   n-grams in it. Sets with fewer n-grams that occur elsewhere are alone and leave.
2. In order of rarity, each remaining prefix is cut again. Its length is chosen by cost: a
   longer one is read more often but asks for more shared n-grams before a pair is verified.

Candidates are verified on whole sets. Large groups of near copies are first tied to one
member for each n-gram, their pivot. Pairs that this leaves in different components are found by
what they have in common beyond the pivot, so no group is expanded into all its pairs and no link
between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.components import connected, stored
from riskloom.llm.textbytes import LOWER, flat, map_batches, map_texts, mix, prefix_hash, span_hash, word_grams, words

WORD_BYTES = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
MOST_MATCHES = 8  # shared n-grams that a prefix may ask for
VERIFYING = 40  # cost of verifying a pair, in index entries read
SIEVE_BITS = 1 << 26
DOUBT_WORDS = 1 << 18


def gram_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word n-grams; a shorter text is one n-gram."""
    data, offsets = flat(texts)
    data = LOWER[data]
    starts, ends, bounds = words(data, offsets, WORD_BYTES)
    hashes = span_hash(prefix_hash(data), starts, ends)
    grams, sets = word_grams(hashes, size), []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        sets.append(np.unique(grams[a : b - size + 1]) if b - a >= size else word_grams(hashes[a:b], b - a) + np.uint64(b - a) if b > a else grams[:0])
    return sets


def _signature(grams: np.ndarray) -> int:
    return int(mix(grams).sum(dtype=np.uint64).view(np.int64))


def _least_overlap(size: int, percent: int) -> int:
    """n-grams that a similar set shares at least."""
    return -(-size * percent // 100)


def _matches(size: int, percent: int) -> int:
    """n-grams that the first prefixes of similar sets share; grows with the size."""
    return max(-(-size // 10), min(_least_overlap(size, percent), 40))


def _prefix(size: int, percent: int) -> int:
    return min(size, size - _least_overlap(size, percent) + _matches(size, percent))


def _arrow(columns: dict[str, np.ndarray | list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v) for v in columns.values()], names=list(columns))


def signatures(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Class of every document: ``n_shingles`` and ``signature`` of its set."""

    def each(part: pa.RecordBatch) -> pa.RecordBatch:
        sets = gram_sets(part.column(1), size)
        counts, marks = pa.array([len(s) for s in sets], pa.int64()), pa.array([_signature(s) for s in sets], pa.int64())
        return pa.RecordBatch.from_arrays([part.column(0), counts, marks], names=[key, "n_shingles", "signature"])

    return map_texts(docs.select(key, text), text, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_shingles long, signature long", each)


def first_prefixes(docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """An index entry for each n-gram of each class's first prefix."""

    def each(part: pa.RecordBatch) -> pa.RecordBatch:
        sets = {(len(s), _signature(s)): s[: _prefix(len(s), percent)] for s in gram_sets(part.column(0), size) if len(s)}
        kept = [len(s) for s in sets.values()]
        return _arrow({
            "gram": np.concatenate([np.zeros(0, np.uint64), *sets.values()]).view(np.int64),
            "n": np.repeat(np.array([n for n, _ in sets], np.int32), kept), "signature": np.repeat(np.array([s for _, s in sets], np.int64), kept),
        })

    return map_texts(docs.select(text), text, "gram long, n int, signature long", each)


def second_prefixes(entries: DataFrame, percent: int) -> DataFrame:
    """Cut each class's prefix by rarity; ``needed`` is how many n-grams it must share with another.

    ``core`` is high for classes whose n-grams are all frequent, as those of a text that others copy.
    """
    often = entries.groupBy("gram").agg(F.count("*").alias("often"), F.min("signature").alias("low"), F.max("signature").alias("high"))
    often = often.filter("low != high").select("gram", "often")
    shared = entries.join(often, "gram").groupBy("n", "signature").agg(F.array_sort(F.collect_set(F.struct("often", "gram"))).alias("shared"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {"gram": [], "n": [], "signature": [], "needed": [], "core": []}
            lists, bounds = batch.column(2).flatten(), np.r_[0, np.cumsum(batch.column(2).value_lengths())]
            often, grams = (c.to_numpy() for c in lists.flatten())
            for row, (n, signature) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                low, high = bounds[row], bounds[row + 1]
                matches = _matches(_least_overlap(n, percent), percent)  # as the smallest similar set has them
                if high - low < matches:
                    continue
                most = min(matches, MOST_MATCHES)
                asked = np.arange(1, most + 1)
                reads = np.cumsum(often[low:high] - 1)[high - low - matches + asked - 1]
                likely = np.minimum(reads / asked, often[low:high][high - low - matches + asked - 1])  # copies share all n-grams at once
                needed = int(asked[np.argmin(reads + VERIFYING * likely)])
                kept = grams[low : high - matches + needed]
                found["gram"].append(kept)
                for name, value in (("n", n), ("signature", signature), ("needed", needed), ("core", often[low:high].sum() // _prefix(n, percent))):
                    found[name].append(np.full(len(kept), value, np.int64))
            yield _arrow({k: np.concatenate([np.zeros(0, np.int64), *v]) for k, v in found.items()})

    return map_batches(shared, cut, "gram long, n long, signature long, needed long, core long").select("gram", F.struct("n", "signature").alias("node"), "needed", "core")


def class_sets(docs: DataFrame, nodes: DataFrame, text: str, size: int) -> DataFrame:
    """The whole sets of the classes ``nodes``, as bytes. A bit array of fixed size holds back most others."""
    places = nodes.select(F.col("node.signature").bitwiseAND(F.lit(SIEVE_BITS - 1)).alias("at"))
    rows = places.groupBy(F.shiftright("at", 5).alias("i")).agg(F.expr("bit_or(shiftleft(1L, int(at & 31)))").alias("bits")).toArrow()
    sieve = np.zeros(SIEVE_BITS >> 5, np.uint32)
    sieve[rows.column("i").to_numpy()] = rows.column("bits").to_numpy()
    sieve = docs.sparkSession.sparkContext.broadcast(sieve)

    def wanted(signature: int) -> bool:
        at = signature & (SIEVE_BITS - 1)
        return bool(sieve.value[at >> 5] >> (at & 31) & 1)

    def each(part: pa.RecordBatch) -> pa.RecordBatch:
        sets = {(len(s), mark): s for s in gram_sets(part.column(0), size) if wanted(mark := _signature(s))}
        return pa.RecordBatch.from_arrays(
            [pa.array([n for n, _ in sets], pa.int64()), pa.array([s for _, s in sets], pa.int64()), pa.array([s.tobytes() for s in sets.values()], pa.binary())],
            names=["n", "signature", "grams"],
        )

    sets = map_texts(docs.select(text), text, "n long, signature long, grams binary", each)
    return sets.select(F.struct("n", "signature").alias("node"), "grams").join(nodes, "node", "left_semi").dropDuplicates(["node"])


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs of classes of which the whole sets are similar enough."""
    first, second = (sets.select(F.col("node").alias(c), F.col("grams").alias(f"{c}_grams")) for c in "ab")
    both = pairs.join(first, "a").join(second, "b").select("a_grams", "b_grams", "a", "b")

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right = []
            for a, b in zip(batch.column(0), batch.column(1), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                same = np.searchsorted(a, b)
                shared = int((a[np.minimum(same, len(a) - 1)] == b).sum())
                right.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select([2, 3]).filter(pa.array(right, pa.bool_()))

    node = "struct<n: bigint, signature: bigint>"
    return map_batches(both, check, f"a {node}, b {node}")


def differences(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The n-grams that only one of a class and its pivot has, with how ``often`` that is so in the pivot's group."""
    both = members.join(sets, "node").join(sets.select(F.col("node").alias("pivot"), F.col("grams").alias("pivot_grams")), "pivot")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(0), batch.column(1), strict=True)
            found = [np.setxor1d(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), True) for a, b in pairs]
            grams = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], grams], names=["pivot", "node", "component", "grams"])

    node = "struct<n: bigint, signature: bigint>"
    found = map_batches(both.select("grams", "pivot_grams", "pivot", "node", "component"), compare, f"pivot {node}, node {node}, component {node}, grams array<long>")
    rows = stored(found.select("pivot", "node", "component", F.explode_outer("grams").alias("gram")))
    often = rows.groupBy("pivot", "gram").agg(F.count("*").alias("often"))
    differ = F.collect_list(F.when(F.col("gram").isNotNull(), F.struct("often", "gram")))
    return rows.join(often, ["pivot", "gram"], "left").groupBy("pivot", "node", "component").agg(differ.alias("differ"), F.sum("often").alias("sum"))


def difference_prefixes(differing: DataFrame, percent: int) -> DataFrame:
    """An index entry for each of the rarest differences of a class from the centre of its pivot's group.

    The centre is the member with the fewest differences from all others. Classes that are similar
    to each other, but not both to the centre, differ from it alike in a number of n-grams, so a
    prefix of the differences is enough. ``few`` marks the one that meets classes with as many
    differences or more, ``many`` the one for those with as many or fewer. Every class ``similar`` to
    the centre has an entry ``at`` 0.
    """
    members = differing.groupBy("pivot").agg(F.count("*").alias("members"))
    apart = F.col("members") * F.size("differ") - 2 * F.coalesce("sum", F.lit(0))
    centres = differing.join(members, "pivot").groupBy("pivot", "members").agg(F.min_by(F.struct("node", "differ"), F.struct(apart, "node")).alias("centre"))
    both = differing.join(centres, "pivot").filter("node != centre.node")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {name: [np.zeros(0, kind)] for name, kind in (("gram", np.int64), ("at", np.int64), ("few", bool), ("many", bool), ("differ", np.int64), ("similar", bool))}
            rows, lists = [np.zeros(0, np.int64)], []
            for column in (batch.column("own"), batch.column("other")):
                lists.append((np.r_[0, np.cumsum(column.value_lengths())], *(c.to_numpy() for c in column.flatten().flatten())))
            sizes = zip(*(batch.column(c).to_pylist() for c in ("n", "m", "members")), strict=True)
            for row, (n, m, members) in enumerate(sizes):
                (often, grams), (centre_often, centre) = ((o[b[row] : b[row + 1]], g[b[row] : b[row + 1]]) for b, o, g in lists)
                own, only = ~np.isin(grams, centre), ~np.isin(centre, grams)
                often, grams = np.r_[often[own], members - centre_often[only]], np.r_[grams[own], centre[only]]
                grams, differ = grams[np.lexsort((grams, often))], len(grams)
                similar = differ * (100 + percent) <= (n + m) * (100 - percent)
                # what a similar class of each possible size differs by from this one, at most, and from the centre, at least
                others = np.arange(_least_overlap(n, percent), n * 100 // percent + 1)
                most, least = (n + others) * (100 - percent) // (100 + percent), np.abs(others - m)
                if similar:
                    least = np.maximum(least, (others + m) * (100 - percent) // (100 + percent) + 1)
                prefix = lambda other: differ + 1 - int(np.maximum((differ + other - most + 1) // 2, 1).min())
                few, many = prefix(np.maximum(least, differ)), prefix(np.maximum(least, differ - most))
                at = np.arange(min(differ, max(few, many, int(similar))))
                rows.append(np.full(len(at), row))
                for name, value in (("gram", grams[: len(at)]), ("at", at), ("few", at < few), ("many", at < many), ("differ", np.full(len(at), differ)), ("similar", np.full(len(at), similar))):
                    found[name].append(value)
            ids = batch.select(["pivot", "centre", "node", "component"]).take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([*ids.columns, *(pa.array(np.concatenate(v)) for v in found.values())], names=[*ids.schema.names, *found])

    node = "struct<n: bigint, signature: bigint>"
    schema = f"pivot {node}, centre {node}, node {node}, component {node}, gram long, at long, few boolean, many boolean, differ long, similar boolean"
    columns = ["pivot", F.col("centre.node").alias("centre"), "node", "component", "members", F.col("node.n").alias("n"), F.col("centre.node.n").alias("m")]
    return map_batches(both.select(*columns, F.col("differ").alias("own"), F.col("centre.differ").alias("other")), cut, schema)


def differing_alike(found: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes from different components that may be similar by their ``difference_prefixes``."""
    a, b = (found.filter(role).select("pivot", "gram", *(F.col(c).alias(f"{side}_{c}") for c in ("node", "component", "at", "differ", "similar"))) for role, side in (("few", "a"), ("many", "b")))
    sizes = F.col("a_node.n") + F.col("b_node.n")
    alike = F.ceil((F.col("a_differ") + F.col("b_differ") - F.floor(sizes * (100 - percent) / (100 + percent))) / 2)
    near = (F.col("a_node.n") * 100 >= F.col("b_node.n") * percent) & (F.col("b_node.n") * 100 >= F.col("a_node.n") * percent)
    first = (F.col("a_at") <= F.col("a_differ") - alike) & (F.col("b_at") <= F.col("b_differ") - alike)
    on = (a["pivot"] == b["pivot"]) & (a["gram"] == b["gram"]) & near & first
    on &= (F.col("a_differ") <= F.col("b_differ")) & (F.col("a_component") != F.col("b_component")) & ~(F.col("a_similar") & F.col("b_similar"))
    return a.join(b, on).select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b")).distinct()


def class_components(docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """Component of every class that is similar to another one."""
    entries = stored(second_prefixes(first_prefixes(docs, text, size, percent), percent))
    sets = stored(class_sets(docs, entries.select("node").distinct(), text, size))
    similar_size = (F.col("a.n") * 100 >= F.col("b.n") * percent) & (F.col("b.n") * 100 >= F.col("a.n") * percent)

    # every class with the most copied one for each n-gram, the pivot: no more pairs than index entries
    pivots = entries.groupBy("gram").agg(F.max(F.struct("core", "node", "needed")).alias("pivot"))
    tied = entries.join(pivots, "gram").select(F.col("node").alias("a"), F.col("pivot.node").alias("b"), F.least("needed", "pivot.needed").alias("needed"))
    tied = tied.filter((F.col("a") != F.col("b")) & similar_size).groupBy("a", "b").agg(F.count("*").alias("shared"), F.min("needed").alias("needed"))
    links = stored(verified(tied.filter("shared >= needed").select("a", "b"), sets, percent))

    # pairs from different components that share an n-gram: compared by how they differ from the centre of its pivot's group
    grouped = entries.join(connected(links), "node", "left").select("gram", "node", F.coalesce("component", "node").alias("component"))
    several = grouped.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high").select("gram")
    members = grouped.join(several, "gram").join(pivots.select("gram", F.col("pivot.node").alias("pivot")), "gram")
    found = stored(difference_prefixes(differences(members.select("node", "component", "pivot").distinct(), sets), percent))
    to_centres = found.filter("similar and at = 0").select(F.col("node").alias("a"), F.col("centre").alias("b"))
    return connected(links.unionByName(to_centres).unionByName(verified(differing_alike(found, percent), sets, percent)))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    Returns for every row its key, ``n_shingles`` (the size of its set), and ``component_id``, the
    least key that a chain of similar documents reaches. Words are split at ASCII white space
    and A-Z are lower-cased. Texts without words, null ones too, are alone. Rows that repeat a key
    count as documents of their own; other columns are ignored.
    """
    marked = stored(signatures(docs, key, text, size))
    classes = marked.filter("n_shingles > 0").groupBy(F.struct(F.col("n_shingles").alias("n"), "signature").alias("node")).agg(F.min(key).alias("_least"))
    classes = classes.join(class_components(docs, text, size, percent), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = classes.groupBy("component").agg(F.min("_least").alias("component_id"))
    classes = classes.join(least, "component").select("node.n", F.col("node.signature").alias("signature"), "component_id")
    found = marked.withColumnRenamed("n_shingles", "n").join(classes, ["n", "signature"], "left")
    return found.select(key, F.col("n").alias("n_shingles"), F.coalesce("component_id", key).alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group the one with the least key stays.

    A key may stand on several rows with different texts: each is a document of its own, so a text
    stays although another one with its key goes. Of rows that repeat both key and text one stays;
    a row with a null key always stays.
    """
    row = F.when(F.col(key).isNotNull(), F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("mark")))
    rows = near_duplicates(docs.select(row.alias("id"), F.col(text).alias("text")), size, percent, "id", "text").filter(F.col("id").isNotNull())
    doubtful = stored(rows.groupBy("id").agg(F.count("*").alias("often"), F.min("component_id").alias("least")).filter("often > 1 or least != id"))

    # Most texts are neither gone nor repeated. A bit array of fixed size tells so, and they stay where they are.
    at, bit = F.xxhash64("id").bitwiseAND(F.lit(DOUBT_WORDS - 1)).alias("at"), F.shiftrightunsigned(F.xxhash64("id"), 58).cast("int")
    bits = doubtful.select(at, F.expr("shiftleft(1L, int(shiftrightunsigned(xxhash64(id), 58)))").alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("bits"))
    held = docs.select(F.struct("*").alias("row"), row.alias("id")).withColumn("at", at).join(F.broadcast(bits), "at", "left")
    maybe = F.coalesce(F.getbit("bits", bit) == 1, F.lit(False)) & F.col("id").isNotNull()
    gone = doubtful.filter("least != id").select("id")
    left = held.filter(maybe).select("id", "row").join(gone, "id", "left_anti").dropDuplicates(["id"])
    return held.filter(~maybe).select("row").unionByName(left.select("row")).select(*[F.col("row")[c].alias(c) for c in docs.columns])


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-identical documents, of which a corpus needs one each."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), 4, 85)
