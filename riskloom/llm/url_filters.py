"""URL rules judged by a cascade of Bloom filters, without a join.

A rule names a host, with its subdomains, and a path prefix; the longest rule that fits a URL
decides. Every URL yields the few keys under which a rule could list it. The first filter
encodes the listed keys; the second those keys of the corpus that the first one wrongly
accepts; the third the listed keys that the second one wrongly accepts, and so on until no
error is left. Over the keys of the corpus the cascade is therefore exact, at a few bits for
each rule, and it is all that the workers need to hold.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.textbytes import mix

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` is allow or block; ``path`` is empty or begins with a slash."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def key(self) -> str:
        return self.host + self.path


SITE_RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]


class BloomFilter:
    """A bit array over pairs of 64-bit hashes; ``level`` makes its errors independent of other levels'."""

    def __init__(self, keys: np.ndarray, error: float, level: int):
        self.size = max(64, math.ceil(-len(keys) * math.log(error) / math.log(2) ** 2))
        self.probes, self.level = max(1, round(-math.log2(error))), level
        self.bits = np.zeros(self.size // 8 + 1, np.uint8)
        at = self._places(keys)
        np.bitwise_or.at(self.bits, at >> 3, np.left_shift(1, at & 7).astype(np.uint8))

    def _places(self, keys: np.ndarray) -> np.ndarray:
        salt = np.uint64(self.level * 2 + 1)
        first, step = mix(keys[:, 0] * salt + salt), mix(keys[:, 1] + salt) | np.uint64(1)
        tries = np.arange(self.probes, dtype=np.uint64)
        return ((first[:, None] + tries * step[:, None]) % np.uint64(self.size)).astype(np.int64)

    def accepts(self, keys: np.ndarray) -> np.ndarray:
        at = self._places(keys)
        return (self.bits[at >> 3] >> (at & 7) & 1).all(axis=1)


class FilterCascade:
    """Exact membership in ``listed`` for all keys that were in ``listed`` or given as ``wrong``.

    ``first`` is the filter of the listed keys, ``wrong`` all other keys that it accepts.
    """

    def __init__(self, first: BloomFilter, listed: np.ndarray, wrong: np.ndarray):
        self.levels, inside, outside = [first], listed, wrong
        while len(outside):
            self.levels.append(BloomFilter(outside, 0.5, len(self.levels)))
            inside, outside = outside, inside[self.levels[-1].accepts(inside)]

    def has(self, keys: np.ndarray) -> np.ndarray:
        """A key is listed if an odd number of levels accepts it before one refuses."""
        listed, open_ = np.zeros(len(keys), bool), np.arange(len(keys))
        for level in self.levels:
            open_ = open_[level.accepts(keys[open_])]
            listed[open_] = ~listed[open_]
        return listed


def hashes(keys: Column) -> list[Column]:
    """The two hashes by which the filters know a key."""
    return [F.xxhash64(keys), F.xxhash64(F.lit("second"), keys)]


def url_keys(pages: DataFrame, lengths: list[int], key: str, url: str) -> DataFrame:
    """Host and path of every URL, and the keys of all rules that could fit it, longest first.

    ``lengths`` are those of the rules' paths. A longer host goes first where keys are equally long.
    """
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    parts = pages.select(key, F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path"))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length("path"))
    both = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda n: F.struct(
        (F.length(h) + n).alias("length"), F.length(h).alias("host_length"), F.concat(h, F.substring(F.col("path"), F.lit(1), n)).alias("key"),
    ))))
    keys = F.sort_array(both, asc=False)["key"]
    return parts.withColumn("keys", F.when(F.col("host") != "", keys).otherwise(F.array().cast("array<string>")))


def _pairs(first: pa.Array, second: pa.Array) -> np.ndarray:
    return np.stack([np.asarray(first).view(np.uint64), np.asarray(second).view(np.uint64)], axis=1)


def build_cascade(universe: DataFrame, rules: list[UrlRule]) -> FilterCascade:
    """Cascade of the rules' keys over ``universe``, a column ``keys`` of key lists.

    The first filter is sized so that it wrongly accepts about as many keys as there are rules;
    only these come to the driver.
    """
    spark = universe.sparkSession
    listed_keys = spark.createDataFrame([(r.key,) for r in rules], "key string").select(*hashes(F.col("key"))).toArrow()
    listed = _pairs(*(c.combine_chunks() for c in listed_keys.columns))
    keys = universe.select(F.explode("keys").alias("key")).select(*[h.alias(n) for h, n in zip(hashes(F.col("key")), ("first", "second"), strict=True)])
    total = keys.agg(F.approx_count_distinct("first")).first()[0]
    level = spark.sparkContext.broadcast(BloomFilter(listed, min(0.5, max(len(rules), 1) / (math.sqrt(2) * max(total, 1))), 0))

    def accepted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(level.value.accepts(_pairs(*batch.columns))))

    passed = keys.mapInArrow(accepted, "first long, second long").distinct().toArrow()
    passed = _pairs(*(c.combine_chunks() for c in passed.columns))
    known = set(map(tuple, listed.tolist()))
    return FilterCascade(level.value, listed, passed[[tuple(p) not in known for p in passed.tolist()]])


def judge_urls(pages: DataFrame, rules: list[UrlRule], otherwise: str = "allow", key: str = "page_id", url: str = "url") -> DataFrame:
    """Host, path, deciding rule and verdict of every URL.

    The host is what follows the first ``://``, the path what follows the host; both are empty for null
    and for text without ``://``. Where no rule fits, ``rule`` is null and the verdict is
    ``otherwise``. Two rules for one key must agree, else ValueError. Repeated keys of pages
    give a row each; other columns are ignored.
    """
    if len({r.key for r in rules}) < len({(r.key, r.verdict) for r in rules}):
        raise ValueError("two rules of one key have different verdicts")
    if any(r.verdict not in ("allow", "block") or not r.host or r.path[:1] not in ("", "/") for r in rules):
        raise ValueError("a rule needs a verdict, a host and a path that is empty or begins with a slash")
    rules = sorted(set(rules), key=lambda r: r.key)
    keyed = url_keys(pages, sorted({len(r.path) for r in rules}), key, url)
    cascades = pages.sparkSession.sparkContext.broadcast({v: build_cascade(keyed, own) for v in ("allow", "block") if (own := [r for r in rules if r.verdict == v])})

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, first, second = batch.columns[3:]
            names, pairs = keys.flatten(), _pairs(first.flatten(), second.flatten())
            row = np.repeat(np.arange(batch.num_rows), np.diff(keys.offsets.to_numpy()))
            best, verdict = np.full(batch.num_rows, len(names)), np.full(batch.num_rows, otherwise, object)
            for name, cascade in cascades.value.items():
                found = np.flatnonzero(cascade.has(pairs))
                place = np.full(batch.num_rows, len(names))
                np.minimum.at(place, row[found], found)
                verdict[place < best] = name
                best = np.minimum(best, place)
            rule = names.take(pa.array(best, mask=best == len(names)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], rule, pa.array(verdict, pa.string())], names=[key, "host", "path", "rule", "verdict"])

    first, second = F.transform("keys", lambda k: hashes(k)[0]), F.transform("keys", lambda k: hashes(k)[1])
    return keyed.select(key, "host", "path", "keys", first.alias("first"), second.alias("second")).mapInArrow(
        judged, f"`{key}` {pages.schema[key].dataType.simpleString()}, host string, path string, rule string, verdict string"
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which crawled pages the site rules admit to the corpus."""
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"), SITE_RULES)
