"""Benchmark decontamination: find passages of test items inside training texts.

A generalised suffix automaton holds every passage of the normalised items. A text's words
are streamed through it; at each word the automaton knows the longest passage of any item
that ends there. Wherever that reaches ``window`` words, or a whole shorter item, the words
are hit. Words whose neighbours never stand together in an item can't be part of a hit, so
whole arrays of hashes rule out nearly all of a text before the automaton reads the rest.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.textbytes import LOWER, flat, map_batches, map_texts, prefix_hash, slices, span_hash, strings, words

#: Bytes of a word: digits, lower-case letters (after lower-casing) and all that isn't ASCII.
WORD_BYTES = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
ITEM_BYTES = 64 << 20  # most bytes of all test items; they are held in every worker


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    data, offsets = flat(texts)
    starts, ends, bounds = words(LOWER[data], offsets, WORD_BYTES)
    return span_hash(prefix_hash(LOWER[data]), starts, ends), bounds, starts, ends, data, offsets


class PassageIndex:
    """Suffix automaton over the words of all items, with the items that own each passage."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.window = window
        whole = pa.RecordBatch.from_arrays([pa.array([t for _, t in items], pa.large_string())], names=["text"])
        parts = [_hashed_words(part.column(0))[:2] for part in slices([whole], 0)] or [(np.zeros(0, np.uint64), np.zeros(1, np.int64))]
        hashes, bounds = np.concatenate([h for h, _ in parts]), np.r_[0, np.cumsum(np.concatenate([np.diff(b) for _, b in parts]))]
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        texts = [array("i", numbers[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        # Most states have one word that leads on. It stands in flat arrays; only further words need a dict.
        self.length, self.link, self.word, self.to = array("i", [0]), array("i", [-1]), array("i", [-1]), array("i", [-1])
        self.more: dict[int, dict[int, int]] = {}
        for text in {t.tobytes(): t for t in texts}.values():
            last = 0
            for word in text:
                last = self._extend(last, word)
        self.names = [name for name, _ in items]
        states, owners = array("i"), array("i")  # the state of each window, and the item that has it
        self.whole: dict[int, int] = {}  # sizes of whole shorter items, by their state
        for item, text in enumerate(texts):
            state = 0
            for i, word in enumerate(text):
                state = self._after(state, word)
                if i + 1 >= window:
                    states.append(self._suffix(state, window))
                    owners.append(item)
            if 0 < len(text) < window:
                states.append(self._suffix(state, len(text)))
                owners.append(item)
                self.whole[states[-1]] = len(text)
        order = np.argsort(states, kind="stable")
        self.states, self.owners = np.array(states, np.int32)[order], np.array(owners, np.int32)[order]
        self.least = min([min(len(t), window) for t in texts if t], default=0)
        inner = np.setdiff1d(np.arange(1, len(numbers)), bounds)  # words with one before them in their item
        self.neighbours = np.unique(numbers[inner - 1].astype(np.int64) << 32 | numbers[inner])

    def _after(self, state: int, word: int) -> int:
        """The state that a word leads to, or -1."""
        if self.word[state] == word:
            return self.to[state]
        more = self.more.get(state)
        return more.get(word, -1) if more else -1

    def _lead(self, state: int, word: int, to: int) -> None:
        if self.word[state] in (-1, word):
            self.word[state], self.to[state] = word, to
        else:
            self.more.setdefault(state, {})[word] = to

    def _new(self, length: int, link: int) -> int:
        self.length.append(length)
        self.link.append(link)
        self.word.append(-1)
        self.to.append(-1)
        return len(self.length) - 1

    def _extend(self, last: int, word: int) -> int:
        """Add a word after the state ``last``; returns the state of the longer text."""
        length, link = self.length, self.link
        there = self._after(last, word)
        if there != -1:
            return there if length[there] == length[last] + 1 else self._split(last, word, there)
        new, state = self._new(length[last] + 1, 0), last
        while state != -1 and (there := self._after(state, word)) == -1:
            self._lead(state, word, new)
            state = link[state]
        if state != -1:
            link[new] = there if length[there] == length[state] + 1 else self._split(state, word, there)
        return new

    def _split(self, state: int, word: int, there: int) -> int:
        """Give the shorter passages of the state ``there`` a state of their own."""
        copy = self._new(self.length[state] + 1, self.link[there])
        self.word[copy], self.to[copy] = self.word[there], self.to[there]
        if there in self.more:
            self.more[copy] = dict(self.more[there])
        self.link[there] = copy
        while state != -1 and self._after(state, word) == there:
            self._lead(state, word, copy)
            state = self.link[state]
        return copy

    def _suffix(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a passage."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _stream(self, run: list[int], hit: np.ndarray, found: set[str]) -> None:
        """Mark in ``hit`` the words of a run that items cover, and collect the items."""
        state = matched = 0
        reached = set()
        for i, word in enumerate(run):
            while (after := self._after(state, word)) == -1 and state:
                state = self.link[state]
                matched = self.length[state]
            if after != -1:
                state, matched = after, matched + 1
            if matched >= self.window:
                hit[i + 1 - self.window : i + 1] = True
                reached.add(self._suffix(state, self.window))
            if self.whole:
                shorter = state
                while shorter > 0:
                    size = self.whole.get(shorter, 0)
                    if 0 < size <= matched:
                        hit[i + 1 - size : i + 1] = True
                        reached.add(shorter)
                    shorter = self.link[shorter]
        for state in reached:
            first, last = np.searchsorted(self.states, (state, state + 1))
            found.update(name for owner in self.owners[first:last] if (name := self.names[owner]) is not None)

    def search(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[set[str]]]:
        """Which words are hit, and the items found in each text."""
        hit, found = np.zeros(len(hashes), bool), [set() for _ in range(len(bounds) - 1)]
        if not len(hashes) or not len(self.vocabulary):
            return hit, found
        number = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[number] == hashes
        joined = np.zeros(len(hashes), bool)  # to the word before
        pairs = np.flatnonzero(known[1:] & known[:-1]) + 1
        joined[pairs] = np.isin(number[pairs - 1] << 32 | number[pairs], self.neighbours)
        joined[bounds[:-1][bounds[:-1] < len(hashes)]] = False
        starts = np.flatnonzero(~joined)
        ends = np.r_[starts[1:], len(hashes)]
        worth = (ends - starts >= self.least) & known[starts]
        starts, ends = starts[worth], ends[worth]
        owner = np.searchsorted(bounds, starts, "right") - 1
        for a, b, text in zip(starts.tolist(), ends.tolist(), owner.tolist(), strict=True):
            self._stream(number[a:b].tolist(), hit[a:b], found[text])
        return hit, found


def passage_index(items: DataFrame, window: int, key: str = "item_id", text: str = "text") -> PassageIndex:
    """Index the test items, which every worker will hold; ValueError if they exceed ``ITEM_BYTES``."""
    size = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    if size > ITEM_BYTES:
        raise ValueError(f"the test items have {size} bytes; up to {ITEM_BYTES} can be held in memory, so pass them in parts")
    return PassageIndex([tuple(r) for r in items.select(F.col(key).cast("string"), text).distinct().collect()], window)


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its words, the words that test items cover, and the items found in it.

    A hit is any run of ``window`` words of an item, or a whole item of fewer words. Null and
    empty texts have no words; items without words hit nothing; an item with a null id hits
    but isn't named. Repeated keys give a row each; other columns are ignored.
    """
    index = docs.sparkSession.sparkContext.broadcast(passage_index(items, window))

    def each(part: pa.RecordBatch) -> pa.RecordBatch:
        hashes, bounds, *_ = _hashed_words(part.column(1))
        hit, found = index.value.search(hashes, bounds)
        hits = np.diff(np.r_[0, np.cumsum(hit)][bounds])
        names = [sorted(f) for f in found]
        return pa.RecordBatch.from_arrays(
            [
                part.column(0), pa.array(np.diff(bounds), pa.int64()), pa.array(hits, pa.int64()), pa.array([len(n) for n in names], pa.int64()),
                pa.array([hashlib.sha256(",".join(n).encode()).hexdigest() for n in names], pa.string()), pa.array(hits > 0), pa.array(names, pa.list_(pa.string())),
            ],
            names=[key, "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "items"],
        )

    columns = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, items array<string>"
    return map_texts(docs.select(key, text), text, f"`{key}` {docs.schema[key].dataType.simpleString()}, {columns}", each)


def remove_passages(docs: DataFrame, items: DataFrame, window: int = 10, coverage: float = 0.5, text: str = "text") -> DataFrame:
    """The documents with every hit passage cut from its text, all columns kept.

    A document of which items cover over ``coverage`` of the words is dropped whole. Texts
    without a hit, null ones too, stay as they are.
    """
    index = docs.sparkSession.sparkContext.broadcast(passage_index(items, window))
    place = docs.columns.index(text)

    def cleaned(part: pa.RecordBatch) -> pa.RecordBatch:
        hashes, bounds, starts, ends, data, offsets = _hashed_words(part.column(place))
        hit, _ = index.value.search(hashes, bounds)
        if not hit.any():
            return part
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        cut = np.zeros(len(data) + 1, np.int64)
        np.add.at(cut, starts[hit], 1)
        np.add.at(cut, ends[hit], -1)
        between = np.flatnonzero(hit[1:] & hit[:-1] & (owner[1:] == owner[:-1]))  # what separates two hit words goes too
        np.add.at(cut, ends[between], 1)
        np.add.at(cut, starts[between + 1], -1)
        kept = np.cumsum(cut[:-1]) == 0
        places = np.r_[0, np.cumsum(kept)][offsets]
        hits = np.bincount(owner, hit, len(offsets) - 1)
        column = strings(data[kept], places)
        column = pa.array([new if h else old for new, old, h in zip(column, part.column(place), hits, strict=True)], pa.string()) if part.column(place).null_count else column
        part = part.set_column(place, part.schema.field(place).with_type(pa.string()), column)
        return part.filter(pa.array(hits <= coverage * np.diff(bounds)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, place):
            yield cleaned(part)

    return map_batches(docs, run, docs.schema)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    found = find_passages(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.drop("items")
