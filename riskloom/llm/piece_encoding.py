"""SentencePiece BPE in vectorised merge rounds, and its decoding.

All distinct words of a slice of texts are encoded together. They lie end to end in one
array of symbols; a round finds the best pair of each word (lowest rank, leftmost on a
tie), merges these pairs all at once and compacts the array. Words without a mergeable pair
leave it, and the rounds end when none is left. A word is a run of spaces and what follows up to
the next space, which no piece of a supported model crosses.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.textbytes import flat, gather, map_texts, prefix_hash, span_hash, strings

SPACE = "▁"  # how the model writes a space
NO_RANK = np.int64(1 << 40)
LONG_WORD = 200  # symbols; longer words are merged one by one from a queue, in the same order

_NORMAL, _CONTROL, _BYTE = 1, 3, 6


class PieceModel:
    """The tables of a SentencePiece BPE model with byte fallback and no text normalisation.

    Raises ValueError for models whose rules these tables can't state.
    """

    def __init__(self, content: bytes):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(content)
        rules, pieces = model.normalizer_spec, model.pieces
        spaces = {p.piece for p in pieces if p.type == _NORMAL and len(p.piece) > 1 and not p.piece.strip(SPACE)}
        if (
            model.trainer_spec.model_type != 2
            or not model.trainer_spec.byte_fallback
            or rules.precompiled_charsmap
            or not rules.add_dummy_prefix
            or rules.remove_extra_whitespaces
            or {p.type for p in pieces} - {_NORMAL, 2, _CONTROL, _BYTE}
            or any(SPACE in p.piece[1:] and p.piece not in spaces for p in pieces)
        ):
            raise ValueError("only BPE models with byte fallback, a leading space and no normalisation are supported")
        self.end_id = next(i for i, p in enumerate(pieces) if p.piece == "</s>")
        self.byte_id = np.zeros(256, np.int64)
        shown = []
        for i, p in enumerate(pieces):
            if p.type == _BYTE:
                self.byte_id[int(p.piece[1:-1], 16)] = i
                shown.append(bytes([int(p.piece[1:-1], 16)]))
            else:
                shown.append(p.piece.replace(SPACE, " ").encode() if p.type == _NORMAL else b"")
        self.shown = _table(shown)
        self.digits = _table([b"%d " % i for i in range(len(pieces))])

        ids = {p.piece: i for i, p in enumerate(pieces) if p.type == _NORMAL}
        symbols = dict(ids)  # letters that only occur inside longer pieces get numbers after the pieces
        for piece in ids:
            for letter in piece:
                symbols.setdefault(letter, len(pieces) + len(symbols))
        self.letter = np.full(0x110000, -1, np.int64)
        for piece, i in symbols.items():
            if len(piece) == 1:
                self.letter[ord(piece)] = i
        self.spare_letters = {i: ord(p) for p, i in symbols.items() if i >= len(pieces)}
        self.pieces = len(pieces)
        order = sorted((p for p in ids if len(p) > 1 and p not in spaces), key=lambda p: (-pieces[ids[p]].score, p))
        scores = [pieces[ids[p]].score for p in order]
        if len(set(scores)) < len(scores) or (spaces and scores and max(pieces[ids[p]].score for p in spaces) >= scores[-1]):
            raise ValueError("the ranks of the model's merges must differ, and merges of spaces must come last")
        pairs = {}
        for rank, piece in enumerate(order):
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = (rank, ids[piece])
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        found = [pairs[k] for k in self.pair_keys.tolist()]
        self.pair_rank = np.array([r for r, _ in found], np.int64)
        self.rank_id = np.array([ids[p] for p in order], np.int64)
        self.space_pieces = {len(p): (-pieces[ids[p]].score, ids[p]) for p in spaces}
        self.space_runs = lru_cache(maxsize=4096)(self._space_run)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of merging the two symbols, NO_RANK if no piece spells them together."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_rank[at], NO_RANK)

    def _queue(self, symbols: list[int], merge) -> list[int]:
        """Merge the best pair, leftmost on a tie, until none is left; ``merge`` gives (rank, symbol) or None."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        heap: list[tuple] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(symbols) and (found := merge(symbols[i], symbols[after[i]])):
                heapq.heappush(heap, (found[0], i, after[i], symbols[i], symbols[after[i]], found[1]))

        for i in range(len(symbols) - 1):
            offer(i)
        while heap:
            _, i, j, left, right, made = heapq.heappop(heap)
            if symbols[i] != left or after[i] != j or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = made, None, after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s is not None]

    def _space_run(self, length: int) -> list[int]:
        """Pieces of a run of spaces that no word has taken."""
        merge = lambda a, b: (self.space_pieces[a + b][0], a + b) if a + b in self.space_pieces else None
        one = int(self.letter[ord(SPACE)])
        return [one if n == 1 else self.space_pieces[n][1] for n in self._queue([1] * length, merge)]

    def merge_words(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words, given with each symbol's word number in order.

        Returns the symbols that remain and their word numbers."""
        count = np.bincount(word, minlength=int(word[-1]) + 1 if len(word) else 0)
        done_symbols, done_words = [], []
        for w in np.flatnonzero(count > LONG_WORD):
            low, high = np.searchsorted(word, [w, w + 1])
            left = self._queue(symbols[low:high].tolist(), lambda a, b: self.pairs.get(a << 32 | b) if min(a, b) >= 0 else None)
            done_symbols.append(np.array(left, np.int64))
            done_words.append(np.full(len(left), w))
        short = count[word] <= LONG_WORD
        symbols, word = symbols[short], word[short]
        rank = np.full(len(symbols), NO_RANK)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self.ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            best = np.minimum.reduceat(rank * 256 + (np.arange(len(word)) - np.repeat(starts, sizes)), starts)
            live = best < NO_RANK * 256
            if not live.all():
                out = np.repeat(~live, sizes)
                done_symbols.append(symbols[out])
                done_words.append(word[out])
                symbols, word, rank = symbols[~out], word[~out], rank[~out]
                sizes, best = sizes[live], best[live]
                starts = np.cumsum(sizes) - sizes
                if not len(symbols):
                    break
            at = starts + (best & 255)  # the left symbol of each word's best pair
            symbols[at] = self.rank_id[best >> 8]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            at = at - np.arange(len(at))
            for left in (at[(at > 0)] - 1, at):
                left = left[left < len(word) - 1]
                same = word[left] == word[left + 1]
                rank[left] = NO_RANK
                rank[left[same]] = self.ranks(symbols[left[same]], symbols[left[same] + 1])
            rank[-1] = NO_RANK
        if not done_symbols:
            return symbols, word
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def word_ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words and the offsets of each word's ids. Words are written with spaces."""
        letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
        letters[letters == 32] = ord(SPACE)
        word = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        symbols = self.letter[letters]
        symbols = np.where(symbols < 0, -2 - letters, symbols)  # unknown letters never merge
        symbols, word = self.merge_words(symbols, word)
        one = int(self.letter[ord(SPACE)])
        single = symbols == one
        if (single[1:] & single[:-1] & (word[1:] == word[:-1])).any():
            symbols, word = self._merge_spaces(symbols, word, single)
        unknown = (symbols < 0) | (symbols >= self.pieces)
        spelled = np.flatnonzero(unknown)
        if len(spelled):
            parts = [[int(self.byte_id[b]) for b in chr(-2 - s if s < 0 else self.spare_letters[s]).encode()] for s in symbols[spelled].tolist()]
            sizes = np.ones(len(symbols), np.int64)
            sizes[spelled] = [len(p) for p in parts]
            inside = np.repeat(unknown, sizes)
            symbols, word = np.repeat(symbols, sizes), np.repeat(word, sizes)
            symbols[inside] = [i for p in parts for i in p]
        return symbols, np.searchsorted(word, np.arange(len(texts) + 1))

    def _merge_spaces(self, symbols: np.ndarray, word: np.ndarray, single: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace runs of spaces that the merges of letters have left."""
        group = np.cumsum(np.r_[True, (word[1:] != word[:-1]) | ~(single[1:] & single[:-1])]) - 1
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        sizes = np.diff(np.r_[first, len(symbols)])
        runs = [self.space_runs(n) if n > 1 else [s] for n, s in zip(sizes.tolist(), symbols[first].tolist(), strict=True)]
        return np.array([i for r in runs for i in r], np.int64), np.repeat(word[first], [len(r) for r in runs])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts with an end id each, and the n + 1 offsets of the texts in them."""
        texts = pc.fill_null(texts, "")
        filled = pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0
        texts = pc.if_else(pa.array(filled), pc.binary_join_element_wise("", pc.replace_substring(texts, SPACE, " "), " "), texts)
        data, offsets = flat(texts)
        space = data == 32
        new = np.zeros(len(data) + 1, bool)
        new[1:-1] = space[1:] & ~space[:-1]
        new[offsets] = True
        starts = np.flatnonzero(new[:-1])
        ends = np.r_[starts[1:], len(data)][: len(starts)]
        hashes = span_hash(prefix_hash(data), starts, ends)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        distinct = strings(*gather(data, np.r_[starts, len(data)], first)).to_pylist() if len(first) else []
        ids, id_offsets = self.word_ids(distinct) if distinct else (np.zeros(0, np.int64), np.zeros(1, np.int64))
        ids, id_offsets = np.r_[ids, self.end_id], np.r_[id_offsets, len(ids) + 1]
        text_words = np.searchsorted(starts, offsets)
        picks = np.insert(which, text_words[1:], len(id_offsets) - 2)
        found, ends = gather(ids, id_offsets, picks)
        return found, ends[text_words + np.arange(len(text_words))]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Flat UTF-8 bytes and offsets of the texts that the ids spell."""
        data, ends = gather(*self.shown, ids)
        ends = ends[offsets]
        filled = ends[1:] > ends[:-1]
        keep = np.ones(len(data), bool)
        keep[ends[:-1][filled]] = False  # the space that encoding put in front
        return data[keep], ends - np.r_[0, np.cumsum(filled)]


def _table(entries: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(entries), np.uint8), np.cumsum([0, *map(len, entries)])


@lru_cache(maxsize=2)
def piece_model(content: bytes) -> PieceModel:
    """One set of tables per worker process."""
    return PieceModel(content)


def encode_texts(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids (with an end id) of every text, and the text decoded from them.

    ``model`` is the path of a SentencePiece model that the driver can read. Null and empty
    texts have the end id alone. Repeated keys give a row each; other columns are ignored.
    """
    return _mapped(docs, model, key, text, "ids array<int>, decoded string", lambda ids, offsets, data, ends, _: [
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())), strings(data, ends),
    ])


def encoding_digests(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of ids of every text, with SHA-256 digests of the ids (decimal, joined by a space)
    and of the decoded text. Odd rows count as in ``encode_texts``."""

    def digests(ids: np.ndarray, offsets: np.ndarray, data: np.ndarray, ends: np.ndarray, tables: PieceModel) -> list[pa.Array]:
        shown, places = gather(*tables.digits, ids)
        places = places[offsets]
        sha = lambda flat_bytes, low, high: hashlib.sha256(memoryview(flat_bytes)[low:high]).hexdigest()
        return [
            pa.array(np.diff(offsets), pa.int64()),
            pa.array([sha(shown, a, b - 1) for a, b in zip(places[:-1].tolist(), places[1:].tolist(), strict=True)], pa.string()),
            pa.array([sha(data, a, b) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.string()),
        ]

    return _mapped(docs, model, key, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _mapped(docs: DataFrame, model: str, key: str, text: str, columns: str, made) -> DataFrame:
    with open(model, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [c.split()[0] for c in columns.split(", ")]

    def each(part: pa.RecordBatch) -> pa.RecordBatch:
        tables = piece_model(content.value)
        ids, offsets = tables.encode(part.column(1))
        return pa.RecordBatch.from_arrays([part.column(0), *made(ids, offsets, *tables.decode(ids, offsets), tables)], names=[key, *names])

    return map_texts(docs.select(key, text), text, f"`{key}` {docs.schema[key].dataType.simpleString()}, {columns}", each, 1 << 20)


def document_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests by which stored token files of the corpus can be checked against its texts."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return encoding_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
