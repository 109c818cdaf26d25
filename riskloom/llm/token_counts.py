"""Token counts of documents without their token ids.

A text's token count is the sum over its pre-tokens (words, digits, runs of signs) of the
pieces that each one splits into. Every worker counts the pieces of a distinct pre-token
once, keeps the figure, and joins it to the pre-token frequencies of each document. The
join is done where the text lies: its rows (document, pre-token, frequency) would be larger
than the texts themselves, so they are never shuffled.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.textbytes import map_texts

NEWER_CAPITALS = "\ua7cb\ua7dc"  # the library lower-cases them, Python's older tables don't
KEPT_WORDS = 400_000  # counts that a worker remembers; a forgotten one is counted again


class PieceCounter:
    """Counts the tokens that a ``tokenizers`` file gives a text, word by word.

    The file must lower-case or keep the text, split it by one pattern and apply byte-level
    BPE; anything else raises ValueError, because a count per word would then be wrong.
    """

    def __init__(self, spec: str):
        import regex
        from tokenizers import Tokenizer, pre_tokenizers

        layout = json.loads(spec)
        steps = layout["normalizer"]["normalizers"]
        split, byte_level = layout["pre_tokenizer"]["pretokenizers"]
        if (
            {s["type"] for s in steps} - {"NFC", "Replace", "Lowercase"}
            or any(s["type"] == "Replace" and (s["pattern"], s["content"]) != ({"Regex": r"\s+"}, " ") for s in steps)
            or split["behavior"] != "Removed"
            or not split["invert"]
            or byte_level["type"] != "ByteLevel"
            or byte_level["add_prefix_space"]
            or any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in layout["added_tokens"])
        ):
            raise ValueError("the tokenizer's normaliser or splitter can't be applied word by word")
        self.lower = any(s["type"] == "Lowercase" for s in steps)
        self.words = regex.compile(split["pattern"]["Regex"])
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in layout["added_tokens"]) or r"(?!)")
        tokenizer = Tokenizer.from_str(spec)
        self.model, self.normalizer = tokenizer.model, tokenizer.normalizer
        self.newer = regex.compile(f"[{NEWER_CAPITALS}]")
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, int] = {}

    def pieces(self, word: str) -> int:
        """Tokens of one pre-token."""
        shown = word if word.isascii() and word.isprintable() else self.as_bytes.pre_tokenize_str(word)[0][0]
        return len(self.model.tokenize(shown))

    def count(self, text: str) -> int:
        """Tokens of a text; a special token written out in it counts as one."""
        total = 0
        if "<" in text or not text.isascii():
            total = len(self.special.findall(text))
            parts = self.special.split(text) if total else [text]
        else:
            parts = [text]
        known = self.known
        for part in parts:
            if not part.isascii() and self.newer.search(part):
                part = self.normalizer.normalize_str(part)
            part = unicodedata.normalize("NFC", part)
            if self.lower:
                part = part.replace("Σ", "σ").lower()  # the library lower-cases letter by letter
            for word, often in Counter(self.words.findall(part)).items():
                pieces = known.get(word)
                if pieces is None:
                    if len(known) >= KEPT_WORDS:
                        known.clear()
                    pieces = known[word] = self.pieces(word)
                total += often * pieces
        return total


@lru_cache(maxsize=2)
def piece_counter(spec: str) -> PieceCounter:
    """One counter per worker process, so its word counts outlive a task."""
    return PieceCounter(spec)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has over ``limit`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that the driver can read. Null and
    empty texts have 0 bytes and 0 tokens. Repeated keys give a row each; other columns of
    ``docs`` are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    key_type = docs.schema[key].dataType.simpleString()

    def each(part: pa.RecordBatch) -> pa.RecordBatch:
        counter = piece_counter(spec.value)
        texts = pc.fill_null(part.column(1), "")
        tokens = [counter.count(t) for t in texts.to_pylist()]
        return pa.RecordBatch.from_arrays(
            [part.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
            names=[key, "n_bytes", "n_tokens", "over_limit"],
        )

    return map_texts(docs.select(key, text), text, f"`{key}` {key_type}, n_bytes long, n_tokens long, over_limit boolean", each)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents exceed a context window of 2,048 tokens."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2048)
