"""Counts per word must equal what the tokenizer library gives the whole text."""

import os

import pytest

from riskloom.llm.token_counts import PieceCounter, count_tokens, document_token_counts


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))


ODD = [
    None, "", " ", "\n\t", "I'm they'LL don't ' s 're", "a<|endoftext|>b <|startoftext|><|endoftext|>", "<|EndOfText|> <|endoftext", "ΣΑΣ ΌΣ.",
    "İstanbul ŉ ß ẞ ǅ", "é ộ", "日本語 テスト 한국어", "1234 ١٢٣ ½ Ⅷ", "👍🏽👨‍👩‍👧 ok", "x" * 5000, "  \x85\x1c\x1f​﻿", "a\x00b", "''''s's",
]


def test_equals_library(spark, library, tokenizer_dir):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)] + [(0, "twice", "x")], "doc_id long, text string, n_tokens string")
    found = sorted(tuple(r) for r in count_tokens(rows, os.path.join(tokenizer_dir, "word_bpe_49k.json"), 4).collect())
    want = [len(library.encode(t or "", add_special_tokens=False)) for t in ODD]
    assert found == sorted([(i, len((t or "").encode()), n, n > 4) for i, (t, n) in enumerate(zip(ODD, want, strict=True))] + [(0, 5, 1, False)])


def test_every_letter(library, tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        counter = PieceCounter(file.read())
    letters = [chr(i) for i in range(0x30000) if not 0xD800 <= i < 0xE000]
    texts = [f"a{x}b1{x}{x}" for x in letters]
    whole = [len(e) for e in library.encode_batch(texts, add_special_tokens=False)]
    different = [hex(ord(x)) for x, t, n in zip(letters, texts, whole, strict=True) if counter.count(t) != n]
    assert different == []


def test_table(spark, smoke_dir, documents, library):
    found = {r.doc_id: r.n_tokens for r in document_token_counts(spark, smoke_dir).collect()}
    assert found == {k: len(library.encode(t, add_special_tokens=False)) for k, t in documents.items()}


def test_empty_table(spark, tokenizer_dir):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(rows, os.path.join(tokenizer_dir, "word_bpe_49k.json"), 4).count() == 0
