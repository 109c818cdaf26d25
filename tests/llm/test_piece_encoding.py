"""Ids and decoded texts must equal those of the SentencePiece library."""

import hashlib
import os
import random

import pyarrow as pa
import pytest

from riskloom.llm.piece_encoding import PieceModel, _mapped, document_encodings, encode_texts


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def pairs(texts, model):
    ids, offsets = model.encode(pa.array(texts, pa.string()))
    data, ends = model.decode(ids, offsets)
    return [(ids[a:b].tolist(), bytes(data[c:d]).decode()) for a, b, c, d in zip(offsets[:-1], offsets[1:], ends[:-1], ends[1:], strict=True)]


ODD = [
    "", " ", "  ", "   a", "a  b   c    d", " " * 37 + "x" + " " * 70, "\n\n\t x", "▁", "▁▁a▁b", "<s>a</s>", "<0x41>", "é", "é", "👍🏽👨‍👩‍👧 ok",
    "日本語テスト", "𓀀𓀁", "a\x00b", "thethethethe", "nonononono ananana", "x" * 900, "=" * 333, "ab" * 400 + " c", "The quick brown fox.", " 　  ", "---- ----",
]


def test_odd_texts(path, library):
    with open(path, "rb") as file:
        model = PieceModel(file.read())
    want = [(library.encode(t, add_eos=True), library.decode(library.encode(t, add_eos=True))) for t in ODD]
    assert pairs(ODD, model) == want


def test_random_texts(path, library):
    with open(path, "rb") as file:
        model = PieceModel(file.read())
    draw = random.Random(5)
    texts = ["".join(draw.choice(["a", "e", "t", "h", "n", "s", " ", "  ", "th", "é", "ж", "の", "1", ".", "\n", "S"]) for _ in range(draw.randint(0, 400))) for _ in range(1500)]
    assert pairs(texts, model) == [(i, library.decode(i)) for i in (library.encode(t, add_eos=True) for t in texts)]


def test_rows(spark, path, library):
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "a b", "z"), (3, "a b", "z")], "doc_id long, text string, ids string")
    found = sorted((r.doc_id, r.ids, r.decoded) for r in encode_texts(rows, path).collect())
    assert found == [(1, [2], ""), (2, [2], ""), *[(3, library.encode("a b", add_eos=True), "a b")] * 2]
    assert encode_texts(rows.limit(0), path).count() == 0


def test_table(spark, smoke_dir, documents, library):
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    want = {}
    for key, text in documents.items():
        ids = library.encode(text, add_eos=True)
        want[key] = (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))
    assert {r[0]: tuple(r)[1:] for r in document_encodings(spark, smoke_dir).collect()} == want


def test_a_worker_encodes_little_text_at_once(spark, path):
    docs = spark.range(0, 300, 1, 1).selectExpr("id AS doc_id", "repeat('some words ', 1000) AS text")
    rows = _mapped(docs, path, "doc_id", "text", "at_once long", lambda ids, offsets, data, ends, _: [pa.array([len(data)] * (len(offsets) - 1), pa.int64())])
    found = [r.at_once for r in rows.collect()]
    assert len(found) == 300 and max(found) <= 1 << 20
