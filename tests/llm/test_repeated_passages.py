"""Cuts must equal those of listing every window of every document."""

import hashlib
import random
from collections import Counter

from riskloom.llm.repeated_passages import documents_without_repeats, remove_repeats


def brute(docs, length):
    texts = {k: (t or "").encode() for k, t in docs}
    often = Counter(t[i : i + length] for _, t in docs for t in [(t or "").encode()] for i in range(len(t) - length + 1))
    rows = []
    for key, text in docs:
        text = texts[key] if (text or "").encode() == texts[key] else (text or "").encode()
        cut = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if often[text[i : i + length]] > 1:
                cut[i : i + length] = b"\1" * length
        spans = sum(c and not (i and cut[i - 1]) for i, c in enumerate(cut))
        rows.append((key, len(text), spans, bytes(b for b, c in zip(text, cut, strict=True) if not c)))
    return sorted(rows)


def test_random_passages(spark):
    draw = random.Random(2)
    noise = lambda n: "".join(draw.choice("abcdé \n") for _ in range(n))
    shared = [noise(n) for n in (199, 200, 230, 700)]
    docs = [(i, "".join(draw.choice([noise(draw.randint(0, 300)), draw.choice(shared), draw.choice(shared)[draw.randint(0, 60) :]]) for _ in range(6))) for i in range(150)]
    docs += [(900, None), (901, ""), (902, "ab" * 300), (903, "x" * 201), (904, "x" * 150), (905, "0" * 199), (906, docs[3][1]), (3, docs[3][1]), (3, noise(900))]
    rows = spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, key int")
    assert sorted((r.doc_id, r.n_bytes, r.n_spans, bytes(r.kept)) for r in remove_repeats(rows).collect()) == brute(docs, 200)


def test_table(spark, smoke_dir, documents):
    want = [(k, n, n - len(kept), spans, hashlib.sha256(kept).hexdigest()) for k, n, spans, kept in brute(list(documents.items()), 200)]
    assert sorted(tuple(r) for r in documents_without_repeats(spark, smoke_dir).collect()) == want
    assert any(r[2] for r in want)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
