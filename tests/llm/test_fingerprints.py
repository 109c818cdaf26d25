"""Edited texts against plain Python, and what fingerprints must tell apart."""

import hashlib
import random

from riskloom.llm.fingerprints import ANCHORS, compare_with_edits, document_fingerprints, with_anchors


def check_edits(rows, texts):
    """``texts``: by key."""
    keys = sorted(texts, reverse=True)
    found = {r.doc_id: r for r in rows}
    assert found.keys() == texts.keys()
    for key, after in zip(keys, keys[1:] + keys[:1], strict=True):
        text, third = texts[key] or "", len(texts[key] or "") // 3
        edited = text[: len(text) - third] + (texts[after] or "")[:third]
        assert found[key].n_chars == len(text)
        assert found[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_table(spark, smoke_dir, documents):
    rows = document_fingerprints(spark, smoke_dir).collect()
    check_edits(rows, documents)
    prints = {}
    for r in rows:
        assert prints.setdefault(documents[r.doc_id], r.fingerprint) == r.fingerprint
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    long = [r for r in rows if r.n_chars > 500]
    assert sum(r.near_edited > r.near_next for r in long) > 0.97 * len(long)


def test_odd_rows(spark):
    texts = {9: None, 8: "", 7: "é👍 x", -6: "a b c d e f g" * 40, 5: " \n", 3: "one", 2: "1 2 3 4 5", 1 << 40: "word " * 3000}
    rows = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, anchors string")
    check_edits(compare_with_edits(rows).collect(), texts)
    assert compare_with_edits(rows.limit(0)).count() == 0
    (only,) = compare_with_edits(rows.filter("doc_id = 2")).collect()
    assert only.edited_sha256 == hashlib.sha256(b"1 2 3 1 2").hexdigest()
    assert compare_with_edits(rows.union(rows)).count() == 2 * len(texts)


def test_anchors_are_context_free(spark):
    draw = random.Random(1)
    words = lambda n: " ".join(draw.choice("abcdefgh") + draw.choice("klmnop") for _ in range(n))
    passage = words(60)
    rows = spark.createDataFrame([(1, passage), (2, words(30) + " " + passage), (3, passage + " " + words(20))], "doc_id long, text string")
    found = {r.doc_id: {a >> 24 for a in r.anchors} for r in with_anchors(rows, "text", "anchors").collect()}
    assert len(found[1]) > 15
    assert all(len(f) <= ANCHORS for f in found.values())
    assert found[1] <= found[2] or len(found[2]) == ANCHORS
    assert found[1] <= found[3]


def test_short_and_unspaced_texts(spark):
    """The edited copy keeps two thirds of the text, so it must be more like it than the next text is."""
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(draw.randint(3, 9)))
    short = [" ".join(word() for _ in range(n)) for n in range(1, 31) for _ in range(4)]
    unspaced = ["".join(chr(draw.randrange(0x4E00, 0x5E00)) for _ in range(n)) for n in (4, 9, 30, 300, 3000)]
    mixed = [" ".join(word() for _ in range(600)), "".join(word() for _ in range(600)), " ".join(word() for _ in range(600))]
    texts = dict(enumerate(short + unspaced + mixed))
    rows = compare_with_edits(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    check_edits(rows, texts)
    assert not [(texts[r.doc_id][:50], r.near_edited) for r in rows if r.near_edited <= r.near_next]
    assert sum(r.near_edited for r in rows) > 0.35 * len(rows)
