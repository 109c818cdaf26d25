"""Components must equal those of comparing all pairs of documents."""

import random
import re

from riskloom.llm.near_duplicates import document_groups, keep_one_of_each, near_duplicates


def brute(docs, size, percent):
    sets = {}
    for key, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        sets[key] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {k: k for k in sets}

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    keys = sorted(k for k in sets if sets[k])
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                a_, b_ = sorted((top(a), top(b)))
                group[b_] = a_
    return {k: (len(sets[k]), top(k)) for k in sets}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_edited_copies(spark):
    draw = random.Random(11)
    word = lambda: draw.choice("abcdefghij") + draw.choice("klmnop")
    docs, passage = {}, [word() for _ in range(40)]
    for base in range(12):
        text = [word() for _ in range(draw.choice([3, 8, 30, 90, 400]))] + passage * (base % 3 == 0)
        for _ in range(25):
            copy = list(text)
            for _ in range(draw.randint(0, 1 + len(text) // 45)):
                copy[draw.randrange(len(copy))] = word()
            docs[len(docs)] = draw.choice([" ", "\n", "  "]).join(copy)
            if draw.random() < 0.3:
                text = copy
    docs |= {1000: None, 1001: "", 1002: " \t", 1003: "One", 1004: "one", 1005: "one two three", 1006: "é É"}
    rows = spark.createDataFrame([(k, t, "x") for k, t in docs.items()], "doc_id long, text string, signature string")
    for size, percent in ((4, 85), (5, 80)):
        want = brute(docs, size, percent)
        assert len({c for _, c in want.values()}) < len(docs) / 2
        assert found(near_duplicates(rows, size, percent)) == want


def test_copies_that_are_similar_only_to_each_other(spark):
    draw = random.Random(5)
    word = lambda: draw.choice("abcdefghij") + draw.choice("klmnop") + draw.choice("qrstuv")
    base = [word() for _ in range(150)]
    texts = [base]
    for _ in range(60):
        copy = list(base)
        for _ in range(draw.randint(3, 10)):
            copy[draw.randrange(len(copy))] = word()
        start = draw.randrange(len(copy))
        texts += [copy, copy[:start] + [word()] + copy[start + draw.randint(0, 12) :]]
    docs = {i: " ".join(t) for i, t in enumerate(texts)}
    want = brute(docs, 4, 85)
    assert 10 < len({c for _, c in want.values()}) < 100
    assert found(near_duplicates(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), 4, 85)) == want


def test_table(spark, smoke_dir, documents):
    assert found(document_groups(spark, smoke_dir)) == brute(documents, 4, 85)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_key_on_several_texts(spark):
    a, b = "one two three four five six seven", "a text of its own that nobody else has"
    rows = [(3, a), (5, a), (5, b), (5, b), (7, b.upper()), (8, "Two versions of one text"), (8, "two versions of one text"), (None, a), (9, None), (9, "")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r.doc_id or 0, (r.text or "").lower()) for r in kept)
    assert found == [(0, a), (3, a), (5, b), (8, "two versions of one text"), (9, ""), (9, "")]


def test_clashing_columns_stay(spark):
    rows = [(1, "one text of several words here", 7, "x"), (2, "one text of several words here", 8, None), (3, None, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _mark int, id string")
    assert sorted(tuple(r) for r in keep_one_of_each(docs).collect()) == [rows[0], rows[2]]
