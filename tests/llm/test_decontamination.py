"""Passages found by the automaton must be those of a search for every window."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from riskloom.llm.decontamination import contaminated_documents, find_passages, remove_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def split(text):
    return WORD.findall((text or "").translate(ASCII_LOWER))


def brute(docs, items, size):
    windows = {}
    for name, text in items:
        w = split(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(str(name))
    lengths = {len(w) for w in windows}
    rows = []
    for key, text in docs:
        w, hit, found = split(text), set(), set()
        for i in range(len(w)):
            for n in lengths:
                if (names := windows.get(tuple(w[i : i + n]))) and i + n <= len(w):
                    hit |= set(range(i, i + n))
                    found |= names
        rows.append((key, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(rows)


def test_random_texts(spark):
    draw = random.Random(3)
    text = lambda most: " ".join(draw.choice("ab é C-d e1") + draw.choice(["", "", "x"]) for _ in range(draw.randint(0, most)))
    items = [(i, text(14)) for i in range(25)] + [(99, None), (98, ""), (97, " .,"), (7, "b b b")]
    docs = [(i, text(70)) for i in range(150)] + [(900, None), (901, ""), (5, "b b b b")]
    for size in (4, 10):
        found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), size)
        assert sorted(tuple(r)[:6] for r in found.collect()) == brute(docs, items, size)


def test_table(spark, smoke_dir, documents):
    items = [tuple(r) for r in spark.read.parquet(f"{smoke_dir}/benchmark.parquet").select("item_id", "text").collect()]
    found = sorted(tuple(r) for r in contaminated_documents(spark, smoke_dir).collect())
    assert found == brute(documents.items(), items, 10)
    assert any(r[-1] for r in found)


def test_removal(spark):
    items = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    rest = "Much more of the same text stays as it was, "
    docs = spark.createDataFrame(
        [(1, f"{rest}One, TWO three; {rest}", "x"), (2, "ONE two three four five", "x"), (3, rest, "x"), (4, None, "x"), (5, "", None)], "id long, text string, text_ string"
    )
    found = {r.id: r.text for r in remove_passages(docs, items, 3).collect()}
    assert found == {1: f"{rest}; {rest}", 3: rest, 4: None, 5: ""}


def test_no_items_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(docs, none).select("n_words", "n_hit").collect() == [(2, 0)]
    assert find_passages(docs.filter(F.lit(False)), none).count() == 0
    assert remove_passages(docs, none).collect() == docs.collect()
