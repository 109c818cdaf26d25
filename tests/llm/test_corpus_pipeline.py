"""Each stage's decisions must take effect on the documents that the last one kept."""

import re

import corpus_pipeline
from riskloom.llm.decontamination import find_passages
from riskloom.llm.near_duplicates import near_duplicates


def test_stages(spark, smoke_dir):
    docs = spark.read.parquet(f"{smoke_dir}/documents.parquet")
    columns, counts, texts = docs.columns, [docs.count()], {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, smoke_dir).checkpoint()
        assert docs.columns == columns
        assert docs.filter("n_chars != length(text)").isEmpty()
        counts.append(docs.count())
        texts[name] = {r.doc_id: r.text for r in docs.collect()}
    assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] > counts[0] // 3
    benchmark = spark.read.parquet(f"{smoke_dir}/benchmark.parquet")
    rows = spark.createDataFrame(list(texts["near duplicates"].items()), "doc_id long, text string")
    assert near_duplicates(rows).filter("doc_id != component_id").isEmpty()
    rows = spark.createDataFrame(list(texts["benchmark passages"].items()), "doc_id long, text string")
    assert find_passages(rows, benchmark).filter("contaminated").isEmpty()
    assert not any(re.search(r"@mail\d\.example\.com", t) for t in texts["personal data"].values())
    final = {r.doc_id: r.decoded for r in corpus_pipeline.encoded(spark, docs, smoke_dir).collect()}
    assert final == texts["personal data"]


def test_run(spark, odd_dir):
    found = corpus_pipeline.run(spark, odd_dir)
    assert found.columns == ["doc_id", "ids", "decoded"] and found.count() > 300


def test_no_documents(spark, smoke_dir, scratch):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{smoke_dir}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
