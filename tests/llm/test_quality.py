"""Held-out accuracy of the quality network, and odd rows."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from riskloom.llm.quality import QualityNetwork, document_quality, keep_good, score_quality, train_quality
from riskloom.llm.textbytes import flat


def test_held_out_accuracy(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    rows = document_quality(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").filter("held_out")
    right = {r.quality: r.right for r in rows.groupBy("quality").agg(F.avg(F.expr("int(predicted = quality)")).alias("right")).collect()}
    assert right[1] > 0.99
    assert right[0] > 0.9


def test_learns_a_pattern():
    texts = ["plain words in a row " * n for n in range(1, 30)] + ["#$% debris *** here " * n for n in range(1, 30)]
    good = np.arange(58) < 29
    network = QualityNetwork().fit(pa.array(texts), good, epochs=30)
    assert ((network.score(*flat(pa.array(texts))) > 0.5) == good).all()


def test_score_ignores_neighbours():
    network = QualityNetwork(7)
    texts = ["", "a", "b" * 63, "some text " * 40, "é" * 129, None]
    alone = [network.score(*flat(pa.array([t], pa.string())))[0] for t in texts]
    assert np.allclose(network.score(*flat(pa.array(texts))), alone, atol=1e-6)


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, 5.0), (1, "", 5.0), (None, "x" * 50_000, None)], "doc_id long, text string, score double")
    found = score_quality(rows, QualityNetwork()).collect()
    assert len(found) == 3 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in found)
    assert score_quality(rows.limit(0), QualityNetwork()).count() == 0


def test_unusual_training_tables(spark):
    """Without labels every text is accepted; labelled texts of any length are learned from."""
    docs = spark.createDataFrame([(i, ("fine words " if i % 2 else "#@!~%^& ") * 3000) for i in range(60)] + [(60, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    for some in (labels.limit(0), labels.withColumn("quality", F.lit(None).cast("int"))):
        network = train_quality(docs, some)
        assert keep_good(docs, network).count() == 61 and score_quality(docs.limit(0), network).count() == 0
    kept = keep_good(docs.filter("doc_id < 60"), train_quality(docs, labels)).collect()
    assert {r.doc_id % 2 for r in kept} == {1} and len(kept) == 30
