"""From raw documents to token ids for training: filter, deduplicate, decontaminate, anonymise, encode."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import remove_passages
from riskloom.llm.near_duplicates import keep_one_of_each
from riskloom.llm.piece_encoding import encode_texts
from riskloom.llm.quality import keep_good, train_quality
from riskloom.llm.surrogates import replace_personal_data, session_secret
from riskloom.session import checkpoint_dir


def _recounted(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, with ``n_chars`` after a change of the text."""
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(like.schema["n_chars"].dataType))
    return docs.select(like.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network accepts, after training on the labelled ones."""
    return keep_good(docs, train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that test items share with them."""
    return _recounted(remove_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")), docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    return _recounted(replace_personal_data(docs, session_secret(spark)), docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark passages", clean_of_benchmarks),
    ("personal data", without_personal_data),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``. Each result is stored in a new folder below the
    shared checkpoint folder, so a lost executor costs no more than its tasks of one stage. An empty
    table gives an empty result; texts that are null or empty pass unless a stage rejects them."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
