import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark, smoke_dir):
    """The smallest documents table, as rows for brute-force comparison."""
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{smoke_dir}/documents.parquet").collect()}
