import os

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def make_documents(spark):
    """Documents from (doc_id, text) pairs; extra columns hold nulls."""

    def make(rows):
        return spark.createDataFrame([(i, t, None, "made", None if t is None else len(t)) for i, t in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_documents(spark, odd):
    """Documents with nulls, repeated rows and repeated ids, and columns whose names operators use inside."""
    clash = {c: F.lit("x") for c in ("digest", "content", "size", "part", "score", "rank", "hit_items", "n_words", "word", "key")}
    return spark.read.parquet(f"{odd}/documents.parquet").withColumns(clash)
