"""From raw documents to packed training sequences.

Each stage gets all that its predecessor kept.  Between stages the documents are
stored as Parquet, so that a lost executor repeats the work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from baobab.llm import decontamination, exact_dedup, ngram_join, packing, queries, toxicity
from baobab.session import fresh_subdir
from baobab.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon doesn't reject."""
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, lexicon)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text.

    Only the given documents are compared: a stored index could name one to keep
    that an earlier stage has removed.
    """
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return ngram_join.drop_similar(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("benchmark", remove_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_subdir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
