"""Corpus jobs over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baobab.llm import decontamination, exact_dedup, ngram_join, packing, personal_data, secret_scan, substring_dedup, token_counts, toxicity, vector_search, whitening
from baobab.llm.common import corpus_documents, corpus_folder
from baobab.session import input_fingerprint, work_dir
from baobab.sources.tables import read_table, table_path


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, to plan budgets and find those over the context length."""
    cache = corpus_folder(spark, data_dir, "token-counts")
    return token_counts.count_tokens(corpus_documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"), cache)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items concerned."""
    documents = corpus_documents(spark, data_dir).select("doc_id", "text")
    found = decontamination.find_passages(documents, read_table(spark, data_dir, "benchmark"))
    n_hit = decontamination.n_hit_words()
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def corpus_index(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """Digest index of one state of a corpus: files that change start a new one."""
    version = input_fingerprint(spark, table_path(data_dir, "documents"))
    return exact_dedup.open_index(spark, f"{purpose}_{version}", f"{work_dir(spark)}/digest-index/{purpose}-{version}")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which of them stays."""
    return exact_dedup.find_copies(corpus_documents(spark, data_dir), corpus_index(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a lexicon learned on the labelled ones."""
    documents = corpus_documents(spark, data_dir)
    lexicon = toxicity.learn_lexicon(documents, read_table(spark, data_dir, "labels"))
    scored = toxicity.score_documents(documents.select("doc_id", "text"), lexicon)
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(corpus_documents(spark, data_dir), tokenizer_path("word_bpe_49k.json"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat passages of earlier documents."""
    cut = substring_dedup.cut_repeats(corpus_documents(spark, data_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near-duplicate documents, with the number of texts that each is similar to."""
    return ngram_join.similar_documents(corpus_documents(spark, data_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, by kind and place."""
    scanned = secret_scan.scan_secrets(corpus_documents(spark, data_dir).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known_secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scanned.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(secret_scan.span_list("known_secrets"), 256).alias("base_sha256"),
        secret_scan.span_list("secrets").alias("spans"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, by kind and place."""
    documents = corpus_documents(spark, data_dir).select("doc_id", "text")
    found = personal_data.find_personal_data(documents, personal_data.learn_model(documents))
    count = lambda kind: F.size(F.filter("standard_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(secret_scan.span_list("standard_spans"), 256).alias("base_sha256"),
        secret_scan.span_list("personal_data").alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding, a sample by which to judge how varied a corpus is."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest_vectors(embeddings, embeddings.where("vec_id % 20 = 0"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight leading components of every embedding, each with unit variance."""
    return whitening.whitened_components(read_table(spark, data_dir, "embeddings"))
