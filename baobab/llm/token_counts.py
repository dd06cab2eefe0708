"""Token counts of documents, with a stored cache of counts by content digest.

Counting tokens is the costly part, so each distinct text is encoded once per
tokenizer version: digests are joined to the stored counts, only the texts that
are missing there are encoded, and their counts are appended.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baobab.llm.common import text_or_empty
from baobab.llm.tokenizers import file_digest, token_counter
from baobab.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small
from baobab.session import cut_lineage

CACHE_SCHEMA = "digest binary, n_tokens bigint"
# A text is frequent if more than one row in so many holds it; so there are fewer frequent texts than this.
FREQUENT_TEXTS = 1000


def _encode(tokenizer_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(tokenizer_file)
        for batch in batches:
            counts = [count(text.as_py()) for text in batch.column("content")]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return run


def count_tokens(documents: DataFrame, tokenizer_file: str, cache_dir: str, token_limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``token_limit``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  The
    result has one row per input row: doc_id, n_bytes, n_tokens, over_limit.  A
    missing text counts as empty (0 bytes, 0 tokens); missing and repeated ids
    keep their rows.

    The cache below ``cache_dir`` has one folder per tokenizer version.  Its rows
    are facts that hold alone, so an interrupted or repeated append does no harm.
    """
    spark = documents.sparkSession
    store = f"{cache_dir}/{file_digest(tokenizer_file)[:32]}"
    content = text_or_empty()
    keyed = documents.select("doc_id", content.alias("content"), F.unhex(F.sha2(content, 256)).alias("digest"))

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(store)
    known = spark.read.schema(CACHE_SCHEMA).parquet(store)
    # One document stands for each digest that is not stored; only ids and digests are shuffled to find it.
    missing = keyed.groupBy("digest").agg(F.min("doc_id").alias("first_id")).join(known, "digest", "left_anti")
    # Where few texts are new, their ids are sent to all documents.  In a first load, of any size, texts are shuffled to their ids.
    n_rows = documents.count()
    missing = broadcast_if_small(cut_lineage(missing).withColumnRenamed("digest", "missing_digest"), min(BROADCAST_ROW_LIMIT, n_rows // 10))
    texts = keyed.join(missing, (F.col("digest") == F.col("missing_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    texts.select("digest", "content").mapInArrow(_encode(tokenizer_file), CACHE_SCHEMA).write.mode("append").parquet(store)

    counts = spark.read.schema(CACHE_SCHEMA).parquet(store).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    sizes = keyed.select("doc_id", F.octet_length("content").cast("long").alias("n_bytes"), "digest")
    # Rows of frequent texts stay where they are, since a shuffle would bring all rows of one text to one task.
    frequent = sizes.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > n_rows / FREQUENT_TEXTS)
    frequent = F.broadcast(cut_lineage(frequent.join(counts, "digest").select("digest", "n_tokens")))
    counted = sizes.join(frequent, "digest").unionByName(sizes.join(frequent, "digest", "left_anti").join(counts, "digest"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > token_limit).alias("over_limit"))
