"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  New data is reduced to its
distinct digests, which are merge-joined with the index bucket by bucket: only
the new digests are shuffled, never the index or the texts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baobab.llm.common import text_or_empty, whole_rows
from baobab.session import cut_lineage


def text_digest(column: str = "text") -> F.Column:
    """SHA-256 (hex) of a text in which each run of ASCII white space is one space."""
    return F.sha2(F.regexp_replace(text_or_empty(column), "[\\x20\\x09-\\x0D]+", " "), 256)


def open_index(spark: SparkSession, name: str, folder: str, buckets: int | None = None) -> str:
    """Create the index table, or attach the one stored in ``folder``; returns its name.

    An index keeps the number of buckets it was made with, which is stored beside
    it: by default the session's number of shuffle partitions, so that new digests
    are dealt out alike.
    """
    try:
        buckets = spark.read.parquet(f"{folder}-buckets").first()["buckets"]
    except AnalysisException:
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(f"{folder}-buckets")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'"
    )
    return name


def find_copies(documents: DataFrame, index: str | None = None) -> DataFrame:
    """Decide for every document whether it stays, and add new texts to the index.

    ``documents`` needs ``doc_id`` and ``text``.  Texts are equal when they differ
    in white space only; a missing text equals an empty one.  Of equal texts the
    one in the index stays, else the one with the smallest ``doc_id``.  Without an
    index, only the given documents are compared.  Returns one row per input row:
    doc_id, keep_id, group_size (rows with that text in this data), kept,
    text_sha256.  Of rows that repeat an id and text, one is kept; rows without an
    id come after all others.  Running it again over the same data gives the same
    result.
    """
    spark = documents.sparkSession
    keyed = documents.select("doc_id", F.unhex(text_digest()).alias("digest"))
    texts = cut_lineage(keyed.groupBy("digest", "doc_id").agg(F.count(F.lit(1)).alias("copies")))
    groups = texts.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))

    stays = groups.withColumn("keep_id", F.col("keep_id").cast("bigint"))
    if index:
        new = stays.join(spark.table(index), "digest", "left_anti").select("digest", "keep_id")
        buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first()["data_type"])
        new = new.repartition(buckets, "digest")
        new.write.mode("append").format("parquet").bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index)
        stays = groups.drop("keep_id").join(spark.table(index), "digest")
    rows = texts.join(stays, "digest").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return rows.select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(documents: DataFrame, index: str | None = None) -> DataFrame:
    """One whole row of each distinct text; with an index, only of texts that it holds from no other document."""
    keys = find_copies(documents, index).where("kept").select("doc_id", "text_sha256")
    rows = whole_rows(documents, id=F.col("doc_id"), digest=text_digest())
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("digest") == F.col("text_sha256"))
    return rows.join(keys, same, "left_semi").dropDuplicates(["id", "digest"]).select("row.*")
