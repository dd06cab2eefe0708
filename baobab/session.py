"""Spark session helpers and the shared working folder.

Jobs that persist intermediate tables (the clean receipts layer, streaming
checkpoints, exported copies) write under one shared folder.  On a cluster that
folder is the one named by ``spark.checkpoint.dir``; it must be visible to every
executor.  Only when the session names none (a laptop, a test) is a folder under
the session's warehouse directory used instead, and it is then registered as the
checkpoint directory too, so ``DataFrame.checkpoint()`` works.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "baobab",
    checkpoint_dir: str | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    ``checkpoint_dir`` names the shared working folder; on a cluster it is
    usually given by the cluster's own ``spark.checkpoint.dir`` setting instead.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if master.startswith("local"):
        # In local mode every task runs inside the driver JVM, so its heap is the executors' memory.
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints written by the jobs."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = warehouse.rstrip("/") + "/_baobab_work"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base.rstrip("/") + "/rdd-checkpoints")
    return base.rstrip("/")


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, never used folder under the shared working folder."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Short digest of the given inputs' file paths, sizes and modification times.

    Only file metadata is read (the binary-file source prunes the content
    column), and the digest is an order-free aggregate of per-file hashes, so
    a table of a million files still returns one row to the driver.
    """
    from pyspark.sql import functions as F

    row = (
        spark.read.format("binaryFile")
        .load(list(paths))
        .select(F.xxhash64("path", "length", F.col("modificationTime").cast("string")).alias("h"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("h").cast("decimal(38,0)")).alias("s"), F.bit_xor("h").alias("x"))
        .first()
    )
    return hashlib.sha1(f"{row['n']}|{row['s']}|{row['x']}".encode()).hexdigest()[:16]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder (reliable, not local)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Rows that one task should hold.
TASK_ROWS = 500_000


def deal_rows(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal rows by ``keys`` to as many tasks as ``rows`` rows need.

    Comes before grouping by keys that hardly repeat.  Spark would group them where they are
    read first, which saves nothing and holds all rows of a file in one task's memory.
    """
    return df.repartition(max(1, -(-rows // TASK_ROWS)), *keys)
