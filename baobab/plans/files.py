"""File-level jobs: raw survey export ingestion, encoding checks and the table inventory."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baobab.session import work_dir
from baobab.sources.survey_files import (
    decode_lines,
    file_encodings,
    quarantined_lines,
    split_lines,
    typed_households,
)
from baobab.sources.tables import DOMAIN_TABLES, read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_lines")


def file_encoding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw survey file: lines, lines that are not valid UTF-8, and the decoding to use."""
    return file_encodings(_lines(spark, data_dir))


def ingest_survey_lines(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse raw export lines; write the typed table and the quarantine as Parquet; return both as stored."""
    split = split_lines(decode_lines(lines))
    typed_path, quarantine_path = f"{out_dir}/households", f"{out_dir}/quarantine"
    typed_households(split).write.mode("errorifexists").parquet(typed_path)
    quarantined_lines(split).write.mode("errorifexists").parquet(quarantine_path)
    spark = lines.sparkSession
    return spark.read.parquet(typed_path), spark.read.parquet(quarantine_path)


def survey_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed household rows parsed from the raw survey exports (malformed lines go to a quarantine table)."""
    out = f"{work_dir(spark)}/survey_ingest/{uuid.uuid4().hex}"
    typed, _ = ingest_survey_lines(_lines(spark, data_dir), out)
    return typed


def dataset_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and top-level column counts of every source table of the domain."""
    parts = []
    for name in DOMAIN_TABLES:
        t = read_table(spark, data_dir, name)
        parts.append(
            t.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows", F.lit(len(t.columns)).cast("int").alias("n_columns")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
