"""Reading the source tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers return lazy DataFrames, so the projections and filters of each job reach
the Parquet scan (column pruning and pushed filters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baobab.session import deal_rows

# The source tables of the retail, weather, survey, exam and wallet domain.
DOMAIN_TABLES = (
    "region_ref",
    "shop_receipts",
    "weather_stations",
    "weather_daily",
    "household_survey",
    "exam_results",
    "wallet_accounts",
    "survey_lines",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_receipts")


def region_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_ref")


def household_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows as analysed: size code 99 ("don't know") read as missing, exact repeats kept once."""
    raw = read_table(spark, data_dir, "household_survey")
    return raw.dropDuplicates().withColumn(
        "hh_size", F.when(F.col("hh_size") != 99, F.col("hh_size"))
    )


def exam_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exam_results")


def wallet_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wallet_accounts")


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily readings with the date parsed; exact repeats kept once."""
    raw = read_table(spark, data_dir, "weather_daily")
    return deal_rows(raw, raw.count(), "station_id", "obs_date").dropDuplicates().withColumn("obs_date", F.try_to_date("obs_date", "yyyy-MM-dd"))
