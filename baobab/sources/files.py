"""Reading and writing delimited text, JSON and Parquet the way the project's data arrives.

Dirty exports are read as text first and typed explicitly afterwards, so a bad
value becomes a counted null instead of a failed job.  Locale rules (``;``
separators, decimal commas, thousands separators, day-first dates, several
missing-value codes) are column expressions applied after the scan.
"""

from __future__ import annotations

import hashlib
import inspect
import uuid
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from baobab.functions.structs import flatten_columns
from baobab.functions.text import parse_date_multi


def read_text_table(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    encoding: str = "UTF-8",
    columns: Iterable[str] | None = None,
    skip_prefix: str | None = None,
) -> DataFrame:
    """Delimited file with a header, every column as text (leading zeros and odd values kept).

    ``skip_prefix`` drops preamble lines (such as ``#`` comments) before the header.
    ``columns`` keeps only those columns (the scan still parses the line, but
    later stages never see the rest).
    """
    reader = spark.read.option("header", True).option("sep", sep).option("encoding", encoding).option("escape", '"')
    if skip_prefix:
        reader = reader.option("comment", skip_prefix)
    df = reader.csv(path)
    return df.select(*columns) if columns else df


def null_codes(c: Column | str, codes: Iterable[str]) -> Column:
    """Null when the trimmed value is one of the missing-value codes (``NSP``, ``-``, ``99``...)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.trim(col).isin(*list(codes)), col)


def locale_number(c: Column | str, decimal: str = ",", thousands: str | None = " ") -> Column:
    """Number written with a locale's decimal mark and thousands separator; unreadable gives null."""
    col = F.col(c) if isinstance(c, str) else c
    s = F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
    if thousands:
        s = F.regexp_replace(s, r"(?U)\s" if thousands.isspace() else "\\" + thousands, "")
    if decimal != ".":
        s = F.translate(s, decimal, ".")
    return s.try_cast(T.DoubleType())


def type_locale_columns(
    df: DataFrame,
    numbers: Iterable[str] = (),
    dates: Iterable[str] = (),
    na: Mapping[str, Iterable[str]] | Iterable[str] = (),
    decimal: str = ",",
    thousands: str | None = " ",
    date_formats: tuple[str, ...] = ("d/M/yyyy", "yyyy-M-d"),
) -> DataFrame:
    """Apply missing-value codes (global list or per column), then type numbers and day-first dates."""
    per_col = dict(na) if isinstance(na, Mapping) else {c: list(na) for c in df.columns}
    out = df
    for c, codes in per_col.items():
        out = out.withColumn(c, null_codes(c, codes))
    for c in numbers:
        out = out.withColumn(c, locale_number(c, decimal, thousands))
    for c in dates:
        out = out.withColumn(c, parse_date_multi(F.trim(F.col(c)), date_formats))
    return out


def replacement_char_count(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Rows holding U+FFFD per column: text decoded with the wrong encoding shows up here."""
    return df.agg(*[F.count_if(F.col(c).contains("�")).alias(c) for c in cols])


TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Stands for an empty text while a CSV copy is read, which Spark would otherwise take for a missing one.
_EMPTY = "\u0001empty\u0001"


# Rows in one CSV file.  A file whose texts may hold line breaks can't be split, so one task reads it whole.
CSV_FILE_ROWS = 500_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Header CSV without an index column; nulls as empty fields, texts kept to the last space."""
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "maxRecordsPerFile": CSV_FILE_ROWS}
    df.write.mode(mode).options(**options, timestampNTZFormat=TIMESTAMP_FORMAT).csv(path)


def read_csv_copy(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Exactly the rows that ``write_csv`` wrote, also where texts hold line breaks, quotes or separators."""
    options = {"header": True, "escape": '"', "multiLine": True, "emptyValue": _EMPTY, "timestampNTZFormat": TIMESTAMP_FORMAT}
    rows = spark.read.schema(schema).options(**options).csv(path)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in texts})


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """UTF-8 JSON lines with null fields written out (not dropped); accents are kept as is."""
    df.write.mode(mode).option("ignoreNullFields", False).option("timestampNTZFormat", TIMESTAMP_FORMAT).json(path)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON files holding one array of records each."""
    reader = spark.read.option("multiLine", True)
    return (reader.schema(schema) if schema else reader).json(path)


def code_digest(*code: object) -> str:
    """Digest of the source of modules or functions, so that a changed rule never reuses a table built by the old one."""
    return hashlib.sha1("".join(map(inspect.getsource, code)).encode()).hexdigest()[:10]


def latest_build(spark: SparkSession, base: str, marker: str) -> str | None:
    """Newest folder below ``base`` that holds a Parquet table named ``marker``, the last part of a build to be written."""
    try:
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(f"{base}/*/{marker}")
        newest = files.select("path", "modificationTime").orderBy(F.col("modificationTime").desc()).first()
    except AnalysisException:
        return None
    return newest["path"].rsplit(f"/{marker}/", 1)[0] if newest else None


def publish_parquet(df: DataFrame, base: str, overwrite: bool = False) -> DataFrame:
    """Store a table below ``base`` unless a complete copy is there already; return the stored copy.

    Each build has a folder of its own and counts only once its number of rows is
    written, so an interrupted one is never read.  ``overwrite`` asks for a new build.
    """
    spark = df.sparkSession
    build = None if overwrite else latest_build(spark, base, "n_rows")
    if build is None:
        build = f"{base}/{uuid.uuid4().hex}"
        df.write.parquet(f"{build}/table")
        spark.read.parquet(f"{build}/table").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{build}/n_rows")
    return spark.read.parquet(f"{build}/table")


def flatten_json_column(df: DataFrame, col: str, schema: T.StructType, sep: str = "_", keep: Iterable[str] = ()) -> DataFrame:
    """Parse a JSON text column and flatten nested objects into ``parent_child`` columns."""
    parsed = df.select(*keep, F.from_json(col, schema).alias(col))
    nested = T.StructType([T.StructField(col, schema)])
    return parsed.select(*keep, *flatten_columns(nested, sep=sep))


def stored_sizes(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Total bytes of the data files under each named folder (format comparison)."""
    parts = []
    for name, path in paths.items():
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "length")
        data = files.where(~F.regexp_like(F.col("path"), F.lit(r".*/[_.][^/]*$")))
        parts.append(data.agg(F.sum("length").cast("bigint").alias("bytes"), F.count(F.lit(1)).alias("files")).select(F.lit(name).alias("format"), "bytes", "files"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
