"""Decoding and parsing raw lines of the regional survey export files.

The lines arrive as bytes, one row per line with the file name and the line
number.  A file is decoded as UTF-8 when every one of its lines is valid UTF-8,
otherwise as Latin-1 (the legacy export encoding).  Data lines are
``;``-separated with locale-formatted numbers (decimal comma, space or dot
thousands separators) and day-first dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field names of one data line, in order.
SURVEY_FIELDS = ("id", "region", "milieu", "taille", "age_chef", "revenu", "date_entretien")
# Answers that mean "missing" in the numeric fields of the export.
NULL_TOKENS = ("", "NSP", "-", "99", "refus")


def file_encodings(lines: DataFrame) -> DataFrame:
    """Per file: line count, count of lines that are not valid UTF-8, and the encoding to use."""
    valid = F.is_valid_utf8(F.col("raw").cast("string"))
    g = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"), F.count_if(~valid).cast("bigint").alias("n_invalid_utf8")
    )
    return g.withColumn("encoding", F.when(F.col("n_invalid_utf8") == 0, "utf-8").otherwise("latin-1"))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Lines decoded with their file's encoding: file_name, line_no, text."""
    enc = file_encodings(lines).select("file_name", "encoding")
    joined = lines.join(enc, "file_name")
    text = F.when(F.col("encoding") == "utf-8", F.col("raw").cast("string")).otherwise(F.decode("raw", "ISO-8859-1"))
    return joined.select("file_name", "line_no", text.alias("text"))


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def parse_locale_number(c: Column) -> Column:
    """Number written with spaces or dots as thousands separators and a decimal comma; null tokens give null."""
    s = strip_ws(c)
    compact = F.regexp_replace(s, r"(?U)\s", "")
    no_thousands = F.regexp_replace(compact, r"\.(?=\d{3})", "")
    value = F.translate(no_thousands, ",", ".").try_cast("double")
    return F.when(~s.isin(*NULL_TOKENS), value)


def parse_day_first_date(c: Column) -> Column:
    s = strip_ws(c)
    return F.coalesce(F.try_to_date(s, "d/M/yyyy"), F.try_to_date(s, "yyyy-MM-dd"))


def split_lines(decoded: DataFrame) -> DataFrame:
    """Data lines only (no preamble, header or empty line), with their fields split on ';'.

    The header is the first line of a file that does not start with '#'.
    """
    content = decoded.where(~F.col("text").startswith("#") & (F.length("text") > 0))
    header = decoded.where(~F.col("text").startswith("#")).groupBy("file_name").agg(F.min("line_no").alias("_header"))
    data = content.join(header, "file_name").where(F.col("line_no") != F.col("_header")).drop("_header")
    return data.withColumn("fields", F.split("text", ";", -1))


def typed_households(split: DataFrame) -> DataFrame:
    """Well-formed lines (exactly seven fields) as a typed household table."""
    good = split.where(F.size("fields") == len(SURVEY_FIELDS))
    f = {name: F.col("fields")[i] for i, name in enumerate(SURVEY_FIELDS)}
    return good.select(
        "file_name",
        "line_no",
        strip_ws(f["id"]).alias("household_id"),
        strip_ws(f["region"]).alias("region"),
        strip_ws(f["milieu"]).alias("area"),
        parse_locale_number(f["taille"]).cast("bigint").alias("hh_size"),
        parse_locale_number(f["age_chef"]).alias("head_age"),
        parse_locale_number(f["revenu"]).alias("income_fcfa"),
        parse_day_first_date(f["date_entretien"]).alias("interview_date"),
    )


def quarantined_lines(split: DataFrame) -> DataFrame:
    """Lines with a wrong field count, kept with their decoded text for review."""
    return split.where(F.size("fields") != len(SURVEY_FIELDS)).select("file_name", "line_no", "text")
