"""Parsing and normalising dirty text columns with native Spark expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Date layouts tried in order; the first that yields a real calendar date wins.
# Single-letter day and month fields also accept unpadded input.
DEFAULT_DATE_FORMATS = ("yyyy-M-d", "d/M/yyyy", "d-M-yyyy")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Read a number out of text such as '6 500 FCFA' or '6500.0'.

    Every character other than a digit, comma, dot or minus is dropped, commas
    become dots, and what is left is read as a double; anything unreadable is null.
    """
    kept = F.regexp_replace(_col(c).cast("string"), r"(?U)[^\d,.\-]", "")
    return _try_double(F.translate(kept, ",", "."))


def _try_double(c: Column) -> Column:
    return c.try_cast(T.DoubleType())


def parse_date_multi(c: Column | str, formats: tuple[str, ...] = DEFAULT_DATE_FORMATS) -> Column:
    """First format that parses to a real date, else null (short-circuits like ``coalesce``)."""
    s = _col(c)
    return F.coalesce(*[F.try_to_date(s, fmt) for fmt in formats])


def normalize_text(c: Column | str) -> Column:
    """Trim Unicode white space, collapse inner runs to one space and title-case each letter run.

    'ST-MAREL' gives 'St-Marel' and '  kaybar\\t' gives 'Kaybar'.  Plain ``initcap``
    only splits on spaces, so the text is cut into letter and non-letter runs,
    each run is capitalised on its own, and the runs are joined back.
    """
    collapsed = F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " "))
    runs = F.regexp_extract_all(collapsed, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.when(collapsed.isNull(), None).otherwise(F.array_join(F.transform(runs, F.initcap), ""))


def replace_values(c: Column | str, mapping: dict[str, str]) -> Column:
    """Replace whole values found in ``mapping``; other values pass through."""
    s = _col(c)
    if not mapping:
        return s
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(lookup[s], s)


def format_whole(c: Column | str, unit: str = "") -> Column:
    """A number as readable text: rounded to a whole one (halves to the even one), commas between thousands, then the unit."""
    return F.concat(F.format_number(F.bround(_col(c)).cast("decimal(38,0)"), 0), F.lit(unit))


def digit_pattern(c: Column | str) -> Column:
    """Mask every Unicode decimal digit as '9' to expose the written format."""
    return F.regexp_replace(_col(c), r"(?U)\d", "9")


def _fold(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def strip_accents(s: pd.Series) -> pd.Series:
    """NFKD decomposition with the combining marks removed ('Thiéroune' gives 'Thieroune').

    Spark has no Unicode normalisation function, so this runs as a vectorised
    Python function; apply it to distinct values and join back when the column
    repeats a few values many times.
    """
    return s.map(_fold, na_action="ignore")
