"""Outlier rules: Tukey fences, robust z-score, winsorising.

Each rule needs one or two global statistics (quartiles, medians).  Those are
computed by an exact aggregate and brought back as a handful of numbers; the
per-row test is then a plain column expression in the same scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Consistency constant making the MAD estimate the standard deviation of a normal law.
MAD_SCALE = 1.4826


def _scalar(df: DataFrame, expr: Column):
    return df.agg(expr.alias("v")).first()["v"]


def iqr_fences(df: DataFrame, value: Column, k: float = 1.5) -> tuple[float | None, float | None]:
    row = df.agg(F.percentile(value, F.lit(0.25)).alias("q1"), F.percentile(value, F.lit(0.75)).alias("q3")).first()
    if row["q1"] is None:
        return None, None
    iqr = row["q3"] - row["q1"]
    return row["q1"] - k * iqr, row["q3"] + k * iqr


def outside(value: Column, lo: float | None, hi: float | None) -> Column:
    """True strictly outside [lo, hi]; a missing value (or no fences) gives false."""
    if lo is None:
        return F.lit(False)
    return F.coalesce((value < F.lit(lo)) | (value > F.lit(hi)), F.lit(False))


def mad_flag(df: DataFrame, col: str, threshold: float = 3.5, out: str = "flagged") -> DataFrame:
    """Flag |x - median| > threshold * 1.4826 * MAD; with MAD = 0 every value off the median is flagged.

    The comparison is written as a product, so a zero MAD never divides.
    """
    x = F.col(col)
    m = _scalar(df, F.median(x))
    if m is None:
        return df.withColumn(out, F.lit(False))
    mad = _scalar(df, F.median(F.abs(x - F.lit(m))))
    dev = F.abs(x - F.lit(m))
    return df.withColumn(out, F.coalesce(dev > F.lit(threshold * MAD_SCALE * mad), F.lit(False)))


def winsorize(df: DataFrame, col: str, out: str, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """Cap at the given percentiles (linearly interpolated); missing stays missing."""
    x = F.col(col)
    row = df.agg(F.percentile(x, F.lit(lower)).alias("lo"), F.percentile(x, F.lit(upper)).alias("hi")).first()
    if row["lo"] is None:
        return df.withColumn(out, x)
    capped = F.least(F.greatest(x, F.lit(row["lo"])), F.lit(row["hi"]))
    return df.withColumn(out, F.when(x.isNotNull() & ~F.isnan(x), capped).otherwise(x))
