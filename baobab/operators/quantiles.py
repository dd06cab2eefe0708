"""Exact, linearly interpolated quantiles.

Spark's ``percentile`` aggregate is exact and interpolates between order
statistics like the usual statistical packages.  Its buffer is a map from each
distinct value to its count, merged map-side before the shuffle, so memory grows
with the number of distinct values in a group, not with its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quantile(c: str | Column, p: float) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile(col, F.lit(p))


def quantiles_table(df: DataFrame, col: str, probs: Sequence[float], by: Sequence[str] = (), prefix: str = "q") -> DataFrame:
    """One row per group with one column per probability (``q25`` for 0.25, ...)."""
    aggs = [F.percentile(col, F.lit(p)).alias(f"{prefix}{round(p * 100):d}") for p in probs]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
