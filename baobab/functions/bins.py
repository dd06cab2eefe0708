"""Binning and ordered categories as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bin_fixed(c: Column, edges: Sequence[float], labels: Sequence[str] | None = None, right: bool = True) -> Column:
    """Label of the interval holding ``c``; right-closed unless ``right`` is false; outside or missing gives null."""
    labels = list(labels) if labels else [f"({edges[i]}, {edges[i + 1]}]" if right else f"[{edges[i]}, {edges[i + 1]})" for i in range(len(edges) - 1)]
    out = F.lit(None).cast("string")
    for i in range(len(edges) - 1, 0, -1):
        lo, hi = F.lit(float(edges[i - 1])), F.lit(float(edges[i]))
        inside = (c > lo) & (c <= hi) if right else (c >= lo) & (c < hi)
        out = F.when(inside, F.lit(labels[i - 1])).otherwise(out)
    return out


class DuplicateEdgesError(ValueError):
    """Quantile edges are not distinct, so some bins would be empty intervals."""


def quantile_edges(df: DataFrame, col: str, q: int) -> list[float]:
    """Interpolated quantile edges (minimum, inner edges, maximum) of a column."""
    probs = [i / q for i in range(q + 1)]
    edges = df.agg(F.percentile(col, probs).alias("e")).first()["e"]
    if len(set(edges)) < len(edges):
        raise DuplicateEdgesError(f"quantile edges of {col} are not unique: {edges}")
    return edges


def bin_quantile(c: Column, edges: Sequence[float]) -> Column:
    """1-based quantile bin: right-closed intervals, the lowest value in bin 1, ties share a bin."""
    b = F.lit(1)
    for e in edges[1:-1]:
        b = b + F.when(c > F.lit(e), 1).otherwise(0)
    return F.when(c.isNotNull() & (c >= F.lit(edges[0])) & (c <= F.lit(edges[-1])), b).cast("int")


def ordered_code(c: Column, levels: Sequence[str]) -> Column:
    """Zero-based rank of ``c`` in the ordered ``levels``; unknown values are null (compare and sort by it)."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), c)
    return F.when(pos > 0, pos - 1).cast("int")
