"""Quantities valued by one price vector, with totals along each axis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baobab.operators.joins import broadcast_if_small


def multiply_by_vector(df: DataFrame, vector: DataFrame, key: str, value: str, factor: str, out: str) -> DataFrame:
    """Multiply ``value`` of every row by the ``factor`` that ``vector`` has for its ``key``; missing where it has none.

    ``vector`` has one row per key, like a row vector that is stretched over a matrix.
    """
    factors = broadcast_if_small(vector.select(F.col(key).alias("_key"), F.col(factor).alias("_factor")))
    return df.join(factors, df[key] == F.col("_key"), "left").withColumn(out, F.col(value) * F.col("_factor")).drop("_key", "_factor")


def totals_by_axis(df: DataFrame, axes: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Measures for every combination of ``axes`` found, for each single axis value, and for everything.

    An axis that a row totals over is null in it, so rows where an axis is missing
    must be left out before.  Cells are aggregated first and only they are added up
    along the axes, so measures must be sums.
    """
    cells = df.groupBy(*axes).agg(*[m.alias(name) for name, m in measures.items()])
    sums = [F.sum(name).alias(name) for name in measures]
    levels = [cells, cells.agg(*sums)] + ([cells.groupBy(a).agg(*sums) for a in axes] if len(axes) > 1 else [])
    types = {f.name: f.dataType for f in df.schema.fields}
    aligned = [
        level.select(*(F.col(a) if a in level.columns else F.lit(None).cast(types[a]).alias(a) for a in axes), *measures) for level in levels
    ]
    out = aligned[0]
    for level in aligned[1:]:
        out = out.unionByName(level)
    return out
