"""Kendall's rank correlation from counts, without comparing all pairs of rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baobab.session import cut_lineage

# Distinct pairs of values that one task orders, and the most ranges that each column is cut into.
TASK_CELLS = 50_000
MOST_RANGES = 1000


def weighted_inversions(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> float:
    """Sum of the products of weights over all pairs in which the one with the greater x has the smaller y.

    Runs of rows in order of x are merged pairwise, as in a merge sort.
    """
    order = np.lexsort((y, x))
    rank, weight = np.unique(y[order], return_inverse=True)[1].astype(np.int64), weight[order].astype(float)
    at, total, size = np.arange(len(order)), 0.0, 1
    while size < len(order):
        pair, later = at // (2 * size), (at // size) % 2
        merged = np.argsort((pair * (len(order) + 1) + rank) * 2 + later, kind="stable")
        earlier = np.where(later[merged] == 0, weight[merged], 0)
        # Of the earlier run, what is above a row of the later one: the whole run less what came up to that row.
        upto, ends = np.cumsum(earlier), np.cumsum(np.bincount(pair, np.where(later == 0, weight, 0)))
        total += float(((ends[pair[merged]] - upto) * weight[merged])[later[merged] == 1].sum())
        size *= 2
    return total


def _ranges(cells: DataFrame, column: str, count: int) -> Column:
    """Number of the range of values that a cell falls into; ranges hold about as many cells each."""
    if count == 1:
        return F.lit(0)
    edges = np.unique(cells.agg(F.percentile_approx(column, [i / count for i in range(1, count)], 100 * count)).first()[0])

    @F.pandas_udf("int")
    def place(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, values, side="right").astype(np.int32))

    return place(column)


def kendall_tau_b(df: DataFrame, x: str, y: str, task_cells: int = TASK_CELLS) -> DataFrame:
    """n and Kendall's tau-b of two columns over the rows where both are known.

    Rows are reduced to counts per pair of values, and both columns cut into ranges.
    Discordant pairs of rows are then found in three parts: those within a range of
    ``y``, those within a range of ``x`` but not of ``y``, and all others, for which
    the numbers of the ranges suffice.  No task holds more than one range.
    """
    known = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where("x IS NOT NULL AND y IS NOT NULL")
    cells = cut_lineage(known.groupBy("x", "y").agg(F.count(F.lit(1)).cast("double").alias("c")))
    count = min(MOST_RANGES, max(1, -(-cells.count() // task_cells)))
    cells = cut_lineage(cells.withColumns({"rx": _ranges(cells, "x", count), "ry": _ranges(cells, "y", count)}))

    def discordant(within: str, a: str, b: str) -> DataFrame:
        def count_pairs(group: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"d": [weighted_inversions(group["a"].to_numpy(), group["b"].to_numpy(), group["c"].to_numpy())]})

        reduced = cells.groupBy(F.expr(within).alias("within"), F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b")).agg(F.sum("c").alias("c"))
        return reduced.groupBy("within").applyInPandas(count_pairs, "d double")

    pairs = lambda c: F.col(c) * (F.col(c) - 1) / 2
    found = discordant("ry", "x", "y").unionByName(discordant("rx", "x", "ry")).unionByName(discordant("0", "rx", "ry")).agg(F.sum("d").alias("d"))
    ties = lambda column: cells.groupBy(column).agg(F.sum("c").alias("c")).agg(F.sum(pairs("c")).alias(f"t{column}"))
    sums = cells.agg(F.sum("c").alias("n"), F.sum(pairs("c")).alias("txy"))
    for part in (ties("x"), ties("y"), found):
        sums = sums.join(part, how="inner")
    p = pairs("n")
    score = p - F.col("tx") - F.col("ty") + F.col("txy") - 2 * F.col("d")
    tau = F.try_divide(score, F.sqrt((p - F.col("tx")) * (p - F.col("ty"))))
    return sums.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), tau.alias("tau_b"))
