"""Model-based imputation: nearest neighbours, chained regressions and multiple imputation.

Nearest neighbours are found exactly without comparing every pair: donors are
reduced to distinct feature points (with their count and summed target), put
on a grid, and each recipient only meets the points of its own and adjacent
cells.  A recipient whose tenth neighbour is farther than the cell width goes
to the next round with cells twice as wide, so every answer is the exact
k-nearest mean (tied points at the boundary share the remaining weight).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baobab.operators.regression import fit_ols
from baobab.session import cut_lineage


def _cell(cols: Sequence[str], width: float) -> list[Column]:
    return [F.floor(F.col(c) / F.lit(width)).cast("long").alias(f"_c{i}") for i, c in enumerate(cols)]


def _neighbour_offsets(dims: int) -> Column:
    """All offset vectors in {-1, 0, 1}^dims as an array of arrays."""
    offsets = [[]]
    for _ in range(dims):
        offsets = [o + [d] for o in offsets for d in (-1, 0, 1)]
    return F.array(*[F.array(*[F.lit(v) for v in o]) for o in offsets])


def knn_mean(
    recipients: DataFrame,
    donors: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    k: int = 10,
) -> DataFrame:
    """Exact mean of ``target`` over the k nearest donors (Euclidean on ``features``): key, knn_mean.

    ``recipients`` holds ``key`` and the features; ``donors`` the features and
    the target.  Features must be non-null.

    The first cells are so wide that a few hundred donors are around a recipient on
    average, however many there are.  Where donors are rare, cells are widened until
    the nearest k are certain.
    """
    feats = list(features)
    points = donors.groupBy(*feats).agg(F.count(F.lit(1)).alias("_w"), F.sum(target).alias("_s"))
    points = cut_lineage(points)
    n_points, distinct = points.agg(F.coalesce(F.sum("_w"), F.lit(0)), F.count(F.lit(1))).first()
    width = (50 * k / max(distinct, 1)) ** (1 / len(feats))
    ranges = points.select(*feats).unionByName(recipients.select(*feats)).agg(*[F.max(f) - F.min(f) for f in feats]).first()
    extent = max((r or 0.0 for r in ranges), default=0.0)
    pending = recipients.select(key, *feats)
    results = None
    while True:
        last = width > extent  # then every donor is in a neighbouring cell
        rc = pending.select(key, *[F.col(f).alias(f"_r{i}") for i, f in enumerate(feats)], *_cell(feats, width))
        probe = rc.select("*", F.explode(_neighbour_offsets(len(feats))).alias("_off")).select(
            key, *[f"_r{i}" for i in range(len(feats))],
            *[(F.col(f"_c{i}") + F.col("_off")[i]).alias(f"_c{i}") for i in range(len(feats))],
        )
        pc = points.select("*", *_cell(feats, width))
        cand = probe.join(pc, [f"_c{i}" for i in range(len(feats))])
        d2 = sum(((F.col(f"_r{i}") - F.col(f)) ** 2 for i, f in enumerate(feats)), F.lit(0.0))
        cand = cand.select(key, *feats, F.sqrt(d2).alias("_d"), "_w", "_s")
        w = Window.partitionBy(key).orderBy("_d", *feats).rowsBetween(Window.unboundedPreceding, -1)
        ranked = cand.select("*", F.coalesce(F.sum("_w").over(w), F.lit(0)).alias("_before"))
        used = ranked.where(F.col("_before") < k)
        take = F.least(F.col("_w"), F.lit(k) - F.col("_before"))
        per = used.groupBy(key).agg(
            F.sum(take * F.col("_s") / F.col("_w")).alias("_num"),
            F.sum(take).alias("_n"),
            F.max("_d").alias("_reach"),
        )
        enough = (F.col("_n") >= min(k, n_points)) & ((F.col("_reach") <= width) | F.lit(last))
        done = per.where(enough).select(key, (F.col("_num") / F.col("_n")).alias("knn_mean"))
        done = cut_lineage(done)
        results = done if results is None else results.unionByName(done)
        pending = pending.join(done.select(key), key, "left_anti")
        pending = cut_lineage(pending)
        if last or pending.limit(1).count() == 0:
            break
        width *= 2
    return results


def chained_regression_fill(
    df: DataFrame,
    key: str,
    incomplete: Sequence[str],
    complete: Sequence[str],
    max_rounds: int = 10,
    tol: float = 1e-3,
) -> tuple[DataFrame, int]:
    """Chained-equation fill: start from means, regress each incomplete column on all others, repeat.

    Each regression is an OLS fit from one Gram-matrix aggregate; filled values
    replace only the originally missing cells.  Lineage is cut after every round.
    Stops when the largest change relative to the largest value falls below ``tol``.
    """
    cols = list(incomplete)
    means = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    cur = df.select(
        key, *complete, *[F.col(c).isNull().alias(f"_miss_{c}") for c in cols],
        *[F.coalesce(F.col(c).cast("double"), F.lit(means[c])).alias(c) for c in cols],
    )
    cur = cut_lineage(cur)
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        before = [F.col(c).alias(f"_before_{c}") for c in cols]
        cur = cur.select("*", *before)
        for c in cols:
            others = [o for o in cols if o != c] + list(complete)
            fit = fit_ols(cur.where(~F.col(f"_miss_{c}")), F.col(c), others)
            cur = cur.withColumn(c, F.when(F.col(f"_miss_{c}"), fit.predict()).otherwise(F.col(c)))
        cur = cut_lineage(cur)
        change = cur.agg(
            F.greatest(*[F.max(F.abs(F.col(c) - F.col(f"_before_{c}"))) for c in cols]).alias("d"),
            F.greatest(*[F.max(F.abs(c)) for c in cols]).alias("m"),
        ).first()
        cur = cur.drop(*[f"_before_{c}" for c in cols])
        if change["m"] and change["d"] / change["m"] < tol:
            break
    return cur.drop(*[f"_miss_{c}" for c in cols]), rounds
