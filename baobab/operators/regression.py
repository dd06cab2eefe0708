"""Linear models fitted from a distributed Gram matrix.

One aggregate computes n, X'X, X'y and y'y (p(p+1)/2 + p + 2 sums, combined
map-side), whatever the number of rows; the p x p system is then solved
locally.  Categorical terms become indicator columns with the first level in
code-point order as baseline, as in formula-based regression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from baobab.functions import distributions as D


def linear(exprs: Sequence[Column], coef: Sequence[float]) -> Column:
    """Sum of the expressions, each times its coefficient."""
    total = F.lit(0.0)
    for e, b in zip(exprs, coef):
        total = total + e * F.lit(float(b))
    return total


@dataclass
class LinearFit:
    terms: list[str]
    exprs: list[Column]
    coef: np.ndarray
    se: np.ndarray
    df_resid: float
    r2: float
    adj_r2: float
    n: int
    inverse: np.ndarray  # of X'X
    sigma2: float

    def predict(self, coef: np.ndarray | None = None) -> Column:
        return linear(self.exprs, self.coef if coef is None else coef)

    def draw(self, random: np.random.Generator) -> tuple[np.ndarray, float]:
        """Coefficients and residual spread as likely as the data make them, not the estimates themselves."""
        sigma = float(np.sqrt(self.sigma2 * self.df_resid / random.chisquare(self.df_resid)))
        return random.multivariate_normal(self.coef, sigma**2 * self.inverse, method="eigh"), sigma


def design(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> tuple[list[str], list[Column]]:
    """Term names and expressions: intercept, numeric columns, then one indicator per non-baseline level."""
    terms, exprs = ["Intercept"], [F.lit(1.0)]
    for c in numeric:
        terms.append(c)
        exprs.append(F.col(c).cast("double"))
    for c in categorical:
        levels = sorted(r[0] for r in df.select(c).where(F.col(c).isNotNull()).distinct().collect())
        for level in levels[1:]:
            terms.append(f"{c}[T.{level}]")
            exprs.append(F.when(F.col(c) == F.lit(level), 1.0).otherwise(0.0))
    return terms, exprs


def fit_ols(df: DataFrame, y: Column, numeric: Sequence[str], categorical: Sequence[str] = ()) -> LinearFit:
    """Ordinary least squares on complete rows of ``df``."""
    terms, exprs = design(df, numeric, categorical)
    p = len(exprs)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y * y).alias("yy")]
    for i in range(p):
        aggs.append(F.sum(exprs[i] * y).alias(f"xy{i}"))
        for j in range(i, p):
            aggs.append(F.sum(exprs[i] * exprs[j]).alias(f"xx{i}_{j}"))
    row = df.agg(*aggs).first()
    n = int(row["n"])
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx{i}_{j}"]
    xty = np.array([row[f"xy{i}"] for i in range(p)])
    inv = np.linalg.pinv(xtx)
    beta = inv @ xty
    rank = np.linalg.matrix_rank(xtx)
    ssr = float(row["yy"] - 2 * beta @ xty + beta @ xtx @ beta)
    ybar = xty[0] / n
    sst = float(row["yy"] - n * ybar * ybar)
    df_resid = n - rank
    sigma2 = ssr / df_resid if df_resid > 0 else float("nan")
    se = np.sqrt(np.maximum(np.diag(inv) * sigma2, 0.0))
    r2 = 1.0 - ssr / sst if sst > 0 else float("nan")
    adj = 1.0 - (1.0 - r2) * (n - 1) / df_resid if df_resid > 0 else float("nan")
    return LinearFit(terms, exprs, beta, se, df_resid, r2, adj, n, inv, sigma2)


def coefficient_table(spark: SparkSession, fit: LinearFit, level: float = 0.95) -> DataFrame:
    """term, coef, se, t, p_value, lower, upper, r2, adj_r2 (one row per term)."""
    crit = D.t_ppf(0.5 + level / 2.0, fit.df_resid)
    rows = []
    for term, b, s in zip(fit.terms, fit.coef, fit.se):
        t = float(b / s) if s > 0 else float("nan")
        rows.append(
            (
                term,
                float(b),
                float(s),
                t,
                float(D.t_two_sided(t, float(fit.df_resid))),
                float(b - crit * s),
                float(b + crit * s),
                float(fit.r2),
                float(fit.adj_r2),
            )
        )
    schema = (
        "term string, coef double, se double, t double, p_value double, lower double, upper double, "
        "r2 double, adj_r2 double"
    )
    return spark.createDataFrame(rows, schema)


@dataclass
class QuantileFit:
    terms: list[str]
    coef: np.ndarray
    n: int
    mean_loss: float


def fit_quantile(
    df: DataFrame, y: Column, numeric: Sequence[str], categorical: Sequence[str] = (), quantile: float = 0.5, gap: float = 2e-5
) -> QuantileFit:
    """Linear model of a conditional quantile, within a share ``gap`` of the least possible loss.

    The loss has a kink at 0, so it is rounded off there and minimised by Newton
    steps, each one aggregate over the rows; then the rounding is narrowed.  At a
    minimum of the rounded loss, its slopes are a solution of the dual problem, whose
    value no coefficients can get below.  That bound tells when to stop.
    ``mean_loss`` is the mean of 2 * (quantile or 1 - quantile) * |residual|: for the
    median, the mean absolute residual.
    """
    start = fit_ols(df, y, numeric, categorical)
    p, coef = len(start.terms), start.coef.copy()
    rows = df.select(y.alias("_y"), *[e.alias(f"_x{i}") for i, e in enumerate(start.exprs)]).persist()
    xs, tilt = [F.col(f"_x{i}") for i in range(p)], 2 * quantile - 1

    def state(coef: np.ndarray, width: float) -> dict:
        """Loss, rounded loss, the dual bound, slope and curvature at ``coef``."""
        r = F.col("_y") - linear(xs, coef)
        s = F.sqrt(r * r + F.lit(width * width))
        slope, bend = r / s + F.lit(tilt), F.lit(width * width) / (s * s * s)
        sums = {"loss": F.abs(r) + tilt * r, "rounded": s + tilt * r, "bound": slope * r}
        sums |= {f"g{i}": slope * xs[i] for i in range(p)} | {f"h{i}_{j}": bend * xs[i] * xs[j] for i in range(p) for j in range(i, p)}
        found = rows.agg(*[F.sum(c).alias(k) for k, c in sums.items()]).first().asDict()
        h = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                h[i, j] = h[j, i] = found[f"h{i}_{j}"]
        return found | {"slope": np.array([found[f"g{i}"] for i in range(p)]), "bend": h}

    width = max(float(np.sqrt(start.sigma2)), 1e-12) if start.df_resid > 0 else 1e-12
    now = state(coef, width)
    best = now["loss"], coef
    for _ in range(200):
        step = np.linalg.pinv(now["bend"], hermitian=True) @ now["slope"]
        gain = float(step @ now["slope"])
        if gain <= gap * now["loss"] / 4:
            if now["loss"] - now["bound"] <= gap * now["loss"] / 2 or width < 1e-12:
                break
            width /= 4
            now = state(coef, width)
            continue
        size, after = 1.0, state(coef + step, width)
        while after["rounded"] > now["rounded"] - 1e-4 * size * gain and size > 1e-6:
            size /= 4
            after = state(coef + size * step, width)
        coef, now = coef + size * step, after
        best = min(best, (now["loss"], coef), key=lambda b: b[0])
    rows.unpersist()
    return QuantileFit(start.terms, best[1], start.n, best[0] / start.n)


def fit_logistic_l2(
    df: DataFrame, label: Column, exprs: list[Column], C: float = 1.0, max_iter: int = 50, tol: float = 1e-10
) -> np.ndarray:
    """Newton solve of 0.5 |w|^2 + C * sum(log-loss) with an unpenalised intercept (last coefficient).

    Each iteration is one aggregate (gradient and Hessian sums over the rows);
    the small linear system is solved locally.  The objective is strictly
    convex, so the minimiser is unique and Newton converges in a few steps.
    """
    n_feat = len(exprs)
    design = df.select(label.cast("double").alias("_y"), *[e.cast("double").alias(f"_x{i}") for i, e in enumerate(exprs)]).persist()
    label = F.col("_y")
    xs = [F.col(f"_x{i}") for i in range(n_feat)] + [F.lit(1.0)]
    p = len(xs)
    w = np.zeros(p)
    pen = np.ones(p)
    pen[-1] = 0.0
    for _ in range(max_iter):
        eta = F.lit(0.0)
        for e, b in zip(xs, w):
            eta = eta + e * F.lit(float(b))
        mu = 1.0 / (1.0 + F.exp(-eta))
        r = mu - label
        v = mu * (1.0 - mu)
        aggs = [F.sum(r * xs[i]).alias(f"g{i}") for i in range(p)]
        aggs += [F.sum(v * xs[i] * xs[j]).alias(f"h{i}_{j}") for i in range(p) for j in range(i, p)]
        row = design.agg(*aggs).first()
        g = C * np.array([row[f"g{i}"] for i in range(p)]) + pen * w
        h = np.diag(pen)
        for i in range(p):
            for j in range(i, p):
                h[i, j] += C * row[f"h{i}_{j}"]
                h[j, i] = h[i, j]
        step = np.linalg.solve(h, g)
        w = w - step
        if np.max(np.abs(step)) < tol:
            break
    design.unpersist()
    return w
