"""Tail probabilities and quantiles of the common test distributions.

Spark reduces the rows to a few sufficient statistics per group; these
functions then turn each statistic into a p-value or a critical value.  They
are small scalar helpers (continued fractions and quadrature on ``math`` and
NumPy) applied to aggregated rows, never to the raw rows.  Upper tails are
computed directly so that tiny p-values keep their precision.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPS = 1e-15
_TINY = 1e-300


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1.0 - x) / b


def gammaincc(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0.0:
        return 1.0
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(100000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return 1.0 - total * math.exp(-x + a * math.log(x) - math.lgamma(a))
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, 100000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = d if abs(d) > _TINY else _TINY
        c = b + an / c
        c = c if abs(c) > _TINY else _TINY
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def norm_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def norm_sf(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def norm_ppf(p: float) -> float:
    if p <= 0.0:
        return -math.inf
    if p >= 1.0:
        return math.inf
    from statistics import NormalDist

    return NormalDist().inv_cdf(p)


def t_sf(t: float, df: float) -> float:
    """P(T > t) for Student's t with ``df`` degrees of freedom."""
    if df is None or not df > 0 or t is None or math.isnan(t):
        return math.nan
    if math.isinf(df):
        return norm_sf(t)
    tail = 0.5 * betainc(df / 2.0, 0.5, df / (df + t * t))
    return tail if t > 0 else 1.0 - tail


def t_two_sided(t: float, df: float) -> float:
    if t is None or math.isnan(t):
        return math.nan
    return min(1.0, 2.0 * t_sf(abs(t), df))


def t_ppf(p: float, df: float) -> float:
    """Quantile of Student's t (bisection on the tail, exact to about 1e-12)."""
    if p == 0.5:
        return 0.0
    if p < 0.5:
        return -t_ppf(1.0 - p, df)
    target = 1.0 - p
    lo, hi = 0.0, 1.0
    while t_sf(hi, df) > target:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_sf(mid, df) > target:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, hi):
            break
    return 0.5 * (lo + hi)


def f_sf(f: float, d1: float, d2: float) -> float:
    """P(F > f) for the F distribution."""
    if f is None or math.isnan(f) or not d1 > 0 or not d2 > 0:
        return math.nan
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_sf(x: float, df: float) -> float:
    if x is None or math.isnan(x) or not df > 0:
        return math.nan
    return gammaincc(df / 2.0, x / 2.0)


def _phi(values: np.ndarray) -> np.ndarray:
    """Standard normal CDF of every element."""
    flat = np.asarray(values, dtype=float).ravel()
    out = np.fromiter((0.5 * math.erfc(-v / math.sqrt(2.0)) for v in flat), dtype=float, count=flat.size)
    return out.reshape(np.shape(values))


def _gauss_legendre(lo: float, hi: float, n: int, pieces: int = 1) -> tuple[np.ndarray, np.ndarray]:
    x, w = np.polynomial.legendre.leggauss(n)
    edges = np.linspace(lo, hi, pieces + 1)
    xs, ws = [], []
    for a, b in zip(edges[:-1], edges[1:]):
        xs.append(0.5 * (b - a) * x + 0.5 * (b + a))
        ws.append(0.5 * (b - a) * w)
    return np.concatenate(xs), np.concatenate(ws)


def ptukey(q: float, k: int, df: float) -> float:
    """CDF of the studentized range of ``k`` means with ``df`` error degrees of freedom.

    Double Gauss-Legendre quadrature: over the standard normal for the range of
    k means, then over the distribution of the pooled standard deviation.
    """
    if q <= 0:
        return 0.0
    z, wz = _gauss_legendre(-8.5, 8.5, 48, 4)
    dens_z = np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    cdf_z = _phi(z)

    def range_cdf(w: np.ndarray) -> np.ndarray:
        shifted = _phi(z[None, :] - w[:, None])
        inner = dens_z[None, :] * np.clip(cdf_z[None, :] - shifted, 0.0, 1.0) ** (k - 1)
        return k * (inner * wz[None, :]).sum(axis=1)

    if df is None or math.isinf(df) or df > 1e6:
        return float(np.clip(range_cdf(np.array([q]))[0], 0.0, 1.0))
    sd = 1.0 / math.sqrt(2.0 * df)
    lo, hi = max(1e-9, 1.0 - 12 * sd), 1.0 + 12 * sd
    if df < 50:
        lo, hi = 1e-9, 1.0 + 12 * max(sd, 0.2)
    s, ws = _gauss_legendre(lo, hi, 48, 4)
    log_dens = (
        (df / 2.0) * math.log(df)
        - math.lgamma(df / 2.0)
        - (df / 2.0 - 1.0) * math.log(2.0)
        + (df - 1.0) * np.log(s)
        - df * s * s / 2.0
    )
    total = float((np.exp(log_dens) * range_cdf(q * s) * ws).sum())
    return min(1.0, max(0.0, total))


_QTUKEY_CACHE: dict = {}


def qtukey(p: float, k: int, df: float) -> float:
    """Quantile of the studentized range (bisection; cached per (p, k, df))."""
    key = (p, k, df)
    if key not in _QTUKEY_CACHE:
        _QTUKEY_CACHE[key] = _qtukey(p, k, df)
    return _QTUKEY_CACHE[key]


def _qtukey(p: float, k: int, df: float) -> float:
    lo, hi = 0.0, 10.0
    while ptukey(hi, k, df) < p:
        hi *= 2.0
    for _ in range(60):
        mid = 0.5 * (lo + hi)
        if ptukey(mid, k, df) < p:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def log_hypergeom_pmf(a: int, row1: int, col1: int, n: int) -> float:
    """log P(top-left cell = a) for a 2 x 2 table with the given margins."""
    def lchoose(x: int, y: int) -> float:
        return math.lgamma(x + 1) - math.lgamma(y + 1) - math.lgamma(x - y + 1)

    return lchoose(col1, a) + lchoose(n - col1, row1 - a) - lchoose(n, row1)


def fisher_exact_two_sided(a: int, b: int, c: int, d: int, rel_tol: float = 1e-7) -> float:
    """Sum of probabilities of tables (same margins) no more likely than the observed one."""
    row1, col1, n = a + b, a + c, a + b + c + d
    lo, hi = max(0, row1 + col1 - n), min(row1, col1)
    obs = log_hypergeom_pmf(a, row1, col1, n)
    total = 0.0
    for x in range(lo, hi + 1):
        lp = log_hypergeom_pmf(x, row1, col1, n)
        if lp <= obs + math.log1p(rel_tol):
            total += math.exp(lp)
    return min(1.0, total)


# --- vectorised column wrappers for aggregated rows -------------------------------------


def _wrap(fn, *cols: Column) -> Column:
    @F.pandas_udf(T.DoubleType())
    def udf(*series: pd.Series) -> pd.Series:
        out = []
        for vals in zip(*series):
            if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals):
                out.append(None)
            else:
                out.append(fn(*[float(v) for v in vals]))
        return pd.Series(out, dtype="float64")

    return udf(*cols)


def t_two_sided_col(t: Column, df: Column) -> Column:
    return _wrap(t_two_sided, t, df)


def t_ppf_col(p: Column, df: Column) -> Column:
    return _wrap(t_ppf, p, df)


def f_sf_col(f: Column, d1: Column, d2: Column) -> Column:
    return _wrap(f_sf, f, d1, d2)


def chi2_sf_col(x: Column, df: Column) -> Column:
    return _wrap(chi2_sf, x, df)


def norm_two_sided_col(z: Column) -> Column:
    return _wrap(lambda v: min(1.0, 2.0 * norm_sf(abs(v))), z)


def ptukey_sf_col(q: Column, k: Column, df: Column) -> Column:
    return _wrap(lambda a, b, c: max(0.0, 1.0 - ptukey(a, int(b), c)), q, k, df)


def qtukey_col(p: Column, k: Column, df: Column) -> Column:
    return _wrap(lambda a, b, c: qtukey(a, int(b), c), p, k, df)


def fisher_exact_col(a: Column, b: Column, c: Column, d: Column) -> Column:
    return _wrap(lambda w, x, y, z: fisher_exact_two_sided(int(w), int(x), int(y), int(z)), a, b, c, d)


def norm_ppf_expr(p: Column) -> Column:
    """Inverse standard normal CDF as a native Spark expression.

    Rational approximation of P. J. Acklam (relative error below 1.2e-9) with
    separate lower, central and upper regions; stays inside code generation.
    """
    a = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02,
         -3.066479806614716e01, 2.506628277459239e00)
    b = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01,
         -1.328068155288572e01)
    c = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549732539343734e00,
         4.374664141464968e00, 2.938163982698783e00)
    d = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00)
    p_low = 0.02425

    def poly(coef, x):
        acc = F.lit(coef[0])
        for k in coef[1:]:
            acc = acc * x + F.lit(k)
        return acc

    q_low = F.sqrt(-2 * F.log(p))
    low = poly(c, q_low) / (poly(d, q_low) * q_low + 1)
    q_c = p - 0.5
    r = q_c * q_c
    central = poly(a, r) * q_c / (poly(b, r) * r + 1)
    q_up = F.sqrt(-2 * F.log(1 - p))
    up = -poly(c, q_up) / (poly(d, q_up) * q_up + 1)
    return F.when(p < p_low, low).when(p <= 1 - p_low, central).otherwise(up)
