"""Several logistic regressions fitted side by side, with one pass over the rows for each Newton step."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baobab.operators.sums import summed


@dataclass
class LogisticFit:
    coef: np.ndarray  # one for each column of the design, 0 for those left out
    log_likelihood: float


def _newton_step(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Solve for the step; directions in which the likelihood is flat get none."""
    scale = np.sqrt(np.where(np.diag(curvature) > 0, np.diag(curvature), 1.0))
    return np.linalg.pinv(curvature / np.outer(scale, scale), rcond=1e-13, hermitian=True) @ (gradient / scale) / scale


def fit_logistic_sets(
    df: DataFrame, design: Sequence[Column], hits: Column, trials: Column, sets: Sequence[Sequence[int]], penalty: float = 0.0, gap: float = 1e-6, max_steps: int = 100
) -> list[LogisticFit]:
    """Fit one model for each set of design columns; the first column of a set is its intercept.

    A row stands for ``trials`` equal cases of which ``hits`` have the outcome.
    Each model maximises its log-likelihood less ``penalty`` / 2 times the squared
    coefficients (intercept excepted), up to ``gap``.  Where the maximum is only
    approached, as for a group without any hits, coefficients grow until the
    likelihood is that close to its limit.
    """
    rows = df.select(F.array(hits.cast("double"), trials.cast("double"), *[c.cast("double") for c in design]).alias("x")).persist()
    sets = [np.array(s, dtype=int) for s in sets]
    at = [np.zeros(len(s)) for s in sets]
    trial, best, steps = list(at), [-np.inf] * len(sets), [np.zeros(len(s)) for s in sets]
    open_sets = list(range(len(sets)))
    ridge = [penalty * np.r_[0.0, np.ones(len(s) - 1)] for s in sets]
    for _ in range(max_steps):
        jobs = [(sets[i], trial[i]) for i in open_sets]

        def part(x: np.ndarray, jobs=jobs) -> np.ndarray:
            y, n, out = x[:, 0], x[:, 1], []
            for columns, coef in jobs:
                d = x[:, columns + 2]
                eta = d @ coef
                small = np.exp(-np.abs(eta))
                chance = np.where(eta > 0, 1.0, small) / (1 + small)
                spread = n * small / (1 + small) ** 2
                out += [[y @ eta - n @ np.logaddexp(0.0, eta)], (y - n * chance) @ d, ((d * spread[:, None]).T @ d).ravel()]
            return np.concatenate(out)

        found, start = summed(rows, part, sum(1 + len(s) + len(s) ** 2 for s, _ in jobs)), 0
        for i in list(open_sets):
            p = len(sets[i])
            value, gradient, curvature = found[start], found[start + 1 : start + 1 + p], found[start + 1 + p : start + 1 + p + p * p].reshape(p, p)
            start += 1 + p + p * p
            value -= 0.5 * ridge[i] @ trial[i] ** 2
            if value < best[i] - 1e-12 * abs(best[i]):  # the step went too far
                steps[i] = steps[i] / 2
                trial[i] = at[i] + steps[i]
                continue
            at[i], best[i] = trial[i], value
            gradient = gradient - ridge[i] * at[i]
            steps[i] = _newton_step(gradient, curvature + np.diag(ridge[i]))
            if gradient @ steps[i] <= gap:
                open_sets.remove(i)
            trial[i] = at[i] + steps[i]
        if not open_sets:
            break
    rows.unpersist()
    fits = []
    for s, coef, value in zip(sets, at, best):
        whole = np.zeros(len(design))
        whole[s] = coef
        fits.append(LogisticFit(whole, float(value + 0.5 * penalty * coef[1:] @ coef[1:])))
    return fits
