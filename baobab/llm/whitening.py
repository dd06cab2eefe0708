"""Whitening of embeddings: their leading components, each scaled to unit variance.

The centred rows are orthogonalised by shifted Cholesky QR.  Each pass over the
data adds up the Gram matrix of the rows as the triangular factors so far leave
them, and yields a further factor.  The factors' product R has the singular values
and right vectors of the rows themselves, without the squared rounding errors of a
plain covariance matrix.  Only matrices of the vectors' dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
PASSES = 3
# Rows of a batch that are handled at a time.
SLICE_ROWS = 4096
# Entries beyond this have no exact integer form in a double.
LARGEST = 2.0**40


class Whitening(NamedTuple):
    """Fitted on ``n`` vectors: sums by dimension, components as columns, their variances, and the total variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float


def usable_vectors(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the entries as doubles, of vectors whose entries are all present and finite.

    Of vectors of several lengths, those of the most frequent length are used.
    Vectors with entries beyond 2**40 count as not finite.
    """
    entries = F.col(column).cast("array<double>")
    whole = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) <= LARGEST))
    rows = vectors.select(F.col(id_column).alias("vec_id"), entries.alias("x")).where(whole & (F.size("x") > 0))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("x") == (lengths["length"] if lengths else 0))


def _integers(column: pa.Array) -> np.ndarray:
    """Vectors as a matrix, their entries as integers."""
    entries = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return np.floor(entries * SCALE).astype(np.int64) + OFFSET


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def _sum_of_products(rows: DataFrame, prepare: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum of the outer products of all prepared rows with themselves; each task sends one matrix on."""
    upper = np.triu_indices(width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in _slices(batches):
            prepared = prepare(_integers(batch.column("x")))
            total += prepared.T @ prepared
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["cell", "value"])

    cells = rows.select("x").mapInArrow(run, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    found, result = cells.toPandas(), np.zeros((width, width))
    cell = found["cell"].to_numpy(dtype=np.int64)
    result[upper[0][cell], upper[1][cell]] = found["value"]
    return result + np.triu(result, 1).T


def _shifted_cholesky(gram: np.ndarray) -> np.ndarray:
    """Upper triangular factor of a Gram matrix that rounding, or dependent columns, may have left indefinite."""
    width = len(gram)
    shift = 11 * (width + 1) * np.finfo(float).eps * np.trace(gram)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(width)).T
        except np.linalg.LinAlgError:
            shift *= 10


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the result of ``usable_vectors``; None if that is empty."""
    first = rows.select(F.size("x").alias("width")).first()
    if first is None:
        return None
    width = first["width"]
    each = rows.select(F.posexplode("x").alias("at", "entry")).withColumn("entry", F.floor(F.col("entry") * SCALE) + OFFSET)
    each = each.groupBy("at").agg(F.count("entry").alias("n"), F.sum("entry").alias("sum"))
    sums = {r["at"]: (r["n"], r["sum"]) for r in each.collect()}
    n, s = sums[0][0], np.array([sums[i][1] for i in range(width)], np.int64)

    factor = np.eye(width)
    for _ in range(PASSES):
        inverse = np.linalg.inv(factor)
        gram = _sum_of_products(rows, lambda x, inverse=inverse: _centred(x, n, s) @ inverse, width)
        if not gram.any():  # all vectors are equal
            return Whitening(n, s, np.eye(width)[:, :components], np.zeros(min(width, components)), 0.0)
        factor = _shifted_cholesky(gram) @ factor
    _, singular, right = np.linalg.svd(factor)
    variances = singular**2 / n
    return Whitening(n, s, right[:components].T, variances[:components], float(variances.sum()))


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean: exact integers up to the one division."""
    return (x * n - sums) / n


def _whitener(fitted: Whitening) -> Callable[[np.ndarray], np.ndarray]:
    # A component without variance says nothing: all its values are 0.
    real = fitted.variances > fitted.variances[0] * 1e-20 if fitted.variances[0] > 0 else np.zeros(len(fitted.variances), bool)
    scaled = np.where(real, fitted.components / np.sqrt(np.where(real, fitted.variances, 1)), 0)
    return lambda x: _centred(x, fitted.n, fitted.sums) @ scaled


def identity_error(rows: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity at most, over components with variance."""
    covariance = _sum_of_products(rows, _whitener(fitted), len(fitted.variances)) / fitted.n
    expected = np.diag((fitted.variances > fitted.variances[0] * 1e-20).astype(float))
    return float(np.abs(covariance - expected).max())


def whiten(rows: DataFrame, fitted: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (an array with a value per component) of each row.

    deviation is the exact sum over dimensions of (n*x - sum)**2; it is missing where
    it doesn't fit into 64 bits.
    """
    turn, n, sums = _whitener(fitted), fitted.n, fitted.sums
    count = len(fitted.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            x = _integers(batch.column("x"))
            off = x * n - sums
            fits = (off.astype(float) ** 2).sum(axis=1) < 2.0**63
            deviation = pa.array((off * off).sum(axis=1), pa.int64(), mask=~fits)
            values = pa.array(turn(x).ravel())
            whitened = pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, count, dtype=np.int32)), values)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), deviation, whitened], ["vec_id", "deviation", "whitened"])

    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, deviation bigint, whitened array<double>"
    return rows.mapInArrow(run, schema)


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The leading components of every vector, one row each.

    ``vectors`` needs ``vec_id`` and ``embedding``.  Entries are turned into integers,
    so that counts, sums and deviations are exact.  Returns vec_id, component (from 1,
    by falling variance), n (vectors used), deviation, whitened, explained (share of
    the total variance; missing if that is 0) and identity_error.  Vectors that are
    missing, empty or hold a missing or infinite entry give no rows; nor does an empty
    table.  Repeated rows and rows without an id count like all others.
    """
    rows = usable_vectors(vectors)
    fitted = fit_whitening(rows, components)
    if fitted is None:
        return rows.selectExpr("vec_id", "1 AS component", "0L AS n", "0L AS deviation", "0D AS whitened", "0D AS explained", "0D AS identity_error")
    error = identity_error(rows, fitted)
    explained = F.array(*(F.lit(float(v / fitted.total) if fitted.total else None).cast("double") for v in fitted.variances))
    return whiten(rows, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
