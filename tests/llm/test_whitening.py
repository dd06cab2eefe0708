import numpy as np
import pytest
from pyspark.sql import functions as F

from baobab.llm.whitening import whitened_components

SCHEMA = "vec_id bigint, embedding array<float>"


def direct(rows):
    """Whitening by the eigenvectors of the covariance, with Python's own integers."""
    rows = [(i, [int(np.floor(1024 * float(c))) + 100_000 for c in v]) for i, v in rows if v and all(c is not None and np.isfinite(c) for c in v)]
    n, sums = len(rows), [sum(c) for c in zip(*(v for _, v in rows))]
    off = np.array([[(x * n - s) / n for x, s in zip(v, sums)] for _, v in rows])
    values, vectors = np.linalg.eigh(off.T @ off / n)
    order = np.argsort(-values)
    deviation = {i: sum((x * n - s) ** 2 for x, s in zip(v, sums)) for i, v in rows}
    return n, deviation, dict(zip((i for i, _ in rows), off @ vectors[:, order[:8]] / np.sqrt(values[order[:8]]))), values[order] / values.sum()


def test_components_equal_eigenvectors(spark, odd):
    data = spark.read.parquet(f"{odd}/embeddings.parquet")
    bad = spark.createDataFrame([(-1, [1.0] * 63 + [None]), (-2, [float("nan")] * 64), (-3, [float("inf")] * 64), (-4, []), (-5, None)], SCHEMA)
    data = data.select("vec_id", "embedding", F.lit("a").alias("x"), F.lit(1).alias("n")).unionByName(bad, allowMissingColumns=True)
    n, deviation, whitened, explained = direct([(r["vec_id"], r["embedding"]) for r in data.collect()])
    got = whitened_components(data).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == 8 * n and set(got["n"]) == {n} and set(got["vec_id"]) == set(deviation)
    assert all(deviation[i] == d for i, d in zip(got["vec_id"], got["deviation"]))
    expected = np.array([whitened[i] for i in sorted(whitened)])
    values = got["whitened"].to_numpy().reshape(n, 8)
    np.testing.assert_allclose(values * np.sign((values * expected).sum(axis=0)), expected, atol=1e-8)
    np.testing.assert_allclose(got["explained"][:8], explained[:8], rtol=1e-9)
    assert got["identity_error"].nunique() == 1 and got["identity_error"].iloc[0] < 1e-9


def test_vectors_that_span_few_dimensions(spark):
    rows = [(i, [float(i), 2.0 * i, 5.0]) for i in range(20)] + [(None, [3.0, 1.0, 5.0])] * 2
    got = whitened_components(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert len(got) == 22 * 3 and got["identity_error"].iloc[0] < 1e-9
    assert (got.loc[got["component"] == 3, "whitened"].abs() < 1e-6).all()
    assert got.groupby("component")["explained"].first().sum() == pytest.approx(1)


def test_tables_without_variance_or_rows(spark):
    same = whitened_components(spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], SCHEMA)).toPandas()
    assert set(same["whitened"]) == {0.0} and set(same["deviation"]) == {0} and same["explained"].isna().all()
    empty = whitened_components(spark.createDataFrame([(1, None)], SCHEMA))
    assert empty.collect() == [] and empty.columns == list(same.columns)
