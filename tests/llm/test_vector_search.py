import numpy as np
import pytest
from pyspark.sql import functions as F

from baobab.llm.vector_search import build_index, nearest_vectors, search

SCHEMA = "vec_id bigint, embedding array<double>"


def nearest(rows, queries, k=20):
    """The true neighbours of each query, by comparing it with every row."""
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=float)
    found = {}
    for q, v in queries:
        scores = (x * np.array(v, dtype=float)).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        found[q] = [(int(ids[i]), float(scores[i])) for i in order]
    return found


def results(found):
    lists = {}
    for r in sorted(found.collect(), key=lambda r: (r["query_id"], r["rank"])):
        assert r["rank"] == len(lists.setdefault(r["query_id"], [])) + 1
        lists[r["query_id"]].append((r["vec_id"], r["score"]))
    return lists


def recall(got, true):
    return np.mean([len({i for i, _ in got[q]} & {i for i, _ in t}) / len(t) for q, t in true.items()])


@pytest.mark.parametrize("kind", ["any direction", "one large group", "unequal lengths"])
def test_recall_against_all_rows(spark, kind):
    draw = np.random.default_rng(7)
    x = draw.normal(size=(8000, 64))
    if kind == "one large group":
        x[:3000] = x[0] + 0.1 * draw.normal(size=(3000, 64))
    if kind != "unequal lengths":
        x /= np.linalg.norm(x, axis=1)[:, None]
    else:
        x *= draw.lognormal(size=(8000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    data = spark.createDataFrame(rows, SCHEMA)
    got, true = results(search(build_index(data), data.where("vec_id % 20 = 0"))), nearest(rows, rows[::20])
    assert recall(got, true) >= 0.9
    assert all(len(r) == 20 and r == sorted(r, key=lambda c: (-c[1], c[0])) for r in got.values())
    score = {(q, i): float((x[q] * x[i]).sum()) for q, r in got.items() for i, _ in r}
    assert all(s == pytest.approx(score[q, i], rel=1e-12) for q, r in got.items() for i, s in r)


def test_odd_vectors_ties_and_small_tables(spark, odd):
    data = spark.read.parquet(f"{odd}/embeddings.parquet").withColumn("x", F.lit(1)).withColumn("block", F.lit("a"))
    same = [0.5] * 64
    extra = [(-i, same) for i in range(1, 31)] + [(-40, [0.0] * 64), (-41, [None] + same[1:]), (-42, [float("nan")] * 64), (-43, [float("inf")] * 64), (-44, [1.0]), (None, same), (-1, same)]
    data = data.unionByName(spark.createDataFrame(extra, SCHEMA), allowMissingColumns=True)
    usable = {r["vec_id"]: r["embedding"] for r in data.collect() if r["embedding"] and len(r["embedding"]) == 64 and r["vec_id"] not in (None, -40, -41, -42, -43)}
    got = results(search(build_index(data), data.where("vec_id % 20 = 0 OR vec_id < 0")))
    true = nearest(list(usable.items()), [(i, v) for i, v in usable.items() if i % 20 == 0 or i < 0])
    assert got.keys() == true.keys()
    assert {q: [i for i, _ in r] for q, r in got.items()} == {q: [i for i, _ in r] for q, r in true.items()}


def test_few_rows_and_none(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0])]
    data = spark.createDataFrame(rows, SCHEMA)
    assert results(search(build_index(data), data.where("vec_id = 0"))) == {0: [(1, 2.0), (2, 2.0)]}
    assert search(build_index(data), data.limit(0)).collect() == []
    assert nearest_vectors(data.limit(0), data).collect() == []
