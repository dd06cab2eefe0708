"""Principal components, k-means, silhouette, agreement indices and Ward clustering.

Everything that touches rows runs on Spark: standardisation and the Gram
matrix are single aggregates, k-means and the Gaussian mixture are MLlib
estimators, and the pairwise silhouette sums are computed tile by tile.  Only
p x p matrices (p features) and Ward's merges over at most a bounded number of
weighted micro-clusters are handled locally.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baobab.operators.components import connected_components
from baobab.operators.joins import broadcast_if_small
from baobab.operators.sums import matrices, summed
from baobab.session import cut_lineage


def standardize(df: DataFrame, exprs: dict[str, Column], keep: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Columns centred and divided by the population standard deviation (divisor n)."""
    base = df.select(*keep, *[e.alias(k) for k, e in exprs.items()])
    st = base.agg(*[F.avg(k).alias(f"m_{k}") for k in exprs], *[F.stddev_pop(k).alias(f"s_{k}") for k in exprs]).first()
    cols = [F.try_divide(F.col(k) - F.lit(st[f"m_{k}"]), F.lit(st[f"s_{k}"])).alias(k) for k in exprs]
    return base.select(*keep, *cols), list(exprs)


@dataclass
class PCAFit:
    features: list[str]
    eigenvalues: np.ndarray
    vectors: np.ndarray  # columns are unit eigenvectors, signs fixed

    def loadings(self) -> np.ndarray:
        return self.vectors * np.sqrt(np.maximum(self.eigenvalues, 0.0))[None, :]

    def project(self, k: int) -> list[Column]:
        out = []
        for j in range(k):
            acc = F.lit(0.0)
            for i, f in enumerate(self.features):
                acc = acc + F.col(f) * F.lit(float(self.vectors[i, j]))
            out.append(acc.alias(f"pc{j + 1}"))
        return out


def fit_pca(z: DataFrame, features: Sequence[str]) -> PCAFit:
    """Eigen-decomposition of the sample covariance (divisor n - 1) of centred columns.

    Each component's sign makes its largest-magnitude loading positive.
    """
    p = len(features)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(p):
        aggs.append(F.sum(features[i]).alias(f"s{i}"))
        for j in range(i, p):
            aggs.append(F.sum(F.col(features[i]) * F.col(features[j])).alias(f"x{i}_{j}"))
    row = z.agg(*aggs).first()
    n = row["n"]
    mean = np.array([row[f"s{i}"] / n for i in range(p)])
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = (row[f"x{i}_{j}"] - n * mean[i] * mean[j]) / (n - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(p):
        i = int(np.argmax(np.abs(vecs[:, j])))
        if vecs[i, j] < 0:
            vecs[:, j] = -vecs[:, j]
    return PCAFit(list(features), vals, vecs)


def best_kmeans(
    z: DataFrame, features: Sequence[str], k: int, n_init: int = 10, seed: int = 0, max_iter: int = 100, parallelism: int = 4
):
    """MLlib k-means (k-means|| starts) run from ``n_init`` seeds; the fit with the lowest inertia wins.

    The starts are fitted concurrently on the cached feature vectors (Spark
    runs the jobs of several threads at once).  Clusters are renumbered by the
    order of their centres, so labels do not depend on which seed won.
    """
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(z).persist()

    def fit(s: int):
        model = KMeans(k=k, seed=seed + s, featuresCol="_features", predictionCol="_raw", maxIter=max_iter, tol=1e-6).fit(assembled)
        return model, model.summary.trainingCost

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, n_init))) as pool:
        fits = list(pool.map(fit, range(n_init)))
    model, cost = min(fits, key=lambda mc: mc[1])
    assembled.unpersist()
    centres = [tuple(c) for c in model.clusterCenters()]
    order = sorted(range(len(centres)), key=lambda i: centres[i])
    relabel = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    labelled = model.transform(assembled).withColumn("cluster", relabel[F.col("_raw")].cast("int")).drop("_raw", "_features")
    return labelled, float(cost), [centres[i] for i in order], assembled


def kmeans_of_each_size(
    rows: DataFrame, sizes: Sequence[int], n_init: int = 10, seed: int = 0, max_iter: int = 100, tol: float = 1e-6
) -> list[tuple[np.ndarray, float]]:
    """For each number of clusters, the centres with the lowest inertia of ``n_init`` starts, and that inertia.

    ``rows`` has the points as an array column ``x`` and should be cached.  All starts
    of all sizes move on together, in one pass over the rows for each step.
    """
    starts = _spread_starts(rows, max(sizes), n_init, seed)
    fits = [start[:k] for k in sizes for start in starts]
    costs, moving = [np.inf] * len(fits), list(range(len(fits)))
    for _ in range(max_iter):
        centres = [fits[i] for i in moving]
        every, width = np.concatenate(centres), fits[0].shape[1]
        ends = np.cumsum([0, *map(len, centres)])

        def part(x: np.ndarray, every=every, ends=ends) -> np.ndarray:
            d = np.column_stack([every * -2, (every**2).sum(1)]) @ np.column_stack([x, np.ones(len(x))]).T
            points, low = np.column_stack([np.ones(len(x)), x]), np.empty((len(ends) - 1, len(x)))
            for i, (a, b) in enumerate(pairwise(ends)):
                d[a:b].min(axis=0, out=low[i])
                np.equal(d[a:b], low[i], out=d[a:b])  # from here on 1 for the nearest centre
            sums = d @ points
            for a, b in pairwise(ends):
                if sums[a:b, 0].sum() > len(x):  # equally near centres: the first one gets the row
                    sums[a:b] = (d[a:b] * (d[a:b].cumsum(axis=0) == 1)) @ points
            return np.concatenate([low.sum(1) + (x**2).sum(), sums.ravel()])

        found = summed(rows, part, len(moving) + len(every) * (width + 1))
        sums = found[len(moving) :].reshape(-1, width + 1)
        for i, cost, (a, b) in zip(list(moving), found, pairwise(ends)):
            n = sums[a:b, :1]
            moved = np.where(n > 0, sums[a:b, 1:] / np.maximum(n, 1), fits[i])
            costs[i] = max(0.0, float(cost))
            if ((moved - fits[i]) ** 2).sum(1).max() <= tol**2:
                moving.remove(i)
            fits[i] = moved
        if not moving:
            break
    best = [min(range(i, i + n_init), key=costs.__getitem__) for i in range(0, len(fits), n_init)]
    return [(fits[i], costs[i]) for i in best]


def _spread_starts(rows: DataFrame, count: int, n_init: int, seed: int) -> list[np.ndarray]:
    """``n_init`` lists of ``count`` rows; each row is drawn with a chance that grows with its squared distance to those before it."""
    starts: list[list] = [[] for _ in range(n_init)]
    for step in range(count):

        def draw(batches: Iterator[pa.RecordBatch], step=step) -> Iterator[pa.RecordBatch]:
            chance, best = np.random.default_rng([seed, step, TaskContext.get().partitionId()]), {}
            for _, x in matrices(batches):
                for i, chosen in enumerate(starts):
                    far = np.min([((x - c) ** 2).sum(1) for c in chosen], axis=0) if chosen else np.ones(len(x))
                    # The least of such waiting times falls to each row with a chance in proportion to its distance.
                    wait = chance.exponential(size=len(x)) / np.maximum(far, 1e-300)
                    at = int(wait.argmin())
                    if i not in best or wait[at] < best[i][0]:
                        best[i] = float(wait[at]), x[at].tolist()
            found = [pa.array(best, pa.int32()), pa.array([w for w, _ in best.values()], pa.float64()), pa.array([x for _, x in best.values()], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(found, names=["i", "wait", "x"])

        drawn = rows.select("x").mapInArrow(draw, "i int, wait double, x array<double>").groupBy("i").agg(F.min_by("x", "wait").alias("x"))
        for r in drawn.collect():
            starts[r["i"]].append(np.array(r["x"]))
    return [np.array(start) for start in starts]


def micro_clusters(z: DataFrame, features: Sequence[str], count: int, seed: int = 0) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Summarise rows by at most ``count`` small k-means clusters: tagged rows, centres and sizes.

    The number is the same for every table, so the summary is as fine for a large
    one as for a small one.  ``micro_cluster`` numbers the clusters by their centres.
    """
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(z)
    model = KMeans(k=count, seed=seed, featuresCol="_features", predictionCol="_raw", maxIter=20).fit(assembled)
    centres = [tuple(c) for c in model.clusterCenters()]
    order = sorted(range(len(centres)), key=centres.__getitem__)
    place = F.array(*[F.lit(order.index(i)) for i in range(len(order))])
    tagged = model.transform(assembled).withColumn("micro_cluster", place[F.col("_raw")]).drop("_raw", "_features")
    rows = tagged.groupBy("micro_cluster").agg(F.count(F.lit(1)).alias("w"), *[F.avg(f).alias(f) for f in features]).orderBy("micro_cluster").collect()
    # A cluster that no row is nearest to has no size; the others move up.
    if len(rows) < len(order):
        found = {r["micro_cluster"]: i for i, r in enumerate(rows)}
        tagged = tagged.withColumn("micro_cluster", F.array(*[F.lit(found.get(i)).cast("int") for i in range(len(order))])[F.col("micro_cluster")])
    return tagged, np.array([[r[f] for f in features] for r in rows]), np.array([r["w"] for r in rows], dtype=float)


# Every part of the rows meets every other one: parts at most, as long as each has no more rows than a task should hold.
PARTS, PART_ROWS = 16, 500_000


def _packs(parts: int):
    """Pack the rows of each part in a batch: the last column of ``x`` numbers a row, the one before it has its label."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            part = x[:, -1].astype(np.int64) % parts
            found = [(int(p), x[part == p].tobytes()) for p in np.unique(part)]
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in found], pa.int32()), pa.array([b for _, b in found], pa.binary())], names=["part", "pack"])

    return pack


def _distance_sums(a: np.ndarray, b: np.ndarray, labels: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the distances from each row of ``a`` to the rows of ``b`` of each label, and the other way round."""
    (x, of_x), (y, of_y) = ((r[:, :-2], (r[:, -2, None] == np.arange(labels)).astype(float)) for r in (a, b))
    left = np.column_stack([-2 * x, (x * x).sum(1), np.ones(len(x))])
    right = np.column_stack([y, np.ones(len(y)), (y * y).sum(1)]).T
    to_a, to_b = np.zeros((len(x), labels)), np.zeros((labels, len(y)))
    # Few rows at a time, so that their distances stay in the processor's cache.
    for j in range(0, len(y), 256):
        near, of_near = right[:, j : j + 256].copy(), of_y[j : j + 256]
        for i in range(0, len(x), 256):
            d = left[i : i + 256] @ near
            np.sqrt(np.maximum(d, 0.0, out=d), out=d)
            if a is b and i == j:
                np.fill_diagonal(d, 0.0)
            to_a[i : i + 256] += d @ of_near
            if a is not b:
                to_b[:, j : j + 256] += of_x[i : i + 256].T @ d
    return to_a, to_b.T


def silhouette_tiles(df: DataFrame, id_col: str, label_col: str, features: Sequence[str]) -> DataFrame:
    """Exact Euclidean silhouette of every row: one row per id with its label and s.

    The rows are dealt to a few parts and travel in packs.  A task takes two parts
    and adds up, for each row and label, the distances to the rows of the other
    part; each distance is computed once.  What is shuffled grows with the rows,
    the work with their square, as the exact statistic requires.
    """
    label = F.col(label_col).cast("string").alias("_label")
    rows = df.select(F.col(id_col).alias("_id"), label, F.array(*[F.col(f).cast("double") for f in features]).alias("x"), F.monotonically_increasing_id().alias("_row"))
    rows = cut_lineage(rows)
    sizes = {r["_label"]: r["n"] for r in rows.where("_label IS NOT NULL").groupBy("_label").agg(F.count(F.lit(1)).alias("n")).collect()}
    names, n = sorted(sizes), rows.count()
    k, parts = len(names), max(min(PARTS, -(-n // 2000)), -(-n // PART_ROWS), 1)
    code = F.coalesce(F.array_position(F.array(*map(F.lit, names)).cast("array<string>"), F.col("_label")) - 1, F.lit(-1))

    def tile(key: tuple, packs: pa.Table) -> pa.Table:
        both = {p.as_py(): [] for p in key}
        for part, pack in zip(packs.column("part").to_pylist(), packs.column("pack").to_pylist()):
            both[part].append(np.frombuffer(pack).reshape(-1, len(features) + 2))
        both = [np.concatenate(found) for found in both.values() if found]
        if len(both) == 1 and key[0] != key[1]:
            both = []
        sums = _distance_sums(both[0], both[-1], k)[: len(both)] if both else []
        ids = [part[:, -1].astype(np.int64) for part in both]
        flat = np.concatenate([np.zeros((0, k)), *sums])
        ends = pa.array(np.arange(len(flat) + 1, dtype=np.int32) * k)
        return pa.table([pa.array(np.concatenate([np.zeros(0, np.int64), *ids])), pa.ListArray.from_arrays(ends, pa.array(flat.ravel()))], names=["_row", "d"])

    numbered = rows.select(F.concat("x", F.array(code.cast("double"), F.col("_row").cast("double"))).alias("x"))
    packs = numbered.mapInArrow(_packs(parts), "part int, pack binary").withColumn("o", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    tiles = packs.select("part", "pack", F.least("part", "o").alias("i"), F.greatest("part", "o").alias("j"))
    met = tiles.repartition(parts * (parts + 1) // 2, "i", "j").groupBy("i", "j").applyInArrow(tile, "_row long, d array<double>")
    sums = cut_lineage(met.groupBy("_row").agg(*[F.sum(F.col("d")[i]).alias(f"d{i}") for i in range(k)]))

    own = F.coalesce(*[F.when(F.col("_label") == name, F.try_divide(f"d{i}", F.lit(sizes[name] - 1))) for i, name in enumerate(names)], F.lit(None).cast("double"))
    others = [F.when(F.col("_label") != name, F.col(f"d{i}") / sizes[name]) for i, name in enumerate(names)]
    a, b = own.alias("a"), F.array_min(F.array(*others, F.lit(None).cast("double"))).alias("b")
    s = F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0))
    per_row = rows.select("_row", "_id", "_label").join(sums, "_row").select("_id", "_label", a, b)
    return per_row.select(F.col("_id").cast("string").alias(id_col), F.col("_label").alias(label_col), F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), s).otherwise(0.0).alias("s"))


def adjusted_rand_index(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row: n and the adjusted Rand index of two labellings (from contingency counts)."""
    cells = df.groupBy(a, b).agg(F.count(F.lit(1)).cast("double").alias("nij"))

    def comb2(c: Column) -> Column:
        return c * (c - 1) / 2

    sum_ij = cells.agg(F.sum(comb2(F.col("nij"))).alias("sij"), F.sum("nij").alias("n"))
    sum_a = cells.groupBy(a).agg(F.sum("nij").alias("ai")).agg(F.sum(comb2(F.col("ai"))).alias("sa"))
    sum_b = cells.groupBy(b).agg(F.sum("nij").alias("bj")).agg(F.sum(comb2(F.col("bj"))).alias("sb"))
    allc = sum_ij.join(sum_a, how="inner").join(sum_b, how="inner")
    expected = F.col("sa") * F.col("sb") / comb2(F.col("n"))
    ari = F.try_divide(F.col("sij") - expected, 0.5 * (F.col("sa") + F.col("sb")) - expected)
    return allc.select(F.col("n").cast("bigint").alias("n"), ari.alias("ari"))


def ward_merges(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Ward linkage of weighted points: rows (i, j, height, size) like a dendrogram table.

    Heights follow the Lance-Williams update, starting from
    sqrt(2 w_i w_j / (w_i + w_j)) times the distance between points.
    """
    m = len(points)
    size = weights.astype(float).copy()
    diff = points[:, None, :] - points[None, :, :]
    d2 = (diff**2).sum(axis=2) * (2 * size[:, None] * size[None, :] / (size[:, None] + size[None, :]))
    np.fill_diagonal(d2, np.inf)
    active = np.ones(m, dtype=bool)
    ids = list(range(m))
    merges = []
    next_id = m
    for _ in range(m - 1):
        masked = np.where(active[:, None] & active[None, :], d2, np.inf)
        flat = int(np.argmin(masked))
        i, j = divmod(flat, m)
        dij = d2[i, j]
        ni, nj = size[i], size[j]
        nk = size
        new = ((nk + ni) * d2[i] + (nk + nj) * d2[j] - nk * dij) / (nk + ni + nj)
        merges.append((ids[i], ids[j], float(np.sqrt(max(dij, 0.0))), ni + nj))
        d2[i, :] = new
        d2[:, i] = new
        d2[i, i] = np.inf
        active[j] = False
        d2[j, :] = np.inf
        d2[:, j] = np.inf
        size[i] = ni + nj
        ids[i] = next_id
        next_id += 1
    return np.array(merges)


def cut_tree(merges: np.ndarray, m: int, k: int) -> np.ndarray:
    """Cluster of each of the m leaves after undoing the last k - 1 merges (labels 0..k-1 by first leaf)."""
    parent = list(range(2 * m))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for step, (a, b, _, _) in enumerate(merges[: m - k]):
        new = m + step
        parent[find(int(a))] = new
        parent[find(int(b))] = new
    roots = [find(i) for i in range(m)]
    order = {}
    return np.array([order.setdefault(r, len(order)) for r in roots])


# A cell's points are summarised by the boxes around those in each field of an 8 x 8 grid.
CELL_FIELDS = 8


def _cell_links(eps: float):
    """Links between a cell and its neighbours, told from the boxes around their core points.

    ``sure``: some box is within ``eps`` of another one as a whole.  Otherwise the
    pairs of boxes whose points may or may not be that close.
    """
    names = ["sure", *(f"{side}{c}" for side in "ab" for c in ("cx", "cy", "fx", "fy"))]

    def run(group: pd.DataFrame) -> pd.DataFrame:
        own, found = group[group["own"]], []
        for _, other in group[~group["own"]].groupby(["cx", "cy"]) if len(own) else []:
            least = most = 0.0
            for low, high in (("x0", "x1"), ("y0", "y1")):
                a0, a1, b0, b1 = own[low].to_numpy()[:, None], own[high].to_numpy()[:, None], other[low].to_numpy(), other[high].to_numpy()
                least = least + np.maximum(0, np.maximum(a0 - b1, b0 - a1)) ** 2
                most = most + np.maximum(a1 - b0, b1 - a0) ** 2
            sure = bool((most <= eps * eps).any())
            pairs = [(0, 0)] if sure else zip(*np.nonzero(least <= eps * eps))
            cell = ["cx", "cy", "fx", "fy"]
            found += [(sure, *own[cell].iloc[i], *other[cell].iloc[j]) for i, j in pairs]
        return pd.DataFrame(found, columns=names).astype({n: "bool" if n == "sure" else "int64" for n in names})

    return run, "sure boolean, " + ", ".join(f"{n} bigint" for n in names[1:])


def dbscan_2d(df: DataFrame, id_col: str, x: str, y: str, eps: float, min_samples: int) -> DataFrame:
    """DBSCAN on two columns: id, cluster (-1 for noise) and is_core.

    Rows are reduced to distinct points with weights, in square cells so small that
    all points of a cell are neighbours.  A cell with ``min_samples`` rows therefore
    has only core points, and no distance inside it is ever computed.  The few
    points of the other cells are joined with the points around them.  Cells are
    linked by comparing boxes around parts of their core points; single points are
    compared only where boxes leave it open.  Clusters are the connected cells.
    Rows without a value in one of the columns are noise.
    """
    side = eps / 2**0.5 * (1 - 1e-12)
    cell_of = lambda c: F.floor(F.col(c) / side).cast("long")
    points = df.groupBy(F.col(x).cast("double").alias("px"), F.col(y).cast("double").alias("py")).agg(F.count(F.lit(1)).alias("w"))
    points = points.where("px IS NOT NULL AND py IS NOT NULL").withColumns({"cx": cell_of("px"), "cy": cell_of("py")})
    points = cut_lineage(points)
    totals = points.groupBy("cx", "cy").agg(F.sum("w").alias("total"))
    points = points.join(broadcast_if_small(totals), ["cx", "cy"])
    sparse = points.where(F.col("total") < min_samples).select("px", "py", "cx", "cy")

    reach = [(i, j) for i in range(-2, 3) for j in range(-2, 3)]
    shifts = lambda pairs: F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in pairs])).alias("o")

    def met(others: DataFrame) -> DataFrame:
        """Points of sparse cells with all ``others`` within ``eps``, and their distance."""
        asking = sparse.select("px", "py", "cx", "cy", shifts(reach)).select("px", "py", (F.col("cx") + F.col("o.i")).alias("cx"), (F.col("cy") + F.col("o.j")).alias("cy"))
        near = others.select("cx", "cy", F.col("px").alias("qx"), F.col("py").alias("qy"), "w")
        squared = (F.col("px") - F.col("qx")) ** 2 + (F.col("py") - F.col("qy")) ** 2
        return asking.join(near, ["cx", "cy"]).withColumn("d2", squared).where(F.col("d2") <= eps * eps)

    crowded = met(points).groupBy("px", "py").agg(F.sum("w").alias("n")).where(F.col("n") >= min_samples).select("px", "py", F.lit(True).alias("crowded"))
    points = cut_lineage(points.join(crowded, ["px", "py"], "left").withColumn("is_core", (F.col("total") >= min_samples) | F.col("crowded").isNotNull()))
    core = points.where("is_core")

    field = lambda p, c: F.least(F.floor((F.col(p) - F.col(c) * side) / (side / CELL_FIELDS)), F.lit(CELL_FIELDS - 1)).cast("long")
    core = core.withColumns({"fx": field("px", "cx"), "fy": field("py", "cy")})
    edges = [f(p).alias(f"{p[1]}{i}") for p in ("px", "py") for i, f in enumerate((F.min, F.max))]
    boxes = core.groupBy("cx", "cy", "fx", "fy").agg(*edges)
    around = boxes.select("*", shifts([o for o in reach if o > (0, 0)]))
    around = around.select(boxes["*"], (F.col("cx") + F.col("o.i")).alias("gx"), (F.col("cy") + F.col("o.j")).alias("gy"), F.lit(False).alias("own"))
    grouped = boxes.select("*", F.col("cx").alias("gx"), F.col("cy").alias("gy"), F.lit(True).alias("own")).unionByName(around)
    compare, schema = _cell_links(eps)
    links = cut_lineage(grouped.groupBy("gx", "gy").applyInPandas(compare, schema))
    cells = ["acx", "acy", "bcx", "bcy"]
    side_points = lambda s: core.select(*[F.col(c).alias(s + c) for c in ("cx", "cy", "fx", "fy", "px", "py")])
    close = links.where("NOT sure")
    for s in "ab":
        close = close.join(side_points(s), [f"{s}{c}" for c in ("cx", "cy", "fx", "fy")])
    close = close.where((F.col("apx") - F.col("bpx")) ** 2 + (F.col("apy") - F.col("bpy")) ** 2 <= eps * eps)
    linked = links.where("sure").select(*cells).unionByName(close.select(*cells)).distinct()

    number = lambda cx, cy: F.shiftleft(F.col(cx), 32) + F.col(cy) + F.lit(1 << 31)
    joined = connected_components(linked.select(number("acx", "acy").alias("a"), number("bcx", "bcy").alias("b")))
    found = core.select("cx", "cy", number("cx", "cy").alias("node")).distinct().join(joined, "node", "left")
    found = found.withColumn("component", F.coalesce("component", "node"))
    names = found.groupBy("component").count().select("component", (F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("component")) - 1).alias("cluster"))
    clusters = broadcast_if_small(cut_lineage(found.join(names, "component").select("cx", "cy", "cluster")))

    # A border point belongs to the cell of its nearest core point.
    border = met(core).groupBy("px", "py").agg(F.min(F.struct("d2", "cx", "cy")).alias("near")).select("px", "py", "near.cx", "near.cy")
    border = border.join(points.where("is_core").select("px", "py"), ["px", "py"], "left_anti")
    labels = points.where("is_core").select("px", "py", "cx", "cy", "is_core").unionByName(border.withColumn("is_core", F.lit(False)))
    labels = labels.join(clusters, ["cx", "cy"]).select("px", "py", "cluster", "is_core")
    out = df.select(id_col, F.col(x).cast("double").alias("px"), F.col(y).cast("double").alias("py")).join(labels, ["px", "py"], "left")
    return out.select(id_col, F.coalesce("cluster", F.lit(-1)).cast("int").alias("cluster"), F.coalesce("is_core", F.lit(False)).alias("is_core"))
