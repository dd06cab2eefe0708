"""Approximate search for the vectors with the largest inner products.

Every vector is represented by the order in which it sees a set of pivots, nearest
first.  Distances are taken relative to how close others are to the pivot, or else
a few pivots in the middle of a dense group would be the nearest of them all.  A block of the index has an inverted file for each pivot: the place of that
pivot in the order of each of the block's vectors.  A query reads the files of its
own nearest pivots only, and adds up how far places differ (Spearman's footrule).
The share of vectors with the smallest sums is compared with the query itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 250  # a place fits into a byte
SAMPLE = 1000  # vectors from which pivots are drawn
READ_PIVOTS = 24
# Of each block, the share of vectors to compare, and the number below which a block isn't worth narrowing down.
SHARE = 0.25
LEAST_COMPARED = 64
# Blocks: enough of them to keep a cluster busy, none so large that a task can't hold it.
LEAST_BLOCKS = 16
BLOCK_ROWS = 16_384
BLOCK_BYTES = 64 << 20


class Pivots:
    """Pivots drawn from distinct sample vectors; ``largest`` is the greatest squared length of all vectors.

    A further coordinate gives all vectors the same length: then the largest inner
    product is the least distance.
    """

    def __init__(self, sample: np.ndarray, largest: float, count: int):
        self.largest = largest
        lifted = self._lift(sample)
        self.points = lifted[:count]
        apart = 2 * (largest - self.points @ lifted.T)
        np.fill_diagonal(apart, np.inf)
        third = min(3, len(sample) - 1)
        self.usual = np.sort(apart, axis=1)[:, third - 1] if third else np.zeros(1)

    def _lift(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.sqrt(np.maximum(self.largest - (x**2).sum(axis=1), 0))])

    def _order(self, lifted: np.ndarray) -> np.ndarray:
        return np.argsort(2 * (self.largest - lifted @ self.points.T) - self.usual, axis=1, kind="stable").astype(np.int32)

    def order(self, x: np.ndarray) -> np.ndarray:
        """Pivots by distance from each indexed vector."""
        return self._order(self._lift(x))

    def query_order(self, x: np.ndarray) -> np.ndarray:
        """Pivots by distance from each query; a query's own length doesn't matter."""
        return self._order(np.pad(x * np.sqrt(self.largest / (x**2).sum(axis=1))[:, None], ((0, 0), (0, 1))))


class PermutationIndex(NamedTuple):
    """``rows`` has vec_id, x, places (a byte per pivot) and block."""

    rows: DataFrame
    pivots: Pivots
    n_blocks: int
    dimension: int


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x`` of vectors that have a direction; of rows that repeat an id, the greatest vector."""
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall("x", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), entries.alias("x"))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("x", lambda c: c != 0))
    return rows.groupBy("vec_id").agg(F.max("x").alias("x"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _places(pivots: Pivots):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = pivots.order(_matrix(batch.column("x")))
            places = np.empty(order.shape, np.uint8)
            np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.uint8)[None, :], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([p.tobytes() for p in places], pa.binary())], ["vec_id", "x", "places"])

    return run


def build_index(vectors: DataFrame, pivots: int = PIVOTS) -> PermutationIndex | None:
    """Index all vectors of ``vectors`` (``vec_id``, ``embedding``); None if it has none.

    The pivots are drawn from a sample of 1000 vectors; every vector is
    indexed.  Vectors that are missing, zero, without an id, or hold a missing or
    infinite entry take no part, nor do those of another length than most.
    """
    rows = usable_vectors(vectors)
    square = F.aggregate("x", F.lit(0.0), lambda total, c: total + c * c)
    sizes = rows.groupBy(F.size("x").alias("d")).agg(F.count(F.lit(1)).alias("n"), F.max(square).alias("largest"))
    size = sizes.orderBy(F.desc("n"), "d").first()
    if size is None:
        return None
    rows = rows.where(F.size("x") == size["d"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("x").collect()
    chosen = Pivots(np.array(list(dict.fromkeys(tuple(r["x"]) for r in sample))), size["largest"], pivots)
    block_rows = max(1, min(BLOCK_ROWS, BLOCK_BYTES // (8 * size["d"])))
    n_blocks = max(LEAST_BLOCKS, -(-size["n"] // block_rows))
    indexed = rows.mapInArrow(_places(chosen), "vec_id bigint, x array<double>, places binary")
    return PermutationIndex(indexed.withColumn("block", _part(n_blocks)), chosen, n_blocks, size["d"])


def _part(parts: int) -> F.Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")


def _search(pivots: Pivots, k: int, share: float):
    def run(block: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if block.num_rows and queries.num_rows:
            ids, x = block.column("vec_id").to_numpy(), _matrix(block.column("x"))
            places = np.frombuffer(b"".join(block.column("places").to_pylist()), np.uint8).reshape(len(ids), -1)
            files = np.ascontiguousarray(places.T).astype(np.int16)
            wanted = _matrix(queries.column("x"))
            nearest = pivots.query_order(wanted)[:, :READ_PIVOTS]
            own_places = np.arange(nearest.shape[1], dtype=np.int16)[:, None]
            compared = min(len(ids), max(LEAST_COMPARED, k + 1, int(np.ceil(share * len(ids)))))
            for query_id, query, pivot in zip(queries.column("vec_id").to_pylist(), wanted, nearest):
                footrule = np.abs(files[pivot] - own_places).sum(axis=0, dtype=np.int32)
                # Vectors at equal distance are all compared.
                near = np.flatnonzero(footrule <= np.partition(footrule, compared - 1)[compared - 1])
                near = near[ids[near] != query_id]
                # Summed row by row, so that equal vectors have equal scores wherever they are.
                scores = (x[near] * query).sum(axis=1)
                if len(scores) > k:
                    best = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
                    near, scores = near[best], scores[best]
                order = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(order), query_id, np.int64), ids[near[order]], scores[order]))
        return pa.table([np.concatenate(c) for c in zip(*found)], ["query_id", "vec_id", "score"])

    return run


def search(index: PermutationIndex, queries: DataFrame, k: int = 20, share: float = SHARE) -> DataFrame:
    """The ``k`` indexed vectors with the largest inner products found for each query.

    ``queries`` needs ``vec_id`` and ``embedding``; a query's own id is not among its
    results.  ``share`` is the part of the index that is compared with a query after
    ranking: more finds more.  Returns query_id, rank (from 1), vec_id and score, the
    inner product in double precision; equal scores are ranked by vec_id.  Queries
    without a usable vector have no rows.
    """
    wanted = usable_vectors(queries).where(F.size("x") == index.dimension)
    groups = max(1, -(-wanted.count() // BLOCK_ROWS))
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    blocks = index.rows.withColumn("part", every(groups)).groupBy("block", "part")
    asked = wanted.withColumn("part", _part(groups)).withColumn("block", every(index.n_blocks)).groupBy("block", "part")
    found = blocks.cogroup(asked).applyInArrow(_search(index.pivots, k, share), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``search`` in an index of ``vectors`` made for these queries; without usable vectors the result is empty."""
    index = build_index(vectors)
    if index is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    return search(index, queries, k)
