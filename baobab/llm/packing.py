"""Pack documents into training sequences with little padding.

Each document becomes token ids and an end token.  Full sequences are cut from
long documents, and half a sequence from what remains if that is longer, since
pieces over half a sequence leave gaps that few others fit.  The rest is packed
whole, as a cutting-stock problem: which combinations of lengths fill a
sequence, and how often is each used?  Only the
histogram of lengths reaches the driver.  Column generation solves the linear
program over it, a knapsack prices new combinations, and the rounded plan is
applied to the documents ranked within each length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baobab.llm.common import text_or_empty
from baobab.llm.tokenizers import id_encoder
from baobab.session import cut_lineage

SEQUENCE_TOKENS = 2048
# Lengths are planned in steps of so many tokens, rounded up.
LENGTH_STEP = 8
# Pieces of one length are ranked in so many parts, so that no task ranks them all.
RANK_PARTS = 64

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def _cut(tokenizer_file: str, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = id_encoder(tokenizer_file)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py()) + end
                n = len(ids) // 4
                starts = [*range(0, n, capacity), n]
                if capacity // 2 < n - starts[-2] < capacity:
                    starts.insert(-1, starts[-2] + capacity // 2)
                for start, stop in zip(starts, starts[1:]):
                    piece = ids[4 * start : 4 * stop]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), n))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return run


def _best_pattern(values: np.ndarray, sizes: np.ndarray, counts: np.ndarray, capacity: int) -> np.ndarray:
    """Knapsack: how often to take each size so that the sum of values is largest."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for c in range(1, capacity + 1):
        fit = np.searchsorted(sizes, c, "right")
        best[c] = best[c - 1]
        if fit:
            total = best[c - sizes[:fit]] + values[:fit]
            if total[k := int(total.argmax())] > best[c] + 1e-12:
                best[c], last[c] = total[k], k
    pattern, c = np.zeros(len(sizes), int), capacity
    while c > 0:
        if last[c] < 0:
            c -= 1
        else:
            pattern[last[c]] += 1
            c -= sizes[last[c]]
    return pattern


def plan_patterns(counts: dict[int, int], capacity: int, rounds: int = 5000) -> list[tuple[dict[int, int], int]]:
    """Combinations of sizes that fit ``capacity``, with how often each is used; together they hold all ``counts``.

    Column generation: the simplex method on the linear program that covers all
    counts with as few sequences as possible.  The current prices value the sizes,
    and a knapsack finds the combination that is worth most; at a worth of 1 the
    plan is optimal.  Whole uses are kept; what rounding leaves is packed first-fit
    by decreasing size.
    """
    sizes = np.array(sorted(counts))
    if not len(sizes):
        return []
    need = np.array([counts[s] for s in sizes], float)
    # Each size starts with a pattern of its own; the inverse of the basis is kept up to date.
    patterns = [np.where(sizes == s, capacity // s, 0) for s in sizes]
    inverse = np.diag([1.0 / (capacity // s) for s in sizes])
    use = inverse @ need
    for _ in range(rounds):
        prices = inverse.sum(axis=0)
        new = _best_pattern(prices, sizes, need, capacity)
        if prices @ new <= 1 + 1e-7:
            break
        direction = inverse @ new
        ratio = np.where(direction > 1e-9, use / np.maximum(direction, 1e-9), np.inf)
        out = int(ratio.argmin())
        use -= ratio[out] * direction
        use[out] = ratio[out]
        pivot = inverse[out] / direction[out]
        inverse -= np.outer(direction, pivot)
        inverse[out] = pivot
        patterns[out] = new
    plan, left = [], need.astype(int)
    for pattern, times in zip(patterns, np.floor(np.maximum(use, 0) + 1e-9).astype(int)):
        times = min([int(times), *(left[pattern > 0] // pattern[pattern > 0]).tolist()])
        if times > 0:
            plan.append((pattern, times))
            left = left - times * pattern
    # Fewer pieces than patterns times their sizes are left: a number that doesn't grow with the data.
    while left.any():
        room, pattern = capacity, np.zeros(len(sizes), int)
        for k in range(len(sizes) - 1, -1, -1):
            take = min(int(left[k]), room // int(sizes[k]))
            pattern[k] = take
            room -= take * int(sizes[k])
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, times))
        left = left - times * pattern
    return [({int(s): int(n) for s, n in zip(sizes, p) if n}, t) for p, t in plan]


def _places(plan: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """For each size, rows (first rank, first sequence, pieces of that size a sequence), by rank."""
    places: dict[int, list] = {}
    used: dict[int, int] = {}
    sequence = 0
    for pattern, times in plan:
        for size, n in pattern.items():
            places.setdefault(size, []).append((used.get(size, 0), sequence, n))
            used[size] = used.get(size, 0) + n * times
        sequence += times
    return {size: np.array(rows) for size, rows in places.items()}


def pack_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = SEQUENCE_TOKENS, step: int = LENGTH_STEP
) -> DataFrame:
    """Pieces of all documents, each with its place in a sequence of at most ``capacity`` tokens.

    ``documents`` needs ``doc_id`` and ``text``.  A missing or empty text is its end
    token alone.  One row per piece: doc_id, start (tokens of its document before
    it), length, ids_crc32 (of the ids as little-endian unsigned 32-bit integers),
    doc_tokens, sequence_id and offset.  The places in a sequence follow each other
    without a gap.  Rows that repeat an id are packed like any other document.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text"))
    pieces = texts.mapInArrow(_cut(tokenizer_file, end_id, capacity), PIECES)
    size = F.ceil(F.col("length") / step).cast("int")
    part = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(RANK_PARTS)).cast("int")
    # Encoding is the costly part: its small result is stored before it is read several times.
    pieces = cut_lineage(pieces.withColumn("size", size).withColumn("part", part))

    counts = pieces.groupBy("size", "part").count().orderBy("size", "part").toPandas()
    counts["before"] = counts.groupby("size")["count"].cumsum() - counts["count"]
    offsets = {(s, p): b for s, p, b in zip(counts["size"], counts["part"], counts["before"])}
    plan = plan_patterns({int(s): int(n) for s, n in counts.groupby("size")["count"].sum().items()}, capacity // step)
    shared = documents.sparkSession.sparkContext.broadcast((_places(plan), offsets))

    @F.pandas_udf("sequence_id bigint, slot int")
    def place(sizes: pd.Series, parts: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        places, before = shared.value
        found = []
        for s, p, r in zip(sizes, parts, ranks):
            rank = before[s, p] + r - 1
            rows = places[s]
            first, sequence, n = rows[np.searchsorted(rows[:, 0], rank, "right") - 1]
            found.append((sequence + (rank - first) // n, (rank - first) % n))
        return pd.DataFrame(found, columns=["sequence_id", "slot"])

    rank = F.row_number().over(Window.partitionBy("size", "part").orderBy("doc_id", "start", "ids_crc32"))
    placed = pieces.withColumn("rank", rank).withColumn("at", place("size", "part", "rank"))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("*", "at.*").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset")
    )
