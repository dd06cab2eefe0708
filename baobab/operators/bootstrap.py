"""Bootstrap intervals computed from value counts.

Resampling n rows with replacement from a sample is the same as drawing the
multiplicity of each distinct value from a multinomial law whose weights are
the value counts.  The rows are therefore first reduced to ``(group, value,
count)`` by an aggregate; replicates are then drawn in blocks, one task per
(group, block), each holding only that group's value-count table.  Work and
memory grow with the number of distinct values and replicates, not with rows.
Draws are seeded by (seed, group, block), so results do not depend on
partitioning.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = ("mean", "median")


def weighted_statistic(values: np.ndarray, weights: np.ndarray, statistic: str) -> np.ndarray:
    """Statistic of each replicate row of ``weights`` (R x V) over sorted ``values`` (V)."""
    totals = weights.sum(axis=1)
    if statistic == "mean":
        return (weights * values[None, :]).sum(axis=1) / totals
    cum = np.cumsum(weights, axis=1)
    lo_k = (totals - 1) // 2
    hi_k = totals // 2
    lo = (cum <= lo_k[:, None]).sum(axis=1)
    hi = (cum <= hi_k[:, None]).sum(axis=1)
    return 0.5 * (values[lo] + values[hi])


def value_counts(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """One row per group: sorted distinct values and their counts as two arrays."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("c"))
    grouped = counts.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), "c"))).alias("vc"))
    return grouped.select(*by, F.col("vc.v").alias("values"), F.col("vc.c").alias("counts"))


def replicates(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    statistic: str,
    n_resamples: int,
    seed: int = 0,
    block_size: int = 250,
) -> DataFrame:
    """One row per (group, replicate) with the statistic of one bootstrap resample."""
    if statistic not in STATISTICS:
        raise ValueError(f"statistic must be one of {STATISTICS}")
    by = list(by)
    n_blocks = (n_resamples + block_size - 1) // block_size
    table = value_counts(df, value, by)
    blocks = table.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
    blocks = blocks.repartition(max(1, min(n_blocks * 4, 200)), *by, "block")
    key_types = ", ".join(f"`{k}` {dict(df.dtypes)[k]}" for k in by)
    schema = (key_types + ", " if key_types else "") + "replicate int, stat double"

    def draw(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                vals = np.asarray(rec["values"], dtype="float64")
                cnts = np.asarray(rec["counts"], dtype="int64")
                n = int(cnts.sum())
                block = int(rec["block"])
                start = block * block_size
                r = min(block_size, n_resamples - start)
                tag = zlib.crc32(repr([rec[k] for k in by]).encode())
                rng = np.random.default_rng([seed, tag, block])
                weights = rng.multinomial(n, cnts / n, size=r)
                stats = weighted_statistic(vals, weights, statistic)
                frame = pd.DataFrame({"replicate": np.arange(start, start + r, dtype="int32"), "stat": stats})
                for k in by:
                    frame.insert(0, k, rec[k])
                out.append(frame)
            if out:
                yield pd.concat(out, ignore_index=True)[[*by, "replicate", "stat"]]

    return blocks.mapInPandas(draw, schema)
