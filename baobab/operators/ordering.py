"""Order-based statistics without moving every row to one task.

A window with no partition key sends the whole table to a single task.  These
operators instead reduce the rows to counts per distinct value, cut the value
range into buckets at approximate quantiles (a short list of boundaries), and
compute prefix sums within each bucket plus the totals of the earlier buckets.
Every step is a distributed aggregate or a window over one bucket.

Results are exact; the approximate boundaries only decide the work split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKETS = 64


def _bucket_bounds(values: DataFrame, col: str, n_buckets: int) -> list:
    """Roughly equal-count bucket boundaries: approximate quantiles for numbers, a sample otherwise."""
    numeric = isinstance(values.schema[col].dataType, T.NumericType)
    if numeric:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        row = values.agg(F.percentile_approx(col, probs, 10000).alias("b")).first()
        bounds = row["b"] if row and row["b"] is not None else []
    else:
        sample = sorted(r[0] for r in values.select(col).orderBy(F.rand(7)).limit(64 * n_buckets).collect() if r[0] is not None)
        step = max(1, len(sample) // n_buckets)
        bounds = sample[step::step]
    return sorted(set(b for b in bounds if b is not None))


def _bucket_expr(col: str, bounds: list) -> Column:
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.size(F.filter(arr, lambda b: b < F.col(col)))


def value_counts_with_prefix(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    weight: str | None = None,
    n_buckets: int = DEFAULT_BUCKETS,
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Distinct non-null values with ``n`` (rows or summed weight) and ``n_before``.

    ``n_before`` is the number (or weight) of rows in the same ``by`` group whose
    value is strictly smaller.  Ranks, the empirical distribution and positions
    in sorted order all follow from these two numbers.  ``also`` names further
    aggregates over the rows of each value.
    """
    by, also = list(by), also or {}
    w = F.col(weight) if weight else F.lit(1)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.sum(w).alias("n"), *[c.alias(k) for k, c in also.items()])
    )
    bounds = _bucket_bounds(counts, value, n_buckets)
    counts = counts.withColumn("_bucket", _bucket_expr(value, bounds))
    totals = counts.groupBy(*by, "_bucket").agg(F.sum("n").alias("_bucket_n"))
    offset_window = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_bucket_n").over(offset_window), F.lit(0))).drop(
        "_bucket_n"
    )
    inner = Window.partitionBy(*by, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    within = counts.withColumn("_inner", F.coalesce(F.sum("n").over(inner), F.lit(0)))
    return within.join(offsets, [*by, "_bucket"], "inner").select(
        *by, value, "n", (F.col("_offset") + F.col("_inner")).alias("n_before"), *also
    )


def counted_rank() -> Column:
    """Average rank of a value's rows, from ``value_counts_with_prefix``; equal values share their mean rank."""
    return F.col("n_before") + (F.col("n") + 1) / 2.0


def counted_ties() -> Column:
    """Sum of t^3 - t over the numbers t of equal values, from ``value_counts_with_prefix``."""
    t = F.col("n").cast("double")
    return F.sum(t * t * t - t)


def average_rank(
    df: DataFrame, value: str, by: Sequence[str] = (), out: str = "rank", n_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Attach the average rank of ``value`` (ties share their mean rank, 1-based) within ``by``."""
    prefix = value_counts_with_prefix(df, value, by, n_buckets=n_buckets)
    ranks = prefix.select(*by, value, (F.col("n_before") + (F.col("n") + 1) / 2.0).alias(out))
    return df.join(ranks, [*by, value], "left")


def competition_rank(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    descending: bool = True,
    out: str = "rank",
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Attach the competition rank (ties share the lowest rank) of ``value`` within ``by``."""
    key = "_neg_value" if descending else value
    src = df.withColumn("_neg_value", -F.col(value)) if descending else df
    prefix = value_counts_with_prefix(src, key, by, n_buckets=n_buckets)
    ranks = prefix.select(*by, key, (F.col("n_before") + 1).cast("int").alias(out))
    joined = src.join(ranks, [*by, key], "left")
    return joined.drop("_neg_value") if descending else joined
