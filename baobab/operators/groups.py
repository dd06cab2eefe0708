"""Group-level transforms without moving a hot group into one task.

Group statistics come from an aggregate (combined map-side) and reach the rows
through a join on the group key, instead of a window that would send every
row of a large group to the same task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baobab.operators.ordering import value_counts_with_prefix


def group_transform(df: DataFrame, keys: Sequence[str], value: str, how: str = "share", out: str | None = None) -> DataFrame:
    """Attach a group statistic to each row: 'share' of the group sum, 'gap_to_mean' or 'ratio_to_median'."""
    keys = list(keys)
    stats = df.groupBy(*keys).agg(F.sum(value).alias("_sum"), F.avg(value).alias("_mean"), F.median(value).alias("_median"))
    j = df.join(stats, keys, "left")
    v = F.col(value)
    expr = {
        "share": F.try_divide(v, F.col("_sum")),
        "gap_to_mean": v - F.col("_mean"),
        "ratio_to_median": F.try_divide(v, F.col("_median")),
    }[how]
    return j.withColumn(out or f"{value}_{how}", expr).drop("_sum", "_mean", "_median")


def share_of_total(agg: DataFrame, value: str, out: str = "pct") -> DataFrame:
    """Percentage of the grand total for each row of an aggregated table."""
    total = agg.agg(F.sum(value)).first()[0]
    return agg.withColumn(out, F.try_divide(100.0 * F.col(value), F.lit(total)))


def filter_groups(df: DataFrame, keys: Sequence[str], condition: Column) -> DataFrame:
    """All rows of the groups whose aggregate ``condition`` holds (aggregate, then semi join)."""
    keep = df.groupBy(*keys).agg(condition.alias("_keep")).where("_keep").select(*keys)
    return df.join(keep, list(keys), "left_semi")


def arg_max(df: DataFrame, keys: Sequence[str], value: str, label: str) -> DataFrame:
    """Per group, the ``label`` with the largest ``value``; the smallest label wins ties."""
    return df.groupBy(*keys).agg(
        F.min_by(F.struct(F.col(label).alias(label), F.col(value).alias(value)), F.struct(-F.col(value), F.col(label))).alias("_b")
    ).select(*keys, f"_b.{label}", f"_b.{value}")


def slice_by_position(df: DataFrame, order_key: str, start: int, stop: int, step: int = 1) -> DataFrame:
    """Rows at 0-based positions start, start + step, ... < stop in ``order_key`` order (the key must be unique).

    Positions come from bucketed prefix counts, so no task holds the whole table.
    """
    pos = value_counts_with_prefix(df, order_key).select(order_key, F.col("n_before").alias("_pos"))
    keep = (F.col("_pos") >= start) & (F.col("_pos") < stop) & (F.pmod(F.col("_pos") - start, F.lit(step)) == 0)
    return df.join(pos.where(keep), order_key).drop("_pos")


def row_aggregate(cols: Sequence[str], how: str = "sum") -> Column:
    """Sum or mean across columns of each row, skipping missing cells."""
    arr = F.filter(F.array(*[F.col(c).cast("double") for c in cols]), lambda x: x.isNotNull())
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return total if how == "sum" else F.try_divide(total, F.size(arr))
