"""Reshaping: complete contingency grids, long and wide forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def complete_counts(
    df: DataFrame, row_keys: Sequence[str], col_key: str, value: str = "n", weight: str | None = None
) -> DataFrame:
    """Counts (or weight sums) for every present row key and every present column value, zeros filled.

    The grid is completed with ``pivot`` (one aggregate, columns bounded by the
    distinct values of ``col_key``) and turned back into long form, so no
    cross join of the two key sets is needed.
    """
    grouped = df.where(F.col(col_key).isNotNull()).groupBy(*row_keys).pivot(col_key)
    wide = grouped.agg(F.sum(weight) if weight else F.count(F.lit(1)))
    levels = [c for c in wide.columns if c not in row_keys]
    if not levels:
        return wide.select(*row_keys, F.lit(None).cast("string").alias(col_key), F.lit(0).cast("bigint").alias(value))
    wide = wide.select(*row_keys, *[F.coalesce(F.col(_q(c)), F.lit(0)).alias(c) for c in levels])
    return wide.select(
        *row_keys,
        F.inline(F.array(*[F.struct(F.lit(c).alias(col_key), F.col(_q(c)).alias(value)) for c in levels])),
    )


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], var_name: str = "variable", value_name: str = "value") -> DataFrame:
    """Wide to long, keeping missing cells."""
    return df.unpivot(list(ids), list(values), var_name, value_name)


def pivot_with_margins(
    df: DataFrame, row: str, col: str, value: str, agg: str = "sum", margins_name: str = "All"
) -> DataFrame:
    """Pivot table with row totals, column totals and the grand total computed from the raw rows.

    One ``cube`` aggregate computes every cell and margin; the margin rows and
    the margin column are labelled ``margins_name``.  Empty cells are null.
    """
    fn = {"sum": F.sum, "mean": F.avg, "count": F.count, "min": F.min, "max": F.max}[agg]
    cube = df.cube(row, col).agg(fn(value).alias("_v"), F.grouping(row).alias("_gr"), F.grouping(col).alias("_gc"))
    labelled = cube.select(
        F.when(F.col("_gr") == 1, F.lit(margins_name)).otherwise(F.col(row).cast("string")).alias(row),
        F.when(F.col("_gc") == 1, F.lit(margins_name)).otherwise(F.col(col).cast("string")).alias(col),
        "_v",
    )
    wide = labelled.groupBy(row).pivot(col).agg(F.first("_v"))
    levels = [c for c in wide.columns if c not in (row, margins_name)]
    return wide.select(row, *[F.col(_q(c)) for c in sorted(levels)], F.col(_q(margins_name)))


class DuplicateCellError(ValueError):
    """A long-to-wide reshape found two values for one cell."""


def pivot_strict(df: DataFrame, index: str, columns: str, values: str) -> DataFrame:
    """Long to wide without aggregating; two rows for one (index, column) cell is an error."""
    dup = df.groupBy(index, columns).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateCellError(f"duplicate cell ({dup[0][index]!r}, {dup[0][columns]!r})")
    return df.groupBy(index).pivot(columns).agg(F.first(values))


def transpose_small(df: DataFrame, index: str, name: str = "column") -> DataFrame:
    """Swap rows and columns of a small summary table (one output column per ``index`` value)."""
    others = [c for c in df.columns if c != index]
    long = df.select(
        F.col(index).cast("string").alias("_idx"),
        F.inline(F.array(*[F.struct(F.lit(c).alias(name), F.col(_q(c)).cast("double").alias("_v")) for c in others])),
    )
    return long.groupBy(name).pivot("_idx").agg(F.first("_v"))
