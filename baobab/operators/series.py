"""Regular series of periods, and running figures over them.

A series has one row per calendar period, so its length is bounded by the calendar
and a window over all of it fits one task.  Rows are aggregated to periods first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def complete_periods(df: DataFrame, period: str, step: str, values: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Add the absent periods between the first and the last one (per ``by``) with 0 for each of ``values``.

    ``step`` is an interval, such as ``interval 7 days``.
    """
    span = df.groupBy(*by).agg(F.min(period).alias("_first"), F.max(period).alias("_last")).where(F.col("_first").isNotNull())
    spine = span.select(*by, F.explode(F.sequence("_first", "_last", F.expr(step))).alias(period))
    return spine.join(df, [*by, period], "left").fillna(0, list(values))


def period_window(period: str, by: Sequence[str] = ()) -> WindowSpec:
    return Window.partitionBy(*(by or [F.lit(0)])).orderBy(period)


def percent_change(value: str, window: WindowSpec) -> Column:
    """Change against the period before in percent; missing in the first period and after a value of 0."""
    before = F.lag(value).over(window)
    return F.when(before != 0, 100 * (F.col(value) - before) / before)


def running_mean(value: str, window: WindowSpec) -> Column:
    """Mean of all periods up to and including this one."""
    return F.avg(value).over(window.rowsBetween(Window.unboundedPreceding, 0))


def trailing_mean(value: str, window: WindowSpec, periods: int) -> Column:
    """Mean of this period and those before it; missing until there are ``periods`` of them."""
    frame = window.rowsBetween(1 - periods, 0)
    return F.when(F.count(F.lit(1)).over(frame) == periods, F.avg(value).over(frame))


def is_record(value: str, period: str, window_by: Sequence[str] = ()) -> Column:
    """True for the period with the highest value, the earliest on ties."""
    everything = Window.partitionBy(*(window_by or [F.lit(0)]))
    best = F.min(F.struct(-F.col(value), F.col(period))).over(everything)
    return F.struct(-F.col(value), F.col(period)) == best
