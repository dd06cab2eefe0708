"""Counting and comparing the elements of array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_in(items: Column | str, value: Column | str) -> Column:
    """How often exactly ``value`` stands in an array column; 0 for a missing or empty array."""
    value = F.lit(value) if isinstance(value, str) else value
    return F.coalesce(F.size(F.filter(items, lambda x: x == value)), F.lit(0)).cast("bigint")
