"""Join helpers: size-checked broadcasts and key validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have to be shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``limit`` rows.

    Larger tables are returned unmarked and join by shuffle.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


class DuplicateKeyError(ValueError):
    """A join side that must be unique on its key is not."""


def assert_unique(df: DataFrame, keys: Sequence[str], side: str = "right") -> None:
    """Raise :class:`DuplicateKeyError` when a key value occurs more than once."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(5).collect()
    if dup:
        examples = ", ".join(str(tuple(r[k] for k in keys)) for r in dup)
        raise DuplicateKeyError(f"{side} side is not unique on {list(keys)}: {examples}")


def join_with_indicator(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Full outer join tagging each row 'both', 'left_only' or 'right_only'; missing keys can match each other."""
    lk = left.withColumn("_in_left", F.lit(True))
    rk = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys]).withColumn(
        "_in_right", F.lit(True)
    )
    cond = [lk[k].eqNullSafe(rk[f"_r_{k}"]) if null_safe else lk[k] == rk[f"_r_{k}"] for k in keys]
    joined = lk.join(rk, cond, "full")
    side = F.when(F.col("_in_left") & F.col("_in_right"), "both").when(F.col("_in_left"), "left_only").otherwise("right_only")
    merged_keys = [F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys]
    rest = [c for c in joined.columns if c not in keys and not c.startswith("_r_") and c not in ("_in_left", "_in_right")]
    return joined.select(*merged_keys, *rest, side.alias("merge"))


def align_combine(left: DataFrame, right: DataFrame, key: str, a: str, b: str, op: str = "*") -> DataFrame:
    """Combine two keyed series on the union of keys; missing where either side lacks the key."""
    j = left.select(key, F.col(a).alias("_a")).join(right.select(key, F.col(b).alias("_b")), key, "full")
    ops = {"*": F.col("_a") * F.col("_b"), "+": F.col("_a") + F.col("_b"), "-": F.col("_a") - F.col("_b"), "/": F.try_divide("_a", "_b")}
    return j.select(key, ops[op].alias("value"))
