"""Named quality rules and schema summaries for any table.

Row-level rules are fused into one aggregate (one scan); uniqueness needs one
grouped count and reference-list rules one join with the (size-checked)
reference.  Each rule states how nulls count: skipped (an audit before
cleaning) or failing (a check before publishing).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baobab.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class Rule:
    """One named rule; ``kind`` is unique, range, in_reference, numeric, not_null or regex."""

    name: str
    kind: str
    column: str
    low: float | None = None
    high: float | None = None
    pattern: str | None = None
    reference: DataFrame | None = None
    reference_column: str | None = None
    nulls_fail: bool = False


def _row_failure(rule: Rule) -> Column:
    c = F.col(rule.column)
    null = c.isNull()
    if rule.kind == "range":
        bad = ~F.coalesce(c.between(rule.low, rule.high), F.lit(False))
    elif rule.kind == "numeric":
        bad = c.cast("string").try_cast("double").isNull()
    elif rule.kind == "not_null":
        return null
    elif rule.kind == "regex":
        bad = ~F.coalesce(F.regexp_like(c.cast("string"), F.lit(rule.pattern)), F.lit(False))
    else:
        raise ValueError(f"not a row rule: {rule.kind}")
    return F.when(null, F.lit(rule.nulls_fail)).otherwise(bad)


def validate_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """rule, n_failing, passed for every rule."""
    row_rules = [r for r in rules if r.kind not in ("unique", "in_reference")]
    out = None
    if row_rules:
        agg = df.agg(*[F.count_if(_row_failure(r)).alias(f"r{i}") for i, r in enumerate(row_rules)])
        out = agg.select(
            F.inline(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(f"r{i}").cast("bigint").alias("n_failing")) for i, r in enumerate(row_rules)]))
        )
    for r in rules:
        if r.kind == "unique":
            part = df.where(F.col(r.column).isNotNull()).groupBy(r.column).count().where(F.col("count") > 1)
            part = part.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("n_failing"))
            if r.nulls_fail:
                nulls = df.agg(F.count_if(F.col(r.column).isNull()).cast("bigint").alias("n"))
                part = part.join(nulls, how="inner").select((F.col("n_failing") + F.col("n")).alias("n_failing"))
        elif r.kind == "in_reference":
            ref = broadcast_if_small(r.reference.select(F.col(r.reference_column).alias("_ref")).dropDuplicates())
            j = df.join(ref, df[r.column] == ref["_ref"], "left")
            miss = F.col("_ref").isNull() & (F.col(r.column).isNotNull() | F.lit(r.nulls_fail))
            part = j.agg(F.count_if(miss).cast("bigint").alias("n_failing"))
        else:
            continue
        part = part.select(F.lit(r.name).alias("rule"), "n_failing")
        out = part if out is None else out.unionByName(part)
    return out.withColumn("passed", F.col("n_failing") == 0)


def schema_summary(df: DataFrame) -> DataFrame:
    """Column, Spark type, non-null count and row count, from one aggregate."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"), F.col(f"c{i}").cast("bigint").alias("non_null"), F.col("_n").cast("bigint").alias("n_rows"))
        for i, c in enumerate(df.columns)
    ]
    return agg.select(F.inline(F.array(*rows)))
