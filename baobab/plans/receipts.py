"""Retail receipts jobs: the clean layer, its journal and validation, and the sales reports.

Every report reads the published clean receipts table.  The clean table is
computed once per input (keyed by a fingerprint of the raw files), validated,
and written as Parquet under the shared working folder; later jobs read the
stored copy instead of re-running the cleaning, so every report downstream of
the clean layer starts from the same published table.
"""

from __future__ import annotations

import difflib
import math
import uuid
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from baobab.functions import text
from baobab.functions.text import digit_pattern, normalize_text, replace_values, strip_accents
from baobab.operators import cleaning
from baobab.operators.cleaning import (
    CLEAN_COLUMNS,
    REGION_SYNONYMS,
    clean_sales_flagged,
    journal_from_flagged,
)
from baobab.operators.joins import assert_unique, broadcast_if_small
from baobab.operators.ordering import competition_rank
from baobab.operators.reshape import complete_counts
from baobab.session import deal_rows, input_fingerprint, work_dir
from baobab.sources.files import TIMESTAMP_FORMAT, code_digest, latest_build, read_csv_copy, write_csv, write_json_lines
from baobab.sources.tables import receipts, region_reference, table_path

# Business limits on the quantity of one receipt line.
QUANTITY_MIN = 1.0
QUANTITY_MAX = 50.0

# Post-cleaning rules, in the order they are reported.
REVALIDATION_RULES = (
    "id_unique",
    "quantity_between_1_and_50",
    "region_in_reference",
    "price_positive",
    "dates_all_parsed",
)


class ValidationError(RuntimeError):
    """A blocking quality rule failed, so the table was not published."""


# --------------------------------------------------------------------------- clean layer


def revalidate(clean: DataFrame, reference: DataFrame) -> DataFrame:
    """Post-cleaning rules; nulls fail.  One row per rule: rule, n_failing, passed."""
    ref = broadcast_if_small(reference.select(F.col("region").alias("_ref")).dropDuplicates())
    ids = deal_rows(clean.select("txn_id"), clean.count(), "txn_id")
    repeated = (
        ids.groupBy("txn_id").count().where(F.col("count") > 1).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("v"))
    )
    flagged = clean.join(ref, clean["region"] == ref["_ref"], "left")
    row_rules = flagged.agg(
        F.count_if(~F.coalesce(F.col("quantity").between(QUANTITY_MIN, QUANTITY_MAX), F.lit(False))).alias(
            "quantity_between_1_and_50"
        ),
        F.count_if(F.col("_ref").isNull()).alias("region_in_reference"),
        F.count_if(~F.coalesce(F.col("unit_price") > 0, F.lit(False))).alias("price_positive"),
        F.count_if(F.col("sale_date").isNull()).alias("dates_all_parsed"),
    )
    id_row = repeated.select(F.lit("id_unique").alias("rule"), F.col("v").cast("bigint").alias("n_failing"))
    other = row_rules.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("n_failing"))
                    for r in REVALIDATION_RULES[1:]
                ]
            )
        )
    )
    return id_row.unionByName(other).withColumn("passed", F.col("n_failing") == 0)


def _refuse_failures(checks: Sequence[Row], blocking_rules: Sequence[str]) -> None:
    failed = [r["rule"] for r in checks if r["rule"] in set(blocking_rules) and not r["passed"]]
    if failed:
        raise ValidationError(f"blocking rules failed, clean receipts not published: {failed}")


def publish_clean_receipts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
    blocking_rules: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Clean the raw receipts, validate and store them; return (clean table, journal).

    The table is rebuilt only when no published copy exists for the same input
    (or when ``overwrite`` asks for a new build).  Each build goes to a new
    folder; the journal is written last and marks the build as published, so
    a failed or refused build is never read.  Rules named in ``blocking_rules``
    must pass on the stored table, whether new or found, else
    :class:`ValidationError` is raised.
    """
    raw_path = table_path(data_dir, "shop_receipts")
    ref_path = table_path(data_dir, "region_ref")
    key = f"{input_fingerprint(spark, raw_path, ref_path)}-{code_digest(cleaning, text)}"
    base = out_dir or f"{work_dir(spark)}/clean_receipts/{key}"
    if not overwrite:
        found = latest_build(spark, base, "journal")
        if found:
            _refuse_failures(spark.read.parquet(f"{found}/validation").collect(), blocking_rules)
            return spark.read.parquet(f"{found}/table"), spark.read.parquet(f"{found}/journal")
    build = f"{base}/{uuid.uuid4().hex}"
    raw = receipts(spark, data_dir)
    ref = region_reference(spark, data_dir)
    clean_sales_flagged(raw, ref).write.mode("errorifexists").parquet(f"{build}/table")
    stored = spark.read.parquet(f"{build}/table")
    checks = revalidate(stored.select(*CLEAN_COLUMNS), ref).collect()
    spark.createDataFrame(checks, "rule string, n_failing bigint, passed boolean").coalesce(1).write.parquet(
        f"{build}/validation"
    )
    _refuse_failures(checks, blocking_rules)
    journal_from_flagged(stored, raw.count()).coalesce(1).write.parquet(f"{build}/journal")
    return stored, spark.read.parquet(f"{build}/journal")


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published clean receipts (columns of the clean schema only)."""
    stored, _ = publish_clean_receipts(spark, data_dir)
    return stored.select(*CLEAN_COLUMNS)


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean receipts usable in revenue reports: region, sale date and amount all known."""
    return clean_table(spark, data_dir).where(
        F.col("region").isNotNull() & F.col("sale_date").isNotNull() & F.col("amount").isNotNull()
    )


def clean_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clean receipts: deduplicated, parsed, normalised, imputed, with the amount."""
    return clean_table(spark, data_dir)


def cleaning_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows each cleaning step changed (five steps)."""
    _, journal = publish_clean_receipts(spark, data_dir)
    return journal


def receipts_revalidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-cleaning rules checked on the stored clean table."""
    return revalidate(clean_table(spark, data_dir), region_reference(spark, data_dir))


# --------------------------------------------------------------------------- raw audits


def raw_rule_failures(raw: DataFrame, reference: DataFrame) -> DataFrame:
    """The raw export with a boolean column per row rule: true where the row breaks it (nulls skipped unless stated)."""
    ref = broadcast_if_small(reference.select(F.col("region").alias("_ref")).dropDuplicates())
    q = F.when(~F.isnan("quantity"), F.col("quantity"))
    rules = {
        "quantity_positive": q <= 0,
        "quantity_at_most_50": q > QUANTITY_MAX,
        "region_in_reference": F.col("_ref").isNull(),
        "price_numeric": F.col("unit_price").isNotNull() & F.col("unit_price").try_cast("double").isNull(),
    }
    flags = {rule: F.coalesce(failing, F.lit(False)) for rule, failing in rules.items()}
    return raw.join(ref, raw["region"] == ref["_ref"], "left").withColumns(flags).drop("_ref")


RAW_ROW_RULES = ("quantity_positive", "quantity_at_most_50", "region_in_reference", "price_numeric")


def receipts_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named quality rules on the raw export, before cleaning (nulls skipped unless stated)."""
    raw = receipts(spark, data_dir)
    repeated = raw.groupBy("txn_id").count().where(F.col("count") > 1).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("v"))
    rules = raw_rule_failures(raw, region_reference(spark, data_dir)).agg(*[F.count_if(r).alias(r) for r in RAW_ROW_RULES])
    id_row = repeated.select(F.lit("id_unique").alias("rule"), F.col("v").cast("bigint").alias("n_failing"))
    other = rules.select(
        F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("n_failing")) for r in RAW_ROW_RULES]))
    )
    return id_row.unionByName(other).withColumn("passed", F.col("n_failing") == 0)


def receipts_latest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per transaction: the most recent export replaces earlier copies.

    An aggregate (``max_by`` on the export time), so each task combines its own
    rows before the shuffle and no transaction's copies need sorting.
    """
    raw = receipts(spark, data_dir)
    cols = raw.columns
    latest = raw.groupBy("txn_id").agg(F.max_by(F.struct(*cols), F.col("exported_at")).alias("r"))
    return latest.select("r.*")


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows and repeated transaction ids in the raw export."""
    raw = receipts(spark, data_dir)
    n = raw.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("txn_id").alias("keys"))
    distinct_rows = raw.dropDuplicates().agg(F.count(F.lit(1)).alias("distinct_rows"))
    out = n.join(distinct_rows, how="inner")
    return out.select(
        F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.col("n_rows") - F.col("distinct_rows")).cast("bigint").alias("dup_rows"),
        (F.col("n_rows") - F.col("keys")).cast("bigint").alias("dup_keys"),
        (F.col("n_rows") == F.col("keys")).alias("key_unique"),
    )


def pattern_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written formats of raw dates and prices: every digit masked as '9', counted."""
    raw = receipts(spark, data_dir).select("sale_date", "unit_price")
    long = raw.select(
        F.inline(
            F.array(
                F.struct(F.lit("sale_date").alias("column_name"), digit_pattern("sale_date").alias("pattern")),
                F.struct(F.lit("unit_price").alias("column_name"), digit_pattern("unit_price").alias("pattern")),
            )
        )
    )
    return long.groupBy("column_name", "pattern").agg(F.count(F.lit(1)).alias("n_rows"))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw quantities outside the business limits, with their counts."""
    q = receipts(spark, data_dir).select("quantity").where(~F.isnan("quantity"))
    bad = q.where((F.col("quantity") <= 0) | (F.col("quantity") > QUANTITY_MAX))
    return bad.groupBy("quantity").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "quantity", F.when(F.col("quantity") <= 0, "low").otherwise("high").alias("side"), "n_rows"
    )


def chunked_quantity_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of raw quantities clipped at zero: each task sums its split, the partial sums are added."""
    q = receipts(spark, data_dir).select("quantity")
    clipped = F.when(~F.isnan("quantity"), F.greatest(F.col("quantity"), F.lit(0.0)))
    return q.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.sum(clipped).alias("total"))


def seeded_sample(df: DataFrame, fraction: float, seed: int, key_cols: Sequence[str] | None = None) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of its content.

    The decision depends only on the row and the seed, so the sample is the same
    on any partitioning or cluster size.
    """
    cols = list(key_cols or df.columns)
    digest = F.md5(F.concat_ws("\u001f", F.lit(str(seed)), *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]))
    u = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / 4294967296.0
    return df.where(u < fraction)


def sample_receipts(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded one-percent sample of the raw receipt rows."""
    return seeded_sample(receipts(spark, data_dir), fraction, seed)


# --------------------------------------------------------------------------- profiling


def profile(df: DataFrame, approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """One row per column: type, missing count and share, distinct count, first non-null value.

    Three single-pass aggregates: null counts, distinct counts, and first
    values.  "First" is in table order: the file path and the row's index
    inside its file, read from the Parquet metadata.  With ``approximate`` the
    distinct counts are HyperLogLog estimates, which merge map-side and need no
    shuffle of the values.  Only one number per column reaches the driver.
    """
    spark = df.sparkSession
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    q = {c: F.col(f"`{c}`") for c in cols}
    nulls = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(q[c].isNull()).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    if approximate:
        distinct = df.agg(*[F.approx_count_distinct(q[c], rsd).alias(f"d{i}") for i, c in enumerate(cols)]).first()
    else:
        distinct = df.agg(*[F.count_distinct(q[c]).alias(f"d{i}") for i, c in enumerate(cols)]).first()
    rows = []
    examples = None
    if not approximate:
        pos = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
        examples = df.agg(*[F.min_by(q[c].cast("string"), F.when(q[c].isNotNull(), pos)).alias(f"e{i}") for i, c in enumerate(cols)]).first()
    n = nulls["_n"]
    for i, c in enumerate(cols):
        row = [c, types[c], int(nulls[f"m{i}"]), int(n), int(distinct[f"d{i}"])]
        if not approximate:
            row.append(examples[f"e{i}"])
        rows.append(tuple(row))
    schema = "column_name string, data_type string, n_missing bigint, _n bigint, n_distinct bigint"
    out = spark.createDataFrame(rows, schema + ("" if approximate else ", example string"))
    pct = F.bround(F.try_divide(F.col("n_missing") * 100.0, F.col("_n")), 2).alias("pct_missing")
    keep = ["n_distinct"] + ([] if approximate else ["example"])
    out = out.select("column_name", "data_type", "n_missing", pct, *keep)
    return out.orderBy(F.col("pct_missing").desc(), "column_name")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the raw receipts with exact distinct counts."""
    return profile(receipts(spark, data_dir))


def table_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the raw receipts with approximate distinct counts (about 2% error)."""
    return profile(receipts(spark, data_dir), approximate=True)


# --------------------------------------------------------------------------- regions


def _normalised_regions(raw: DataFrame) -> Column:
    return replace_values(normalize_text(raw["region"]), REGION_SYNONYMS)


def _best_match(reference_names: list[str], cutoff: float):
    names = sorted(reference_names)

    def best(values: pd.Series) -> pd.DataFrame:
        out_match, out_score = [], []
        for v in values:
            best_name, best_score = None, -1.0
            for name in names:
                s = difflib.SequenceMatcher(None, name, v).ratio()
                if s > best_score or (s == best_score and best_name is not None and name > best_name):
                    best_name, best_score = name, s
            if best_name is not None and best_score >= cutoff:
                out_match.append(best_name)
                out_score.append(best_score)
            else:
                out_match.append(None)
                out_score.append(None)
        return pd.DataFrame({"match": out_match, "score": out_score})

    return best


def fuzzy_match(values: DataFrame, value_col: str, reference_names: list[str], cutoff: float = 0.7) -> DataFrame:
    """Best reference name by Ratcliff-Obershelp similarity, kept when the score reaches ``cutoff``.

    ``values`` should hold distinct values (a short list); each is scored against
    the reference names shipped with the function.
    """
    scorer = _best_match(reference_names, cutoff)
    udf = F.pandas_udf(scorer, T.StructType([T.StructField("match", T.StringType()), T.StructField("score", T.DoubleType())]))
    return values.withColumn("_m", udf(F.col(value_col))).select("*", "_m.match", "_m.score").drop("_m")


def _reference_names(spark: SparkSession, data_dir: str) -> list[str]:
    ref = region_reference(spark, data_dir).select("region").where(F.col("region").isNotNull())
    small = ref.limit(100_001).collect()
    if len(small) > 100_000:
        raise ValueError("region reference too large to ship to every task")
    return sorted({r["region"] for r in small})


def region_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unknown normalised region spelling, the closest reference region (score >= 0.7)."""
    raw = receipts(spark, data_dir)
    ref = region_reference(spark, data_dir).select(F.col("region").alias("raw_value"))
    counted = (
        raw.select(_normalised_regions(raw).alias("raw_value"))
        .where(F.col("raw_value").isNotNull())
        .groupBy("raw_value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .join(F.broadcast(ref.dropDuplicates()), "raw_value", "left_anti")
    )
    matched = fuzzy_match(counted, "raw_value", _reference_names(spark, data_dir))
    return matched.select("raw_value", "match", "score", F.col("n_rows").cast("bigint"))


def region_accent_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accent-free form of every region value of the reference and of the raw receipts."""
    values = (
        region_reference(spark, data_dir)
        .select(F.col("region").alias("value"))
        .unionByName(receipts(spark, data_dir).select(F.col("region").alias("value")))
        .where(F.col("value").isNotNull())
        .dropDuplicates()
    )
    return values.select("value", strip_accents("value").alias("folded"))


def unknown_region_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean region values missing from the reference, with their row counts."""
    ref = broadcast_if_small(region_reference(spark, data_dir).select("region").dropDuplicates())
    clean = clean_table(spark, data_dir).where(F.col("region").isNotNull())
    return clean.join(ref, "region", "left_anti").groupBy("region").agg(F.count(F.lit(1)).alias("n_rows"))


def regions_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference regions without clean sales ('left_only'), unknown clean regions ('right_only'), and both."""
    ref = region_reference(spark, data_dir).select("region", "zone").dropDuplicates(["region"])
    sold = clean_table(spark, data_dir).where(F.col("region").isNotNull()).select("region").dropDuplicates()
    joined = ref.withColumn("_l", F.lit(True)).join(sold.withColumn("_r", F.lit(True)), "region", "full")
    side = (
        F.when(F.col("_l") & F.col("_r"), "both").when(F.col("_l"), "left_only").otherwise("right_only")
    )
    return joined.select("region", F.coalesce(side, F.lit("right_only")).alias("side"), "zone")


def join_validate_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Many-to-one join of clean receipts to the region reference, refused when the reference repeats a key."""
    ref = region_reference(spark, data_dir).select("region")
    assert_unique(ref, ["region"], side="region reference")
    clean = clean_table(spark, data_dir)
    joined = clean.join(broadcast_if_small(ref.withColumn("_hit", F.lit(True))), "region", "left")
    return joined.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_left"),
        F.count_if(F.col("_hit").isNotNull()).cast("bigint").alias("n_matched"),
        F.count_if(F.col("_hit").isNull()).cast("bigint").alias("n_unmatched"),
        F.lit(True).alias("ref_unique"),
    )


# --------------------------------------------------------------------------- revenue reports


def region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, revenue, mean and median basket and shop count per region."""
    rows = report_rows(spark, data_dir)
    return rows.groupBy("region").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_transactions"),
        F.sum("amount").alias("revenue"),
        F.avg("amount").alias("mean_basket"),
        F.median("amount").alias("median_basket"),
        F.count_distinct("shop").cast("bigint").alias("n_shops"),
    )


def sales_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by region, category and month, and every shop ranked by revenue (best and worst flagged)."""
    rows = report_rows(spark, data_dir)
    parts = []
    for level, key in (
        ("region", F.col("region")),
        ("category", F.col("category")),
        ("month", F.date_format("sale_date", "yyyy-MM")),
    ):
        parts.append(
            rows.groupBy(key.alias("key")).agg(
                F.sum("amount").alias("revenue"), F.count(F.lit(1)).cast("bigint").alias("n_transactions")
            ).select(
                F.lit(level).alias("level"),
                "key",
                "revenue",
                "n_transactions",
                F.lit(None).cast("double").alias("mean_basket"),
                F.lit(None).cast("int").alias("rank_revenue"),
                F.lit(None).cast("boolean").alias("is_worst"),
            )
        )
    shops = (
        rows.where(F.col("shop").isNotNull())
        .groupBy(F.col("shop").alias("key"))
        .agg(
            F.sum("amount").alias("revenue"),
            F.count(F.lit(1)).cast("bigint").alias("n_transactions"),
            F.avg("amount").alias("mean_basket"),
        )
    )
    ranked = competition_rank(shops, "revenue", descending=True, out="rank_revenue")
    ranked = competition_rank(ranked, "revenue", descending=False, out="_rank_up")
    parts.append(
        ranked.select(
            F.lit("shop").alias("level"),
            "key",
            "revenue",
            "n_transactions",
            "mean_basket",
            "rank_revenue",
            (F.col("_rank_up") == 1).alias("is_worst"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def payment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region by payment counts with zeros filled and row proportions."""
    rows = report_rows(spark, data_dir)
    grid = complete_counts(rows, ["region"], "payment", "n")
    w = Window.partitionBy("region")
    return grid.select(
        "region",
        "payment",
        F.col("n").cast("bigint").alias("n"),
        (F.col("n") / F.sum("n").over(w)).alias("row_share"),
    )


def payment_mix_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment shares per region and month, and the least-squares monthly trend of each mode's share."""
    rows = report_rows(spark, data_dir).withColumn("month", F.month("sale_date"))
    grid = complete_counts(rows, ["region", "month"], "payment", "n")
    shares = grid.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("region", "month")))
    share_rows = shares.select(
        F.lit("share").alias("kind"),
        "region",
        F.col("month").cast("int").alias("month"),
        "payment",
        "share",
        F.lit(None).cast("double").alias("slope"),
    )
    overall = complete_counts(rows, ["month"], "payment", "n")
    overall = overall.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("month")))
    trend = overall.groupBy("payment").agg(F.regr_slope("share", F.col("month").cast("double")).alias("slope"))
    trend_rows = trend.select(
        F.lit("trend").alias("kind"),
        F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("int").alias("month"),
        "payment",
        F.lit(None).cast("double").alias("share"),
        "slope",
    )
    return share_rows.unionByName(trend_rows)


def revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's percentage of revenue within its region, and over all regions (region null)."""
    rows = report_rows(spark, data_dir)
    by_region = rows.groupBy("region", "category").agg(F.sum("amount").alias("revenue"))
    overall = by_region.groupBy("category").agg(F.sum("revenue").alias("revenue")).select(
        F.lit(None).cast("string").alias("region"), "category", "revenue"
    )
    both = by_region.unionByName(overall)
    total = F.sum("revenue").over(Window.partitionBy("region"))
    return both.select("region", "category", "revenue", F.try_divide(100.0 * F.col("revenue"), total).alias("pct"))


def week_end(c: Column) -> Column:
    """The Sunday that ends the week of a date (the date itself when it is a Sunday)."""
    return F.next_day(F.date_sub(c, 1), "Sun")


def revenue_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per region by day ('D'), week ending Sunday ('W') and month end ('M'), empty periods as 0."""
    rows = report_rows(spark, data_dir)
    periods = {
        "D": (F.col("sale_date"), "interval 1 day"),
        "W": (week_end(F.col("sale_date")), "interval 7 days"),
        "M": (F.last_day("sale_date"), None),
    }
    out = None
    for freq, (period, step) in periods.items():
        agg = rows.groupBy("region", period.alias("period")).agg(F.sum("amount").alias("revenue"))
        span = agg.groupBy("region").agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
        if step:
            spine = span.select("region", F.explode(F.sequence("lo", "hi", F.expr(step))).alias("period"))
        else:
            months = F.sequence(F.trunc("lo", "MM"), F.trunc("hi", "MM"), F.expr("interval 1 month"))
            spine = span.select("region", F.explode(months).alias("first")).select(
                "region", F.last_day("first").alias("period")
            )
        filled = spine.join(agg, ["region", "period"], "left").select(
            "region", F.lit(freq).alias("freq"), "period", F.coalesce("revenue", F.lit(0.0)).alias("revenue")
        )
        out = filled if out is None else out.unionByName(filled)
    return out


def revenue_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per region with previous month, difference, percent change and running total."""
    rows = report_rows(spark, data_dir)
    monthly = rows.groupBy("region", F.last_day("sale_date").alias("period")).agg(F.sum("amount").alias("revenue"))
    w = Window.partitionBy("region").orderBy("period")
    prev = F.lag("revenue").over(w)
    out = monthly.select("region", "period", "revenue", prev.alias("prev_revenue"))
    return out.select(
        "region",
        "period",
        "revenue",
        "prev_revenue",
        (F.col("revenue") - F.col("prev_revenue")).alias("diff"),
        F.when(F.col("prev_revenue") != 0, (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue")).alias(
            "pct_change"
        ),
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_revenue"),
    )


def top_shops_per_region(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k highest-revenue shops of each region (ties by shop code).

    The rank filter lets Spark keep only the top k per region inside each task
    before the shuffle (window group limit), so the flagship shop's region does
    not funnel every shop row into one task.
    """
    rows = report_rows(spark, data_dir).where(F.col("shop").isNotNull())
    shops = rows.groupBy("region", "shop").agg(F.sum("amount").alias("revenue"))
    w = Window.partitionBy("region").orderBy(F.col("revenue").desc(), F.col("shop").asc())
    return (
        shops.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("region", "rank", "shop", "revenue")
    )


def best_sales_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, the day with the highest revenue (earliest on ties)."""
    rows = report_rows(spark, data_dir)
    daily = rows.groupBy("region", "sale_date").agg(F.sum("amount").alias("revenue"))
    best = daily.groupBy("region").agg(
        F.min_by(F.struct("sale_date", "revenue"), F.struct(-F.col("revenue"), F.col("sale_date"))).alias("b")
    )
    return best.select("region", F.col("b.sale_date").alias("best_day"), F.col("b.revenue").alias("revenue"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, quarter, weekday name, day of year, cyclic month and rainy-season flag per dated receipt."""
    clean = clean_table(spark, data_dir).where(F.col("sale_date").isNotNull())
    m = F.month("sale_date")
    return clean.select(
        "txn_id",
        "exported_at",
        m.cast("int").alias("month"),
        F.quarter("sale_date").cast("int").alias("quarter"),
        F.date_format("sale_date", "EEEE").alias("weekday"),
        F.dayofyear("sale_date").cast("int").alias("day_of_year"),
        F.sin(2 * math.pi * m / 12).alias("month_sin"),
        F.cos(2 * math.pi * m / 12).alias("month_cos"),
        m.between(7, 10).alias("rainy_season"),
    )


# --------------------------------------------------------------------------- outliers


def amount_outliers_mad(spark: SparkSession, data_dir: str, threshold: float = 3.5) -> DataFrame:
    """Flag amounts whose robust z-score (median and scaled MAD) exceeds the threshold."""
    from baobab.operators.outliers import mad_flag

    clean = clean_table(spark, data_dir)
    return mad_flag(clean, "amount", threshold).select("txn_id", "exported_at", "amount", "flagged")


def amount_winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap amounts at their 1st and 99th percentiles."""
    from baobab.operators.outliers import winsorize

    clean = clean_table(spark, data_dir)
    return winsorize(clean, "amount", "amount_capped").select("txn_id", "exported_at", "amount_capped")


# --------------------------------------------------------------------------- exports


def export_receipts(clean: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write header CSV and UTF-8 JSON lines (null fields kept) copies; return their folders."""
    csv_dir, json_dir = f"{out_dir}/csv", f"{out_dir}/json"
    write_csv(clean, csv_dir)
    write_json_lines(clean, json_dir)
    return csv_dir, json_dir


def read_exported(spark: SparkSession, folder: str, fmt: str, schema: T.StructType) -> DataFrame:
    if fmt == "csv":
        return read_csv_copy(spark, folder, schema)
    return spark.read.schema(schema).option("timestampNTZFormat", TIMESTAMP_FORMAT).json(folder)


def receipts_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean receipts as CSV and JSON lines, and read the CSV copy back with the clean schema."""
    clean = clean_table(spark, data_dir)
    out = f"{work_dir(spark)}/exports/{uuid.uuid4().hex}"
    csv_dir, _ = export_receipts(clean, out)
    back = read_exported(spark, csv_dir, "csv", clean.schema)
    return back.select("txn_id", "exported_at", "amount")



def regional_price_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, whether unit prices differ between reference regions (Kruskal-Wallis, Holm-adjusted)."""
    from baobab.operators.inference import adjust_pvalues, kruskal_wallis

    ref = broadcast_if_small(region_reference(spark, data_dir).select("region").dropDuplicates())
    rows = clean_table(spark, data_dir).where(F.col("unit_price").isNotNull()).join(ref, "region", "left_semi")
    kw = kruskal_wallis(rows, "unit_price", "region", by=["product"]).where(F.col("df") >= 1)
    tests = kw.select("product", F.col("N").cast("bigint").alias("n"), "h", "df", "p_value")
    adj = adjust_pvalues(tests, "p_value", ["product"])
    return adj.select("product", "n", "h", "df", "p_value", "p_holm", (F.col("p_holm") < 0.05).alias("differs"))


def revenue_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by region (rows) and category (columns) with row, column and grand totals ('All')."""
    from baobab.operators.reshape import pivot_with_margins

    return pivot_with_margins(report_rows(spark, data_dir), "region", "category", "amount", "sum", "All")


def shop_share_of_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shop's revenue and its share of its region's revenue (shops without a code left out)."""
    from baobab.operators.groups import group_transform

    shops = report_rows(spark, data_dir).where(F.col("shop").isNotNull()).groupBy("region", "shop").agg(
        F.sum("amount").alias("revenue")
    )
    return group_transform(shops, ["region"], "revenue", "share", "share_of_region")


def receipts_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types and non-null counts of the raw receipts, with the row count."""
    from baobab.operators.quality import schema_summary

    return schema_summary(receipts(spark, data_dir))
