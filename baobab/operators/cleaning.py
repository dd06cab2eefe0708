"""Cleaning of the raw till exports into typed receipts, with an audit journal.

The steps follow the sales cleaning rules: drop exact repeats (before any
normalising), parse dates and prices, normalise region spellings and map
synonyms, blank impossible quantities, fill missing quantities with the
product's median, default the payment mode and derive the amount.

Scale notes: exact repeats are found by row digests, so only rows whose digest
occurs more than once are shuffled whole.  The exact-percentile buffer of a
product's median holds one entry per distinct quantity, not per row.  Medians and the region list
are sent to all tasks after a check of their size, so the rows stay where they are.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baobab.functions.text import normalize_text, parse_date_multi, parse_number, replace_values
from baobab.operators.joins import broadcast_if_small
from baobab.session import cut_lineage, deal_rows

# Region synonyms of the sales export: short forms of Saint-Marel.
REGION_SYNONYMS = {"St-Marel": "Saint-Marel"}

# Payment label given to receipts whose mode was not recorded.
UNKNOWN_PAYMENT = "Inconnu"

# Columns of the clean receipts table, in order.
CLEAN_COLUMNS = (
    "txn_id",
    "sale_date",
    "region",
    "shop",
    "product",
    "category",
    "unit_price",
    "quantity",
    "quantity_imputed",
    "payment",
    "amount",
    "exported_at",
    "source_file",
)

# Journal steps, in the order the cleaning performs them.
JOURNAL_STEPS = (
    "duplicates_removed",
    "dates_unparsed",
    "regions_unknown",
    "quantities_invalid",
    "quantities_imputed",
)


# Digests of repeated rows that may be sent to all tasks, 8 bytes each.
DIGEST_LIMIT = 4_000_000


@dataclass(frozen=True)
class SalesCleaningRules:
    """Parameters of the sales cleaning; the defaults are the project's rules."""

    synonyms: dict = field(default_factory=lambda: dict(REGION_SYNONYMS))
    min_quantity_exclusive: float = 0.0
    max_quantity: float = 50.0
    unknown_payment: str = UNKNOWN_PAYMENT


def _known_region_flag(df: DataFrame, reference: DataFrame, region_col: str, flag: str) -> DataFrame:
    """Add a boolean ``flag``: the region is in the reference list (null regions are not)."""
    ref = broadcast_if_small(reference.select(F.col("region").alias("_ref_region")).dropDuplicates())
    joined = df.join(ref, df[region_col] == ref["_ref_region"], "left")
    return joined.withColumn(flag, F.col("_ref_region").isNotNull()).drop("_ref_region")


def _quantities(rules: SalesCleaningRules) -> tuple[Column, Column]:
    """The raw quantity if it is possible, and whether it is not."""
    known = F.when(~F.isnan("quantity"), F.col("quantity"))
    invalid = F.coalesce((known <= rules.min_quantity_exclusive) | (known > rules.max_quantity), F.lit(False))
    return F.when(~invalid, known), invalid


def drop_repeats(raw: DataFrame) -> DataFrame:
    """The distinct rows of a table in which few rows are repeated.

    Rows with a digest of their own can't have copies and stay where they are; only
    the others are compared whole.
    """
    tagged, rows = raw.withColumn("_digest", F.xxhash64(*raw.columns)), raw.count()
    digests = deal_rows(tagged.select("_digest"), rows, "_digest")
    repeated = cut_lineage(digests.groupBy("_digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_digest"))
    if repeated.count() > DIGEST_LIMIT:
        return deal_rows(tagged, rows, "_digest").dropDuplicates().drop("_digest")
    repeated = F.broadcast(repeated)
    single = tagged.join(repeated, "_digest", "left_anti").select(*raw.columns)
    return single.unionByName(tagged.join(repeated, "_digest", "left_semi").select(*raw.columns).dropDuplicates())


def parse_sales_flagged(once: DataFrame, reference: DataFrame, rules: SalesCleaningRules | None = None) -> DataFrame:
    """Distinct receipts cleaned up to the filling of quantities, with the audit flags of :func:`clean_sales_flagged`."""
    rules = rules or SalesCleaningRules()
    quantity, invalid = _quantities(rules)
    parsed = once.select(
        "txn_id",
        parse_date_multi("sale_date").alias("sale_date"),
        replace_values(normalize_text("region"), rules.synonyms).alias("region"),
        "shop",
        "product",
        "category",
        parse_number("unit_price").alias("unit_price"),
        quantity.alias("quantity"),
        quantity.isNull().alias("quantity_imputed"),
        invalid.alias("_quantity_invalid"),
        F.coalesce("payment", F.lit(rules.unknown_payment)).alias("payment"),
        "exported_at",
        "source_file",
    )
    return _known_region_flag(parsed, reference, "region", "_region_known")


def product_medians(once: DataFrame, rules: SalesCleaningRules | None = None) -> DataFrame:
    """Median of the possible quantities of each product in distinct receipts."""
    quantity, _ = _quantities(rules or SalesCleaningRules())
    known = once.where(F.col("product").isNotNull()).select("product", quantity.alias("quantity"))
    return known.groupBy("product").agg(F.median("quantity").alias("_product_median"))


def clean_sales_flagged(raw: DataFrame, reference: DataFrame, rules: SalesCleaningRules | None = None) -> DataFrame:
    """Clean receipts plus the audit flags the journal counts.

    Extra columns: ``_quantity_invalid`` (raw quantity outside the limits) and
    ``_region_known`` (normalised region found in the reference list).
    """
    once = drop_repeats(raw)
    medians = broadcast_if_small(cut_lineage(product_medians(once, rules)))
    filled = parse_sales_flagged(once, reference, rules).join(medians, "product", "left")
    filled = filled.withColumn("quantity", F.coalesce("quantity", "_product_median")).withColumn("amount", F.col("unit_price") * F.col("quantity"))
    return filled.select(*CLEAN_COLUMNS, "_quantity_invalid", "_region_known")


def clean_sales(raw: DataFrame, reference: DataFrame, rules: SalesCleaningRules | None = None) -> DataFrame:
    """Typed clean receipts (see :data:`CLEAN_COLUMNS`)."""
    return clean_sales_flagged(raw, reference, rules).select(*CLEAN_COLUMNS)


def journal_from_flagged(flagged: DataFrame, raw_rows: int) -> DataFrame:
    """Five journal rows from one aggregate over the flagged clean table."""
    counts = flagged.agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(F.col("sale_date").isNull()).alias("dates_unparsed"),
        F.count_if(F.col("region").isNotNull() & ~F.col("_region_known")).alias("regions_unknown"),
        F.count_if("_quantity_invalid").alias("quantities_invalid"),
        F.count_if("quantity_imputed").alias("quantities_imputed"),
    )
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("duplicates_removed").alias("step"), (F.lit(raw_rows) - F.col("kept")).cast("bigint").alias("n_rows")),
                *[
                    F.struct(F.lit(step).alias("step"), F.col(step).cast("bigint").alias("n_rows"))
                    for step in JOURNAL_STEPS[1:]
                ],
            )
        )
    )
