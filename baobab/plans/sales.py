"""Sales reports for the management: prices compared, weekly trend, key figures; and the quality of each till's exports."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baobab.functions.text import format_whole
from baobab.operators.joins import broadcast_if_small
from baobab.operators.series import complete_periods, is_record, percent_change, period_window, running_mean, trailing_mean
from baobab.operators.valuation import multiply_by_vector, totals_by_axis
from baobab.plans.receipts import RAW_ROW_RULES, clean_table, raw_rule_failures, report_rows, week_end
from baobab.session import work_dir
from baobab.sources.files import read_csv_copy, stored_sizes, write_csv
from baobab.sources.tables import household_survey, receipts, region_reference


def constant_price_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantities of every shop and product valued at each product's median price, beside their real revenue.

    A price level above 1 means dearer than usual.  Totals per shop (product null),
    per product (shop null) and over everything (both null) are included.
    """
    known = [F.col(c).isNotNull() for c in ("shop", "product", "unit_price", "quantity")]
    rows = clean_table(spark, data_dir).where(known[0] & known[1] & known[2] & known[3])
    prices = rows.groupBy("product").agg(F.median("unit_price").alias("common_price"))
    sold = rows.groupBy("shop", "product").agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("revenue"))
    valued = multiply_by_vector(sold, prices, "product", "quantity", "common_price", "value")
    totals = totals_by_axis(valued, ["shop", "product"], {c: F.sum(c) for c in ("quantity", "value", "revenue")})
    return totals.withColumn("price_level", F.when(F.col("value") != 0, F.col("revenue") / F.col("value")))


def weekly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each week of the whole network with its change, four-week mean, mean since the start, and the record week."""
    rows = clean_table(spark, data_dir).where(F.col("sale_date").isNotNull() & F.col("amount").isNotNull())
    weekly = rows.groupBy(week_end(F.col("sale_date")).alias("week_end")).agg(F.sum("amount").alias("revenue"))
    weeks, window = complete_periods(weekly, "week_end", "interval 7 days", ["revenue"]), period_window("week_end")
    return weeks.select(
        "week_end",
        "revenue",
        percent_change("revenue", window).alias("pct_change"),
        trailing_mean("revenue", window, 4).alias("mean_4_weeks"),
        running_mean("revenue", window).alias("running_mean"),
        is_record("revenue", "week_end").alias("record"),
    )


def sales_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more or less than usual each weekday and month sells, for every category and all together (category null)."""
    rows = clean_table(spark, data_dir).where(F.col("sale_date").isNotNull() & F.col("amount").isNotNull())
    daily = rows.groupBy("category", "sale_date").agg(F.sum("amount").alias("revenue"))
    daily = daily.unionByName(daily.groupBy("sale_date").agg(F.sum("revenue").alias("revenue")), allowMissingColumns=True)
    span = rows.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("sale_date"))
    cycles = lambda df: df.select("*", F.inline(F.array(
        F.struct(F.lit("weekday").alias("cycle"), (F.weekday("sale_date") + 1).alias("period")),
        F.struct(F.lit("month").alias("cycle"), F.month("sale_date").alias("period")),
    )))
    periods = cycles(calendar).groupBy("cycle", "period").agg(F.count(F.lit(1)).alias("n_days"))
    totals = daily.groupBy(F.col("category").alias("name")).agg(F.sum("revenue").alias("total"))
    sold = cycles(daily).groupBy("category", "cycle", "period").agg(F.sum("revenue").alias("revenue")).withColumnsRenamed({"cycle": "c", "period": "p"})
    # There are 19 periods at most, so every category can be set against each of them.
    grid = totals.join(F.broadcast(periods), how="inner")
    found = grid.join(sold, F.col("name").eqNullSafe(F.col("category")) & (F.col("cycle") == F.col("c")) & (F.col("period") == F.col("p")), "left")
    all_days = F.sum("n_days").over(Window.partitionBy("name", "cycle"))
    found = found.select(F.col("name").alias("category"), "cycle", "period", "n_days", F.coalesce("revenue", F.lit(0.0)).alias("revenue"), (F.col("total") / all_days).alias("usual"))
    found = found.withColumn("mean_per_day", F.col("revenue") / F.col("n_days"))
    return found.withColumn("seasonal_index", F.when(F.col("usual") != 0, F.col("mean_per_day") / F.col("usual"))).drop("usual")


def _best(revenue: DataFrame, figure: str, name: Column) -> DataFrame:
    """The name with the highest revenue, the first on ties."""
    best = revenue.agg(F.min(F.struct((-F.col("revenue")).alias("less"), name.alias("name"))).alias("b")).where("b IS NOT NULL")
    return best.select(F.lit(figure).alias("figure"), "b.name", (-F.col("b.less")).alias("value"))


def sales_key_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, transactions, mean basket, years, quarters and the best region, category and week, as numbers and as text."""
    rows = report_rows(spark, data_dir)
    # Everything follows from revenue by day, region and category, which is small whatever the number of receipts.
    cells = rows.groupBy("sale_date", "region", "category").agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("n"))
    by = lambda key: cells.groupBy(key.alias("key")).agg(F.sum("revenue").alias("revenue")).where("key IS NOT NULL")
    total = cells.agg(F.sum("revenue").alias("revenue"), F.sum("n").alias("n")).where("n > 0")
    overall = {"revenue": F.col("revenue"), "transactions": F.col("n").cast("double"), "mean_basket": F.col("revenue") / F.col("n")}
    figures = total.select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("figure"), F.lit(None).cast("string").alias("name"), v.alias("value")) for f, v in overall.items()]))
    )
    year = F.year("sale_date").cast("string")
    periods = {"year_revenue": year, "quarter_revenue": F.concat(year, F.lit("-Q"), F.quarter("sale_date"))}
    for figure, period in periods.items():
        figures = figures.unionByName(by(period).select(F.lit(figure).alias("figure"), F.col("key").alias("name"), F.col("revenue").alias("value")))
    for figure, key in {"top_region": F.col("region"), "top_category": F.col("category"), "record_week": week_end(F.col("sale_date"))}.items():
        figures = figures.unionByName(_best(by(key), figure, F.col("key").cast("string")))
    text = F.when(F.col("figure") == "transactions", format_whole("value")).otherwise(format_whole("value", " FCFA"))
    return figures.withColumn("text", text)


def region_market_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's shops, revenue and price level beside its size and its households, to see where the network is thin."""
    rows = report_rows(spark, data_dir)
    prices = rows.groupBy("product").agg(F.median("unit_price").alias("usual")).where("usual != 0")
    sold = rows.groupBy("region", "product").agg(F.sum("unit_price").alias("prices"), F.count(F.lit(1)).alias("n"))
    level = sold.join(prices, "product").groupBy("region").agg((F.sum(F.col("prices") / F.col("usual")) / F.sum("n")).alias("price_level"))
    sales = rows.groupBy("region").agg(F.count_distinct("shop").alias("n_shops"), F.sum("amount").alias("revenue"))
    homes = household_survey(spark, data_dir).groupBy("region").agg(
        F.count(F.lit(1)).alias("n_households"), F.median("income_fcfa").alias("median_income"), F.avg((F.col("mobile_money") == "Oui").cast("double")).alias("mobile_money")
    )
    found = region_reference(spark, data_dir)
    for part in (sales, level, homes):
        found = found.join(part, "region", "left")
    found = found.fillna(0, ["n_shops", "revenue", "n_households"])
    density = F.when(F.col("area_km2") != 0, F.col("revenue") / F.col("area_km2")).alias("revenue_per_km2")
    return found.select("region", "zone", "n_shops", "revenue", density, "price_level", "n_households", "median_income", "mobile_money")


def receipts_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of raw receipts that break each rule, per export file and day, to find the tills with bad exports."""
    raw = receipts(spark, data_dir)
    repeated = raw.groupBy("txn_id").count().where("count > 1").select(F.col("txn_id").alias("_repeated"))
    repeated = broadcast_if_small(repeated)
    rows = raw_rule_failures(raw, region_reference(spark, data_dir))
    rows = rows.join(repeated, rows["txn_id"] == F.col("_repeated"), "left").withColumn("id_unique", F.col("_repeated").isNotNull())
    rules = ("id_unique", *RAW_ROW_RULES)
    days = rows.groupBy("source_file", F.to_date("exported_at").alias("export_day")).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count_if(r).alias(r) for r in rules]
    )
    each = F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), "n_rows", F.col(r).alias("n_failing")) for r in rules]))
    return days.select("source_file", "export_day", each).withColumn("failing_share", F.col("n_failing") / F.col("n_rows"))


def storage_format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored size of the clean receipts as CSV and as Parquet, with the rows found when each copy is read again."""
    clean = clean_table(spark, data_dir)
    folder = f"{work_dir(spark)}/format-sizes/{uuid.uuid4().hex}"
    write_csv(clean, f"{folder}/csv")
    clean.write.parquet(f"{folder}/parquet")
    copies = {"csv": read_csv_copy(spark, f"{folder}/csv", clean.schema), "parquet": spark.read.parquet(f"{folder}/parquet")}
    sizes = stored_sizes(spark, {name: f"{folder}/{name}" for name in copies})
    counts = [copy.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("format", F.lit(name)) for name, copy in copies.items()]
    csv_bytes = F.max(F.when(F.col("format") == "csv", F.col("bytes"))).over(Window.partitionBy(F.lit(0)))
    return sizes.join(counts[0].unionByName(counts[1]), "format").select("format", "n_rows", "bytes", (F.col("bytes") / csv_bytes).alias("ratio_to_csv"))
