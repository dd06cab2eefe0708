"""Continuous cleaning of till exports as they land, with exactly-once batch results.

A Structured Streaming query reads new export files and hands every
micro-batch to :class:`ReceiptStream`, which

* parses and flags the new rows with the batch cleaning rules, dropping exact
  repeats of rows already kept in earlier batches (rows with the same
  ``(txn_id, exported_at)`` are copies);
* appends them to the stored rows of the clean table;
* adds the batch's contribution to a per (region, sale day, product)
  revenue state, in a form that stays exact when product medians change:
  revenue of rows with a known quantity, and the summed unit prices of rows
  whose quantity is imputed (they earn ``median x price`` at read time);
* records the rows that arrive more than three days after their sale day ends;
* appends the batch's journal counts.

Each batch writes its parts to a new attempt folder and then a commit marker.
Readers take, for each batch id, the newest committed attempt, so a batch
replayed after a failure (the streaming checkpoint re-runs it) replaces its
earlier attempt instead of doubling it; a replay only sees batches before its
own, so it writes the same rows.  Nothing is ever deleted.

The clean table seen by readers fills imputed quantities with the product
medians over all kept rows, so earlier imputed values are revised as data
arrives and the final table equals the batch cleaning.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baobab.operators.cleaning import CLEAN_COLUMNS, parse_sales_flagged

# A sale day closes this many days after it ends; exports after that are late.
CLOSE_AFTER_DAYS = 3
KEY = ("txn_id", "exported_at")
_PARTS = ("rows", "daily", "late", "journal")


def _deadline(sale_date: F.Column) -> F.Column:
    return F.to_timestamp(F.date_add(sale_date, CLOSE_AFTER_DAYS + 1)).cast("timestamp_ntz")


@dataclass
class ReceiptStream:
    """State folder of the receipt stream and its readers."""

    spark: SparkSession
    out_dir: str
    reference: DataFrame

    # ---- committed attempts -----------------------------------------------------------
    def _commits(self, before: int | None = None) -> list[tuple[int, str]]:
        try:
            marks = self.spark.read.parquet(f"{self.out_dir}/_commits/*").select("batch_id", "attempt", "written_at")
        except AnalysisException:
            return []
        if before is not None:
            marks = marks.where(F.col("batch_id") < before)
        latest = marks.groupBy("batch_id").agg(F.max_by("attempt", "written_at").alias("attempt"))
        return [(r["batch_id"], r["attempt"]) for r in latest.collect()]

    def _read(self, part: str, before: int | None = None) -> DataFrame | None:
        paths = [f"{self.out_dir}/{part}/batch_id={b}/attempt={a}" for b, a in self._commits(before)]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    # ---- one micro-batch --------------------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        seen = self._read("rows", before=batch_id)
        # Dealt by key first, whole rows move once: both searches for copies stay inside a task.
        parsed = parse_sales_flagged(batch.repartition(*KEY).dropDuplicates(), self.reference).dropDuplicates(list(KEY))
        if seen is not None:
            # Copies have the same export time, so only kept rows from the batch's time span can repeat.
            first, last = batch.agg(F.min("exported_at"), F.max("exported_at")).first()
            near = seen.where(F.col("exported_at").between(F.lit(first), F.lit(last)))
            parsed = parsed.join(near.select(*KEY), list(KEY), "left_anti")
        base = f"batch_id={batch_id}/attempt={attempt}"
        rows_path = f"{self.out_dir}/rows/{base}"
        parsed.write.mode("errorifexists").parquet(rows_path)
        new = self.spark.read.parquet(rows_path)
        dated = new.where(F.col("sale_date").isNotNull())
        counted = dated.where(F.col("exported_at") < _deadline(F.col("sale_date")))
        late = dated.where(F.col("exported_at") >= _deadline(F.col("sale_date")))
        priced = F.col("unit_price").isNotNull()
        daily = counted.groupBy("region", "sale_date", "product").agg(
            F.sum(F.when(priced & F.col("quantity").isNotNull(), F.col("unit_price") * F.col("quantity"))).alias("fixed_revenue"),
            F.count_if(priced & F.col("quantity").isNotNull()).alias("fixed_n"),
            F.sum(F.when(priced & F.col("quantity").isNull(), F.col("unit_price"))).alias("imputed_price_sum"),
            F.count_if(priced & F.col("quantity").isNull()).alias("imputed_n"),
        )
        daily.write.mode("errorifexists").parquet(f"{self.out_dir}/daily/{base}")
        late.select(
            "txn_id", "exported_at", "sale_date", "region",
            F.datediff(F.to_date("exported_at"), F.col("sale_date")).cast("int").alias("lateness_days"),
        ).write.mode("errorifexists").parquet(f"{self.out_dir}/late/{base}")
        batch.agg(F.count(F.lit(1)).alias("raw_rows")).join(
            new.agg(
                F.count(F.lit(1)).alias("kept"),
                F.count_if(F.col("sale_date").isNull()).alias("dates_unparsed"),
                F.count_if(F.col("region").isNotNull() & ~F.col("_region_known")).alias("regions_unknown"),
                F.count_if("_quantity_invalid").alias("quantities_invalid"),
                F.count_if("quantity_imputed").alias("quantities_imputed"),
            ),
            how="inner",
        ).withColumn("batch_id", F.lit(batch_id)).write.mode("errorifexists").parquet(f"{self.out_dir}/journal/{base}")
        self.spark.createDataFrame(
            [(batch_id, attempt)], "batch_id long, attempt string"
        ).withColumn("written_at", F.current_timestamp()).coalesce(1).write.parquet(
            f"{self.out_dir}/_commits/{batch_id}-{attempt}"
        )

    # ---- readers ----------------------------------------------------------------------
    def _medians(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("product").agg(F.median("quantity").alias("_median"))

    def clean_table(self) -> DataFrame:
        rows = self._read("rows")
        if rows is None:
            raise ValueError("the receipt stream has not committed any batch yet")
        filled = rows.join(self._medians(rows), "product", "left").withColumn(
            "quantity", F.coalesce("quantity", "_median")
        )
        return filled.withColumn("amount", F.col("unit_price") * F.col("quantity")).select(*CLEAN_COLUMNS)

    def daily_revenue(self) -> DataFrame:
        rows, daily = self._read("rows"), self._read("daily")
        if rows is None:
            raise ValueError("the receipt stream has not committed any batch yet")
        state = daily.groupBy("region", "sale_date", "product").agg(
            F.sum("fixed_revenue").alias("fr"), F.sum("fixed_n").alias("fn"),
            F.sum("imputed_price_sum").alias("ip"), F.sum("imputed_n").alias("inn"),
        )
        med = self._medians(rows)
        joined = state.join(med, "product", "left")
        has_med = F.col("_median").isNotNull()
        revenue = F.coalesce(F.col("fr"), F.lit(0.0)) + F.when(has_med, F.col("_median") * F.coalesce("ip", F.lit(0.0))).otherwise(0.0)
        n = F.col("fn") + F.when(has_med, F.col("inn")).otherwise(0)
        per_day = joined.groupBy("region", "sale_date").agg(F.sum(revenue).alias("revenue"), F.sum(n).cast("bigint").alias("n_transactions"))
        return per_day.where(F.col("n_transactions") > 0)

    def late_receipts(self) -> DataFrame:
        late = self._read("late")
        if late is None:
            return self.spark.createDataFrame(
                [], "txn_id string, exported_at timestamp_ntz, sale_date date, region string, lateness_days int"
            )
        return late

    def journal(self) -> DataFrame:
        j = self._read("journal")
        return j.agg(
            F.sum(F.col("raw_rows") - F.col("kept")).cast("bigint").alias("duplicates_removed"),
            *[F.sum(c).cast("bigint").alias(c) for c in ("dates_unparsed", "regions_unknown", "quantities_invalid", "quantities_imputed")],
        )


def start_receipt_stream(
    spark: SparkSession,
    source_dir: str,
    schema,
    reference: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
):
    """Start the streaming query over export files landing in ``source_dir``; returns (query, state).

    Without ``max_files_per_trigger``, all files that have landed form one batch.
    """
    state = ReceiptStream(spark, out_dir, reference)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(state.process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(), state
