import datetime

import pytest
from pyspark.sql import functions as F

from baobab.functions.text import format_whole
from baobab.operators import series
from baobab.operators.valuation import multiply_by_vector, totals_by_axis
from baobab.plans import receipts, sales
from baobab.plans import sales_sql as sql
from baobab.sources.files import read_csv_copy, write_csv
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    ("constant_price_revenue", sql.CONSTANT_PRICE_REVENUE_SQL, ["shop", "product"]),
    ("weekly_revenue_trend", sql.WEEKLY_REVENUE_TREND_SQL, ["week_end"]),
    ("sales_key_figures", sql.SALES_KEY_FIGURES_SQL, ["figure", "name"]),
    ("sales_seasonality", sql.SALES_SEASONALITY_SQL, ["category", "cycle", "period"]),
    ("region_market_profile", sql.REGION_MARKET_PROFILE_SQL, ["region"]),
    ("receipts_daily_quality", sql.RECEIPTS_DAILY_QUALITY_SQL, ["source_file", "export_day", "rule"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, query, keys):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(sales, name)(spark, data_dir), duckdb_frame(query, data_dir), keys, rel=1e-9, abs_=1e-6)


def test_totals_add_up_along_both_axes(spark):
    sold = spark.createDataFrame([("a", "pen", 2.0), ("a", "ink", 1.0), ("b", "pen", 3.0), ("b", "cap", 4.0)], "shop string, product string, n double")
    prices = spark.createDataFrame([("pen", 10.0), ("ink", 0.5)], "product string, price double")
    valued = multiply_by_vector(sold, prices, "product", "n", "price", "value")
    rows = {(r["shop"], r["product"]): (r["n"], r["value"]) for r in totals_by_axis(valued, ["shop", "product"], {c: F.sum(c) for c in ("n", "value")}).collect()}
    assert rows == {
        ("a", "pen"): (2, 20), ("a", "ink"): (1, 0.5), ("b", "pen"): (3, 30), ("b", "cap"): (4, None),
        ("a", None): (3, 20.5), ("b", None): (7, 30), (None, "pen"): (5, 50), (None, "ink"): (1, 0.5), (None, "cap"): (4, None), (None, None): (10, 50.5),
    }


def test_series_with_absent_periods_and_ties(spark):
    day = lambda n: datetime.date(2024, 1, 7) + datetime.timedelta(days=n)
    data = spark.createDataFrame([(day(0), 4.0), (day(21), 8.0), (day(28), 8.0)], "day date, v double")
    weeks, w = series.complete_periods(data, "day", "interval 7 days", ["v"]), series.period_window("day")
    figures = [series.percent_change("v", w), series.trailing_mean("v", w, 4), series.running_mean("v", w), series.is_record("v", "day")]
    got = [tuple(r) for r in weeks.select("v", *figures).orderBy("day").collect()]
    assert got == [(4, None, None, 4, False), (0, -100, None, 2, False), (0, None, None, 4 / 3, False), (8, None, 3, 3, True), (8, 0, 4, 4, False)]
    assert series.complete_periods(data.limit(0), "day", "interval 7 days", ["v"]).collect() == []


def test_numbers_as_text(spark):
    values = {0.5: "0", 1.5: "2", 2.5: "2", -0.4: "0", -1234567.5: "-1,234,568", 1234567.5: "1,234,568", 999.0: "999", 1e15: "1,000,000,000,000,000", None: None}
    data = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r["t"] for r in data.select(format_whole("v").alias("t")).collect()] == list(values.values())
    assert data.select(format_whole(F.lit(7.0), " FCFA")).first()[0] == "7 FCFA"


def test_csv_copy_keeps_every_text(spark, tmp_path):
    texts = ["", None, " a ", "\t", 'say "x"', "a,b", "two\nlines", "\r\n", "\\", '\\"', "é", "#", "null"]
    data = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "t string, i int").coalesce(1)
    write_csv(data, str(tmp_path / "csv"))
    back = read_csv_copy(spark, str(tmp_path / "csv"), data.schema)
    assert [r["t"] for r in back.orderBy("i").collect()] == texts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_both_copies_hold_all_receipts(spark, data_root, folder):
    rows = {r["format"]: r for r in sales.storage_format_report(spark, f"{data_root}/{folder}").collect()}
    n = receipts.clean_receipts(spark, f"{data_root}/{folder}").count()
    assert {f: r["n_rows"] for f, r in rows.items()} == {"csv": n, "parquet": n}
    assert rows["csv"]["ratio_to_csv"] == 1 and rows["parquet"]["ratio_to_csv"] == rows["parquet"]["bytes"] / rows["csv"]["bytes"] > 0


def test_failing_rules_block_a_new_and_a_stored_table(spark, data_root, tmp_path):
    publish = lambda **how: receipts.publish_clean_receipts(spark, f"{data_root}/odd", str(tmp_path / "clean"), **how)
    with pytest.raises(receipts.ValidationError, match="id_unique"):
        publish(blocking_rules=["id_unique"])
    publish()  # nothing was published before
    with pytest.raises(receipts.ValidationError, match="id_unique"):
        publish(blocking_rules=["id_unique"])
    stored = publish()[0].inputFiles()
    assert publish(overwrite=True)[0].inputFiles() != stored
