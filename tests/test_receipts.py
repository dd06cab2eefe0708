import pytest

from baobab.operators.cleaning import clean_sales_flagged, drop_repeats
from baobab.plans import receipts as jobs
from baobab.plans import receipts_sql as sql
from baobab.streaming.receipts import start_receipt_stream
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    ("clean_receipts", sql.CLEAN_RECEIPTS_SQL, ["txn_id", "exported_at", "source_file"]),
    ("cleaning_journal", sql.CLEANING_JOURNAL_SQL, ["step"]),
    ("receipts_revalidation", sql.RECEIPTS_REVALIDATION_SQL, ["rule"]),
    ("receipts_rule_audit", sql.RECEIPTS_RULE_AUDIT_SQL, ["rule"]),
    ("receipts_latest_export", sql.RECEIPTS_LATEST_EXPORT_SQL, ["txn_id"]),
    ("duplicate_audit", sql.DUPLICATE_AUDIT_SQL, ["n_rows"]),
    ("pattern_profile", sql.PATTERN_PROFILE_SQL, ["column_name", "pattern"]),
    ("range_violations", sql.RANGE_VIOLATIONS_SQL, ["quantity"]),
    ("chunked_quantity_total", sql.CHUNKED_QUANTITY_TOTAL_SQL, ["n_rows"]),
    ("region_revenue", sql.REGION_REVENUE_SQL, ["region"]),
    ("unknown_region_values", sql.UNKNOWN_REGION_VALUES_SQL, ["region"]),
    ("regions_without_sales", sql.REGIONS_WITHOUT_SALES_SQL, ["region"]),
    ("join_validate_regions", sql.JOIN_VALIDATE_REGIONS_SQL, ["n_left"]),
    ("revenue_share", sql.REVENUE_SHARE_SQL, ["region", "category"]),
    ("payment_crosstab", sql.PAYMENT_CROSSTAB_SQL, ["region", "payment"]),
    ("top_shops_per_region", sql.TOP_SHOPS_PER_REGION_SQL, ["region", "rank"]),
    ("best_sales_day", sql.BEST_SALES_DAY_SQL, ["region"]),
    ("calendar_features", sql.CALENDAR_FEATURES_SQL, ["txn_id", "exported_at"]),
    ("amount_outliers_mad", sql.AMOUNT_OUTLIERS_MAD_SQL, ["txn_id", "exported_at", "amount"]),
    ("amount_winsorize", sql.AMOUNT_WINSORIZE_SQL, ["txn_id", "exported_at", "amount_capped"]),
    ("revenue_period_change", sql.REVENUE_PERIOD_CHANGE_SQL, ["region", "period"]),
    ("revenue_resample", sql.REVENUE_RESAMPLE_SQL, ["region", "freq", "period"]),
    ("sales_dashboard", sql.SALES_DASHBOARD_SQL, ["level", "key"]),
    ("payment_mix_trend", sql.PAYMENT_MIX_TREND_SQL, ["kind", "region", "month", "payment"]),
    ("shop_share_of_region", sql.SHOP_SHARE_OF_REGION_SQL, ["region", "shop"]),
    ("receipts_schema", sql.RECEIPTS_SCHEMA_SQL, ["column_name"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, query, keys):
    data_dir = f"{data_root}/{folder}"
    got = getattr(jobs, name)(spark, data_dir)
    expected = duckdb_frame(query, data_dir)
    assert_same_rows(got, expected, keys, rel=1e-9, abs_=1e-6)


def _rows(df):
    return sorted((tuple((v is None, v) for v in r) for r in df.collect()), key=repr)


def test_export_round_trip(spark, data_root, tmp_path):
    """Both exported copies read back with the clean schema give exactly the clean rows."""
    data_dir = f"{data_root}/odd"
    clean = jobs.clean_receipts(spark, data_dir)
    csv_dir, json_dir = jobs.export_receipts(clean, str(tmp_path / "out"))
    expected = _rows(clean)
    assert _rows(jobs.read_exported(spark, csv_dir, "csv", clean.schema)) == expected
    assert _rows(jobs.read_exported(spark, json_dir, "json", clean.schema)) == expected
    text = "".join(p.read_text(encoding="utf-8") for p in (tmp_path / "out" / "json").glob("*.json"))
    assert "Thiéroune" in text and "\\u00e9" not in text and '"shop":null' in text


def test_fuzzy_and_fold_match_python(spark, data_root):
    import difflib
    import unicodedata

    data_dir = f"{data_root}/odd"
    names = sorted(r["region"] for r in jobs.region_reference(spark, data_dir).collect())
    for r in jobs.region_fuzzy_match(spark, data_dir).collect():
        scores = {n: difflib.SequenceMatcher(None, n, r["raw_value"]).ratio() for n in names}
        best = max(scores.values())
        if best >= 0.7:
            assert r["match"] == max(n for n, s in scores.items() if s == best) and r["score"] == best
        else:
            assert r["match"] is None and r["score"] is None
    for r in jobs.region_accent_fold(spark, data_dir).collect():
        expected = "".join(ch for ch in unicodedata.normalize("NFKD", r["value"]) if not unicodedata.combining(ch))
        assert r["folded"] == expected


def test_profile_matches_pandas(spark, data_root):
    data_dir = f"{data_root}/odd"
    pdf = jobs.receipts(spark, data_dir).toPandas()
    got = {r["column_name"]: r for r in jobs.table_profile(spark, data_dir).collect()}
    approx = {r["column_name"]: r for r in jobs.table_profile_approx(spark, data_dir).collect()}
    for c in pdf.columns:
        assert got[c]["n_missing"] == pdf[c].isna().sum()
        assert got[c]["n_distinct"] == pdf[c].nunique()
        first = pdf[c].dropna().iloc[0]
        assert got[c]["example"] == (first.isoformat(sep=" ") if hasattr(first, "isoformat") else str(first)) or c in ("quantity", "exported_at")
        assert abs(approx[c]["n_distinct"] - got[c]["n_distinct"]) <= 0.05 * got[c]["n_distinct"] + 1


def test_sample_is_seeded_and_layout_free(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    raw = jobs.receipts(spark, data_dir)
    a = _rows(jobs.seeded_sample(raw, 0.01, 42))
    b = _rows(jobs.seeded_sample(raw.repartition(13), 0.01, 42))
    assert a == b
    assert jobs.sample_receipts(spark, data_dir).columns == raw.columns
    n = raw.count()
    assert abs(len(a) - 0.01 * n) <= 4 * (0.01 * 0.99 * n) ** 0.5


def test_revenue_pivot_margins_add_up(spark, data_root):
    rows = {r["region"]: r.asDict() for r in jobs.revenue_pivot(spark, f"{data_root}/odd").collect()}
    total = rows.pop("All")
    cats = [c for c in total if c not in ("region", "All")]
    assert abs(sum(r["All"] for r in rows.values()) - total["All"]) < 1e-6 * total["All"]
    for c in cats:
        assert abs(sum(r[c] or 0.0 for r in rows.values()) - total[c]) < 1e-6 * total["All"]


def _till_rows(spark):
    """Made-up till rows: 40 receipts of four days, each row twice."""
    return spark.range(80).selectExpr(
        "concat('T', id % 40) AS txn_id", "concat('2025-03-0', 1 + id % 4) AS sale_date", "'Kaybar' AS region", "'BTQ-KAY-00001' AS shop",
        "if(id % 2 = 0, 'Baguette', 'Savon') AS product", "'Alimentaire' AS category", "'150' AS unit_price",
        "if(id % 40 < 10, NULL, cast(id % 40 AS double)) AS quantity", "'Carte' AS payment",
        "to_timestamp_ntz(concat('2025-03-0', 1 + id % 4, ' 20:00:00')) AS exported_at", "'caisse.csv' AS source_file",
    )


def test_cleaning_leaves_rows_where_they_are(spark):
    """Neither the medians nor the region list make Spark shuffle and sort whole rows by product or region."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clean = clean_sales_flagged(_till_rows(spark), spark.createDataFrame([("Kaybar",)], "region string"))
        assert "SortMergeJoin" not in clean._jdf.queryExecution().executedPlan().toString()
        rows = clean.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(rows) == 40 and all(r["_region_known"] for r in rows)
    assert {(r["product"], r["quantity"]) for r in rows if r["quantity_imputed"]} == {("Baguette", 24.0), ("Savon", 25.0)}


def test_all_landed_files_can_form_one_batch(spark, tmp_path):
    raw = _till_rows(spark)
    ref = spark.createDataFrame([("Kaybar",)], "region string")
    for day in (1, 2, 2):  # the second day's export lands twice
        raw.where(f"day(exported_at) = {day}").repartition(3).write.mode("append").parquet(f"{tmp_path}/landing/day_{day}")
        query, state = start_receipt_stream(
            spark, f"{tmp_path}/landing/*", raw.schema, ref, f"{tmp_path}/state", f"{tmp_path}/checkpoint", max_files_per_trigger=None
        )
        query.awaitTermination()
    assert len(state._commits()) == 3 and state.clean_table().count() == 20


def test_only_repeated_rows_are_compared_whole(spark):
    rows = [(i % 90, None if i % 3 else "a", -0.0 if i < 90 else 0.0) for i in range(100)]
    df = spark.createDataFrame(rows, "a int, b string, c double")
    once = drop_repeats(df)
    assert sorted(map(repr, once.select("a", "b").collect())) == sorted(map(repr, df.dropDuplicates().select("a", "b").collect()))
    moved = once._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in moved and "LeftAnti" in moved


def test_digests_are_counted_in_bounded_tasks(spark, monkeypatch):
    from baobab import session
    from baobab.operators import cleaning

    counted = []
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    monkeypatch.setattr(cleaning, "cut_lineage", lambda df: counted.append(df) or df)
    once = drop_repeats(spark.range(1000).selectExpr("id % 990 AS txn_id").coalesce(1))
    assert once.count() == 990
    assert counted[0].rdd.getNumPartitions() == 10
