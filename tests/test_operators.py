import datetime
import difflib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from baobab.functions.bins import DuplicateEdgesError, bin_fixed, bin_quantile, ordered_code, quantile_edges
from baobab.functions.text import normalize_text, parse_date_multi, parse_number, replace_values, strip_accents
from baobab.operators.impute import chained_regression_fill
from baobab.operators.joins import align_combine, join_with_indicator
from baobab.operators.reshape import DuplicateCellError, melt, pivot_strict, pivot_with_margins
from baobab.plans.receipts import fuzzy_match
from baobab.sources.files import flatten_json_column, locale_number, null_codes, type_locale_columns


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_parse_number(spark):
    got = [r[0] for r in one_col(spark, ["6 500 FCFA", "6500.0", "12,5", "abc", None, "-3", "6,500.0"]).select(parse_number("v")).collect()]
    assert got == [6500.0, 6500.0, 12.5, None, None, -3.0, None]


def test_parse_date_multi(spark):
    vals = ["2025-04-03", "03/04/2025", "03-04-2025", "31/02/2025", "inconnu", "", None, "3/4/2025"]
    got = [r[0] for r in one_col(spark, vals).select(parse_date_multi("v")).collect()]
    d = datetime.date(2025, 4, 3)
    assert got == [d, d, d, None, None, None, None, d]


def test_normalize_text_and_synonyms(spark):
    # Made-up spellings: padded, upper case, tabs and a no-break space.
    vals = [" kaybar ", "SAINT-MAREL", "st-marel", "\tThiéroune ", "ST-MAREL", "  ", None, "l'eau  vive"]
    col = replace_values(normalize_text("v"), {"St-Marel": "Saint-Marel"})
    got = [r[0] for r in one_col(spark, vals).select(col).collect()]
    assert got == ["Kaybar", "Saint-Marel", "Saint-Marel", "Thiéroune", "Saint-Marel", "", None, "L'Eau Vive"]


def test_strip_accents(spark):
    words = {"crème brûlée": "creme brulee", "Ångström": "Angstrom", "ŽLUŤOUČKÝ": "ZLUTOUCKY", "ß ø": "ß ø", "": "", None: None}
    assert [r[0] for r in one_col(spark, list(words)).select(strip_accents("v")).collect()] == list(words.values())


def test_fuzzy_match_takes_the_nearest_name_or_none(spark):
    products = ["stapler", "notebook", "paper clips"]
    typed = {"staplr": "stapler", "note book": "notebook", "papperclips": "paper clips", "umbrella": None}
    for r in fuzzy_match(one_col(spark, list(typed)), "v", products).collect():
        best = max(difflib.SequenceMatcher(None, p, r["v"]).ratio() for p in products)
        assert (r["match"], r["score"]) == (typed[r["v"]], best if typed[r["v"]] else None)


def test_locale_csv_values(spark):
    df = spark.createDataFrame([("350 000,50", "15/03/2025"), ("NSP", "2025-03-16"), ("-", None), ("99", "x")], "income string, d string")
    out = type_locale_columns(df, numbers=["income"], dates=["d"], na=["NSP", "-", "99"]).collect()
    assert [r["income"] for r in out] == [350000.5, None, None, None]
    assert [r["d"] for r in out] == [datetime.date(2025, 3, 15), datetime.date(2025, 3, 16), None, None]
    assert one_col(spark, ["1.234,5"]).select(locale_number("v", ",", ".")).first()[0] == 1234.5
    assert one_col(spark, ["NSP"]).select(null_codes("v", ["NSP"])).first()[0] is None


def test_exact_quantiles_and_moments(spark):
    df = spark.createDataFrame([(3.0,), (7.0,), (None,), (1.0,), (9.0,)], "x double")
    r = df.agg(F.avg("x"), F.percentile("x", [0.25, 0.5, 0.75]), F.stddev_samp("x")).first()
    assert r[0] == 5 and list(r[1]) == [2.5, 5.0, 7.5] and round(r[2], 4) == 3.6515
    from baobab.plans.household import sample_moment_columns

    m = spark.createDataFrame([(float(v),) for v in (1, 2, 4, 9, 20, 21)], "x double").agg(*sample_moment_columns("x")).first()
    n = 6
    skew = m["g1"] * math.sqrt(n * (n - 1)) / (n - 2)
    kurt = ((n + 1) * m["g2"] + 6) * (n - 1) / ((n - 2) * (n - 3))
    assert round(skew, 6) == 0.615367 and round(kurt, 6) == -2.022227
    assert m["q1"] == 2.5 and m["q3"] == 17.25


def test_bins(spark):
    df = one_col(spark, [0.0, 5.0, 10.0, 15.0, None, 30.0], "double")
    got = [r[0] for r in df.select(bin_fixed(F.col("v"), [0, 10, 20], ["low", "high"])).collect()]
    assert got == [None, "low", "low", "high", None, None]
    left = [r[0] for r in df.select(bin_fixed(F.col("v"), [0, 10, 20], ["low", "high"], right=False)).collect()]
    assert left == ["low", "low", "high", "high", None, None]
    edges = quantile_edges(df, "v", 2)
    q = [r[0] for r in df.select(bin_quantile(F.col("v"), edges)).collect()]
    assert q == [1, 1, 1, 2, None, 2]
    with pytest.raises(DuplicateEdgesError):
        quantile_edges(one_col(spark, [1.0, 1.0, 1.0, 2.0], "double"), "v", 4)
    codes = [r[0] for r in one_col(spark, ["Primaire", "Aucun", "x", None]).select(ordered_code(F.col("v"), ["Aucun", "Primaire"])).collect()]
    assert codes == [1, 0, None, None]


def test_pivots_and_melt(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 2.0), ("b", "x", 3.0), ("b", "x", 4.0)], "r string, c string, v double")
    m = {r["r"]: r.asDict() for r in pivot_with_margins(df, "r", "c", "v").collect()}
    assert m["a"]["x"] == 1.0 and m["b"]["x"] == 7.0 and m["b"]["y"] is None
    assert m["All"]["All"] == 10.0 and m["a"]["All"] == 3.0 and m["All"]["x"] == 8.0
    with pytest.raises(DuplicateCellError):
        pivot_strict(df, "r", "c", "v")
    wide = pivot_strict(df.where(F.col("v") != 4.0), "r", "c", "v")
    back = melt(wide, ["r"], ["x", "y"], "c", "v").where(F.col("v").isNotNull())
    assert sorted(tuple(x) for x in back.collect()) == [("a", "x", 1.0), ("a", "y", 2.0), ("b", "x", 3.0)]


def test_join_indicator_and_alignment(spark):
    left = spark.createDataFrame([(1, "p"), (2, "q"), (None, "n")], "k int, a string")
    right = spark.createDataFrame([(2, 10.0), (3, 30.0), (None, 0.0)], "k int, b double")
    got = {(r["k"], r["merge"]) for r in join_with_indicator(left, right, ["k"]).collect()}
    assert got == {(1, "left_only"), (2, "both"), (3, "right_only"), (None, "both")}
    prices = spark.createDataFrame([("A", 100.0), ("B", 250.0), ("C", 80.0)], "k string, p double")
    stock = spark.createDataFrame([("A", 1250.0), ("B", 112.0), ("D", 5.0)], "k string, s double")
    vals = {r["k"]: r["value"] for r in align_combine(prices, stock, "k", "p", "s").collect()}
    assert vals == {"A": 125000.0, "B": 28000.0, "C": None, "D": None}


def test_flatten_nested_json(spark):
    """Parcels with a nested receiver: three levels, absent objects and an array that stays whole."""
    schema = T.StructType.fromDDL("parcel string, receiver struct<floor:int,street:struct<name:string,number:int>>, stops array<string>")
    rows = [
        ('{"parcel": "P-9", "receiver": {"floor": 3, "street": {"name": "Mill Lane", "number": 12}}, "stops": ["hub", "van"]}',),
        ('{"parcel": "P-10", "receiver": {"floor": 0}}',),
        ("{}",),
    ]
    out = flatten_json_column(spark.createDataFrame(rows, "j string"), "j", schema)
    assert out.columns == ["j_parcel", "j_receiver_floor", "j_receiver_street_name", "j_receiver_street_number", "j_stops"]
    assert [tuple(r) for r in out.collect()] == [("P-9", 3, "Mill Lane", 12, ["hub", "van"]), ("P-10", 0, None, None, None), (None,) * 5]


def test_validate_rules_null_policies(spark):
    from baobab.operators.quality import Rule, schema_summary, validate_rules

    df = spark.createDataFrame([(1, 5.0, "a"), (1, 60.0, "b"), (2, None, None), (3, 10.0, "zz")], "id int, q double, r string")
    ref = spark.createDataFrame([("a",), ("b",)], "r string")
    rules = [
        Rule("id_unique", "unique", "id"),
        Rule("q_range", "range", "q", 1, 50),
        Rule("q_range_strict", "range", "q", 1, 50, nulls_fail=True),
        Rule("r_known", "in_reference", "r", reference=ref, reference_column="r"),
        Rule("r_known_strict", "in_reference", "r", reference=ref, reference_column="r", nulls_fail=True),
        Rule("r_short", "regex", "r", pattern="^[a-z]$"),
    ]
    got = {r["rule"]: r["n_failing"] for r in validate_rules(df, rules).collect()}
    assert got == {"id_unique": 2, "q_range": 1, "q_range_strict": 2, "r_known": 1, "r_known_strict": 2, "r_short": 1}
    s = {r["column_name"]: r["non_null"] for r in schema_summary(df).collect()}
    assert s == {"id": 4, "q": 3, "r": 3}


def test_group_helpers(spark):
    from baobab.operators.groups import arg_max, filter_groups, group_transform, row_aggregate, slice_by_position

    df = spark.createDataFrame([("a", "s1", 10.0), ("a", "s2", 30.0), ("b", "s3", 5.0), ("b", "s4", 5.0)], "g string, k string, v double")
    shares = {r["k"]: r["v_share"] for r in group_transform(df, ["g"], "v").collect()}
    assert shares == {"s1": 0.25, "s2": 0.75, "s3": 0.5, "s4": 0.5}
    assert {r["k"] for r in filter_groups(df, ["g"], F.sum("v") > 20).collect()} == {"s1", "s2"}
    best = {r["g"]: r["k"] for r in arg_max(df, ["g"], "v", "k").collect()}
    assert best == {"a": "s2", "b": "s3"}
    assert [r["k"] for r in slice_by_position(df, "k", 1, 4, 2).orderBy("k").collect()] == ["s2", "s4"]
    rows = spark.createDataFrame([(1.0, None, 3.0)], "a double, b double, c double")
    r = rows.select(row_aggregate(["a", "b", "c"]).alias("s"), row_aggregate(["a", "b", "c"], "mean").alias("m")).first()
    assert r["s"] == 4.0 and r["m"] == 2.0


def test_kendall_over_many_ranges_equals_all_pairs(spark):
    from baobab.operators.concordance import kendall_tau_b, weighted_inversions

    draw = np.random.default_rng(6)
    x, y = draw.integers(0, 40, 700).astype(float), (draw.normal(size=700) * 5).round(1)
    y[:200] = 1.5  # one value holds more than a quarter of the rows
    y += (x / 8).round(1)
    pairs = np.sign(x[:, None] - x[None, :]) * np.sign(y[:, None] - y[None, :])
    different = [(v[:, None] != v[None, :]).sum() for v in (x, y)]
    data = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0), (1.0, None)], "x double, y double")
    for task_cells in (50_000, 40):
        r = kendall_tau_b(data, "x", "y", task_cells).first()
        assert r["n"] == 700 and r["tau_b"] == pytest.approx(pairs.sum() / math.sqrt(different[0] * different[1]), rel=1e-12)
    assert weighted_inversions(x, y, np.ones(700)) == (pairs == -1).sum() / 2
    assert tuple(kendall_tau_b(data.limit(0), "x", "y").first()) == (0, None)


def test_nearest_donors_are_exact_however_dense(spark):
    from baobab.operators.impute import knn_mean

    draw = np.random.default_rng(1)
    donors = np.vstack([draw.normal(size=(1500, 2)) * 0.01, draw.normal(size=(300, 2)), [[40.0, 40.0]]])
    asked, target = np.vstack([draw.normal(size=(40, 2)), [[-60.0, 5.0]], [[0.0, 0.0]]]), draw.normal(size=len(donors))
    data = spark.createDataFrame([(*map(float, p), float(t)) for p, t in zip(donors, target)], "a double, b double, t double")
    who = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(asked)], "id int, a double, b double")
    got = {r["id"]: r["knn_mean"] for r in knn_mean(who, data, "id", ["a", "b"], "t", k=7).collect()}
    for i, p in enumerate(asked):
        nearest = np.argsort(((donors - p) ** 2).sum(axis=1))[:7]
        assert got[i] == pytest.approx(target[nearest].mean())


def test_chained_regressions_settle_without_keys(spark):
    rows = [(None, float(x), None if x % 5 == 0 else 2.0 * x, None if x % 7 == 0 else 3.0 * x + x % 2) for x in range(1, 60)]
    df = spark.createDataFrame(rows, "id string, x double, a double, b double")
    filled, rounds = chained_regression_fill(df, "id", ["a", "b"], ["x"], max_rounds=50)
    assert rounds < 50
    assert all(abs(r["a"] - 2 * r["x"]) < 0.5 for r in filled.collect())
