import numpy as np
import pytest

from baobab.plans import household as jobs
from baobab.plans import household_sql as sql
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    ("living_standards", sql.LIVING_STANDARDS_SQL, ["stratum", "level"]),
    ("distribution_summary", sql.DISTRIBUTION_SUMMARY_SQL, ["column_name"]),
    ("describe_text", sql.DESCRIBE_TEXT_SQL, ["column_name"]),
    ("value_counts", sql.VALUE_COUNTS_SQL, ["head_education"]),
    ("income_ecdf", sql.INCOME_ECDF_SQL, ["income_fcfa"]),
    ("income_box_stats", sql.INCOME_BOX_STATS_SQL, ["head_education"]),
    ("income_histogram", sql.INCOME_HISTOGRAM_SQL, ["bin"]),
    ("income_density", sql.INCOME_DENSITY_SQL, ["area", "point"]),
    ("bin_income", sql.BIN_INCOME_SQL, ["household_id"]),
    ("ordinal_encode", sql.ORDINAL_ENCODE_SQL, ["household_id"]),
    ("feature_scaling", sql.FEATURE_SCALING_SQL, ["household_id"]),
    ("derived_features", sql.DERIVED_FEATURES_SQL, ["household_id"]),
    ("missing_by_group", sql.MISSING_BY_GROUP_SQL, ["area", "head_education"]),
    ("missing_patterns", sql.MISSING_PATTERNS_SQL, ["pattern"]),
    ("drop_sparse_columns", sql.DROP_SPARSE_COLUMNS_SQL, ["column_name"]),
    ("impute_global", sql.IMPUTE_GLOBAL_SQL, ["household_id"]),
    ("impute_group_median", sql.IMPUTE_GROUP_MEDIAN_SQL, ["household_id"]),
    ("nonresponse_sensitivity", sql.NONRESPONSE_SENSITIVITY_SQL, ["region", "method"]),
    ("income_outliers_iqr", sql.INCOME_OUTLIERS_IQR_SQL, ["household_id"]),
    ("leakage_audit", sql.LEAKAGE_AUDIT_SQL, ["n_shared_rows"]),
    ("corr_kendall", sql.CORR_KENDALL_SQL, ["n"]),
    ("corr_matrix", sql.CORR_MATRIX_SQL, ["col_a", "col_b"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, query, keys):
    data_dir = f"{data_root}/{folder}"
    got = getattr(jobs, name)(spark, data_dir)
    expected = duckdb_frame(query, data_dir)
    assert_same_rows(got, expected, keys, rel=1e-7, abs_=1e-9)


def test_power_transform_maximises_likelihood(spark, data_root):
    """The fitted lambda beats its neighbours on the Yeo-Johnson log-likelihood (brute-force check)."""

    data_dir = f"{data_root}/sf0.01"
    out = jobs.power_transform(spark, data_dir).toPandas()
    lam = out["lambda"].iloc[0]
    x = jobs.household_survey(spark, data_dir).select("income_fcfa").toPandas()["income_fcfa"].dropna().to_numpy()

    def llf(l):
        t = np.log1p(x) if abs(l) < 1e-12 else ((x + 1) ** l - 1) / l
        return -len(x) / 2 * np.log(t.var()) + (l - 1) * np.log1p(x).sum()

    assert llf(lam) >= max(llf(lam - 1e-3), llf(lam + 1e-3))
    y = out["y"].dropna()
    assert abs(y.mean()) < 1e-9 and abs(y.std(ddof=0) - 1) < 1e-9


def test_knn_fill_matches_brute_force(spark, data_root):
    """Exact 10-nearest mean of log income on the standardised features, compared with a full scan."""

    data_dir = f"{data_root}/sf0.01"
    s = jobs.household_survey(spark, data_dir)
    z, feats = jobs._knn_features(s)
    pdf = z.toPandas()
    donors = pdf[pdf.income_fcfa > 0]
    recips = pdf[pdf.income_fcfa.isna()]
    dx = donors[feats].to_numpy()
    dy = np.log(donors.income_fcfa.to_numpy())
    got = jobs.knn_income_fill(s).toPandas().set_index("household_id")["income_knn"]
    assert len(got) == len(recips)
    for _, r in recips.head(200).iterrows():
        d = np.sqrt(((dx - r[feats].to_numpy(dtype=float)) ** 2).sum(axis=1))
        order = np.lexsort((dx[:, 2], dx[:, 1], dx[:, 0], d))
        expected = np.exp(dy[order[:10]].mean())
        assert abs(got[r.household_id] - expected) <= 1e-6 * expected


def test_iterative_fill_keeps_observed_values(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    out = jobs.impute_iterative(spark, data_dir).toPandas()
    raw = jobs.household_survey(spark, data_dir).toPandas().set_index("household_id")
    both = out.set_index("household_id").join(raw)
    seen = both[~both.was_missing_income]
    assert ((seen.income_filled - seen.income_fcfa).abs() <= 1e-6 * seen.income_fcfa).all()
    assert out.income_filled.notna().all() and out.hh_size_filled.notna().all()
    assert 1 <= out.n_rounds.iloc[0] <= 10


def test_correlations_with_constant_and_empty_columns(spark):
    data = spark.createDataFrame([(1.0, 5.0, None), (2.0, 5.0, None), (4.0, 5.0, None)], "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): (r["n"], r["pearson"], r["spearman"]) for r in jobs.correlations(data, ["a", "b", "c"]).collect()}
    none = (None, None)
    assert got == {
        ("a", "a"): (3, 1, 1), ("a", "b"): (3, *none), ("b", "a"): (3, *none), ("b", "b"): (3, *none), ("c", "c"): (0, *none),
        ("a", "c"): (0, *none), ("c", "a"): (0, *none), ("b", "c"): (0, *none), ("c", "b"): (0, *none),
    }


def test_median_regression_of_a_saturated_model_gives_group_medians(spark):
    from pyspark.sql import functions as F

    from baobab.operators.regression import fit_quantile

    draw = np.random.default_rng(4)
    groups = {"a": draw.lognormal(0, 2, 301), "b": draw.lognormal(1, 2, 201), "c": draw.lognormal(2, 1, 101)}
    data = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "g string, y double")
    for q in (0.5, 0.9):
        fit = fit_quantile(data, F.col("y"), [], ["g"], quantile=q)
        loss = lambda centre: sum((2 * np.where(v > c, q, 1 - q) * np.abs(v - c)).sum() for v, c in zip(groups.values(), centre)) / 603
        least = loss([np.quantile(v, q, method="inverted_cdf") for v in groups.values()])
        assert fit.terms == ["Intercept", "g[T.b]", "g[T.c]"] and fit.n == 603
        assert fit.mean_loss == pytest.approx(loss([fit.coef[0], fit.coef[0] + fit.coef[1], fit.coef[0] + fit.coef[2]]))
        assert least * (1 - 1e-9) <= fit.mean_loss <= least * 1.0001


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_median_regression_of_income_has_no_better_neighbour(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = jobs.income_quantile_regression(spark, data_dir).toPandas().set_index("term")
    s = jobs.household_survey(spark, data_dir).toPandas()
    s = s[(s["income_fcfa"] > 0) & s["hh_size"].notna()]
    levels = {c: sorted(s[c].unique())[1:] for c in ("area", "head_education")}
    x = np.column_stack([np.ones(len(s)), s["hh_size"], *[(s[c] == v).astype(float) for c, vs in levels.items() for v in vs]])
    names = ["Intercept", "hh_size", *[f"{c}[T.{v}]" for c, vs in levels.items() for v in vs]]
    y, b = np.log(s["income_fcfa"].to_numpy()), got.loc[names, "coef"].to_numpy()
    loss = lambda b: np.abs(y - x @ b).mean()
    assert set(got["n"]) == {len(s)} and got["mean_abs_residual"].iloc[0] == pytest.approx(loss(b))
    draw = np.random.default_rng(0)
    tried = [loss(b + draw.normal(size=len(b)) * scale) for scale in (1e-1, 1e-2, 1e-3, 1e-4) for _ in range(300)]
    assert loss(b) <= min(tried) * 1.0001


def test_multiple_imputation_counts_the_doubt_about_its_model(spark):
    draw, n, m = np.random.default_rng(8), 2000, 400
    rows = [(i, float(draw.normal()), float(10 + 3 * draw.normal()) if i % 2 else None) for i in range(n)]
    got = jobs.pooled_mean(spark.createDataFrame(rows, "id int, x double, y double"), "id", "y", ["x"], m=m).first()
    # Half of the cells are missing: their residuals and the coefficients add a like part each.
    expected = 0.25 * 9 * (1 / (n / 2) + 1 / (n / 2))
    assert 0.8 * expected < got["between"] < 1.25 * expected
    assert got["total"] == pytest.approx(got["within"] + (1 + 1 / m) * got["between"]) and abs(got["estimate"] - 10) < 5 * got["se"]


def _assert_holm(p_values, adjusted):
    order, running = np.argsort(p_values, kind="stable"), 0.0
    for i, at in enumerate(order):
        running = max(running, min(1.0, (len(order) - i) * p_values[at]))
        assert adjusted[at] == pytest.approx(running, abs=1e-11)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_income_differences_equal_direct_formulas(spark, data_root, folder):
    s = jobs.household_survey(spark, f"{data_root}/{folder}").toPandas()
    s = s[s["income_fcfa"] > 0]
    got = jobs.income_differences(spark, f"{data_root}/{folder}").toPandas().set_index("factor")
    ranks, n = s["income_fcfa"].rank(), len(s)
    ties = (s["income_fcfa"].value_counts() ** 3 - s["income_fcfa"].value_counts()).sum()
    y = np.log(s["income_fcfa"])
    for factor, row in got.iterrows():
        by = ranks.groupby(s[factor])
        h = (12 / (n * (n + 1)) * (by.sum() ** 2 / by.count()).sum() - 3 * (n + 1)) / (1 - ties / (n**3 - n))
        groups = y.groupby(s[factor])
        eta = (groups.count() * (groups.mean() - y.mean()) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        medians = s.groupby(factor)["income_fcfa"].median().sort_index()
        assert (row["n"], row["n_groups"]) == (n, len(medians)) and [row["h"], row["eta_sq"]] == pytest.approx([h, eta])
        assert (row["top_level"], row["bottom_level"]) == (medians.idxmax(), medians.idxmin())
        assert row["median_ratio"] == pytest.approx(medians.max() / medians.min())
    _assert_holm(got["p_value"].to_numpy(), got["p_holm"].to_numpy())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_service_access_equals_direct_tables(spark, data_root, folder):
    s = jobs.household_survey(spark, f"{data_root}/{folder}").toPandas()
    got = jobs.service_access_factors(spark, f"{data_root}/{folder}").toPandas()
    assert len(got) == 2 * (5 + 4 * s["area"].nunique())
    for _, row in got.iterrows():
        part = s if row["stratum"] == "all" else s[s["area"] == row["stratum"]]
        table = part.groupby([row["factor"], row["outcome"]]).size().unstack(fill_value=0).to_numpy().astype(float)
        expected = np.outer(table.sum(axis=1), table.sum(axis=0)) / table.sum()
        df = (table.shape[0] - 1) * (table.shape[1] - 1)
        off = np.abs(table - expected) - (0.5 if df == 1 else 0)
        chi2 = (np.maximum(off, 0 if df == 1 else off) ** 2 / expected).sum()
        assert (row["n"], row["df"]) == (len(part), df) and row["chi2"] == pytest.approx(chi2, abs=1e-9)
        assert row["cramers_v"] == pytest.approx(np.sqrt(chi2 / (len(part) * (min(table.shape) - 1))), abs=1e-9)
    _assert_holm(got["p_value"].to_numpy(), got["p_holm"].to_numpy())
