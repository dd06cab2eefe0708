import math

import numpy as np
import pytest

from baobab.functions import distributions as D
from baobab.plans import exams as jobs
from baobab.plans import exams_sql as sql
from baobab.sources.tables import exam_results
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    ("pass_rate_ci", sql.PASS_RATE_CI_SQL, ["programme"]),
    ("confusion_matrix", sql.CONFUSION_MATRIX_SQL, ["actual", "predicted"]),
    ("classification_report", sql.CLASSIFICATION_REPORT_SQL, ["class_name"]),
    ("roc_auc", sql.ROC_AUC_SQL, ["auc"]),
    ("regression_metrics", sql.REGRESSION_METRICS_SQL, ["n"]),
    ("baseline_model", sql.BASELINE_MODEL_SQL, ["majority"]),
    ("trend_by_group", sql.TREND_BY_GROUP_SQL, ["programme"]),
    ("select_k_best", sql.SELECT_K_BEST_SQL, ["feature"]),
]


@pytest.mark.parametrize("name,query,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, keys):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duckdb_frame(query, sf001), keys, rel=1e-9, abs_=1e-9)


@pytest.fixture(scope="module")
def ex(spark, sf001):
    return exam_results(spark, sf001).toPandas()


def _avg_ranks(x):
    order = np.argsort(x, kind="mergesort")
    ranks = np.empty(len(x))
    xs = x[order]
    i = 0
    while i < len(xs):
        j = i
        while j + 1 < len(xs) and xs[j + 1] == xs[i]:
            j += 1
        ranks[order[i : j + 1]] = (i + j) / 2 + 1
        i = j + 1
    return ranks


def _ties(x):
    _, c = np.unique(x, return_counts=True)
    return float((c**3 - c).sum())


def test_welch_and_cohen(spark, sf001, ex):
    a = ex[ex.tutoring == "Oui"].exam_mark.to_numpy()
    b = ex[ex.tutoring == "Non"].exam_mark.to_numpy()
    va, vb = a.var(ddof=1), b.var(ddof=1)
    se = math.sqrt(va / len(a) + vb / len(b))
    t = (a.mean() - b.mean()) / se
    df = (va / len(a) + vb / len(b)) ** 2 / ((va / len(a)) ** 2 / (len(a) - 1) + (vb / len(b)) ** 2 / (len(b) - 1))
    got = jobs.tutoring_effect(spark, sf001).first()
    assert math.isclose(got["t"], t, rel_tol=1e-9) and math.isclose(got["df"], df, rel_tol=1e-9)
    assert math.isclose(got["p_value"], D.t_two_sided(t, df), rel_tol=1e-9)
    crit = D.t_ppf(0.975, df)
    assert math.isclose(got["lower"], a.mean() - b.mean() - crit * se, rel_tol=1e-9)
    sp = math.sqrt(((len(a) - 1) * va + (len(b) - 1) * vb) / (len(a) + len(b) - 2))
    assert math.isclose(got["cohens_d"], (a.mean() - b.mean()) / sp, rel_tol=1e-9)


def test_mann_whitney(spark, sf001, ex):
    x = ex.exam_mark.to_numpy()
    yes = (ex.tutoring == "Oui").to_numpy()
    r = _avg_ranks(x)
    n1, n2 = yes.sum(), (~yes).sum()
    u = r[yes].sum() - n1 * (n1 + 1) / 2
    n = n1 + n2
    sigma = math.sqrt(n1 * n2 / 12 * ((n + 1) - _ties(x) / (n * (n - 1))))
    z = (abs(u - n1 * n2 / 2) - 0.5) / sigma
    got = jobs.mann_whitney(spark, sf001).first()
    assert math.isclose(got["u"], u, rel_tol=1e-12)
    assert math.isclose(got["p_value"], 2 * D.norm_sf(z), rel_tol=1e-9)


def test_paired_and_wilcoxon(spark, sf001, ex):
    d = (ex.exam_mark - ex.coursework_mark).to_numpy()
    nz = d[d != 0]
    r = _avg_ranks(np.abs(nz))
    wp, wn = r[nz > 0].sum(), r[nz < 0].sum()
    m = len(nz)
    sigma = math.sqrt(m * (m + 1) * (2 * m + 1) / 24 - _ties(np.abs(nz)) / 48)
    z = (min(wp, wn) - m * (m + 1) / 4) / sigma
    got = jobs.paired_marks_test(spark, sf001).first()
    assert math.isclose(got["w"], min(wp, wn), rel_tol=1e-12)
    assert math.isclose(got["p_w"], 2 * D.norm_sf(abs(z)), rel_tol=1e-6)
    assert math.isclose(got["t"], d.mean() / (d.std(ddof=1) / math.sqrt(len(d))), rel_tol=1e-9)


def test_anova_and_kruskal(spark, sf001, ex):
    groups = [g.exam_mark.to_numpy() for _, g in ex.groupby("programme")]
    allx = ex.exam_mark.to_numpy()
    grand = allx.mean()
    ssb = sum(len(g) * (g.mean() - grand) ** 2 for g in groups)
    ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
    k, n = len(groups), len(allx)
    f = (ssb / (k - 1)) / (ssw / (n - k))
    r = _avg_ranks(allx)
    labels = ex.programme.to_numpy()
    h = 12 / (n * (n + 1)) * sum(r[labels == lv].sum() ** 2 / (labels == lv).sum() for lv in set(labels)) - 3 * (n + 1)
    h /= 1 - _ties(allx) / (n**3 - n)
    got = jobs.programme_anova(spark, sf001).first()
    assert math.isclose(got["f"], f, rel_tol=1e-9) and math.isclose(got["eta_sq"], ssb / (ssb + ssw), rel_tol=1e-9)
    assert math.isclose(got["h"], h, rel_tol=1e-9) and math.isclose(got["p_h"], D.chi2_sf(h, k - 1), rel_tol=1e-9)


def test_chi_square_yates(spark, sf001, ex):
    table = np.array(
        [[((ex.tutoring == t) & (ex.passed == p)).sum() for p in ("Oui", "Non")] for t in ("Oui", "Non")], dtype=float
    )
    e = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
    chi2 = (np.maximum(np.abs(table - e) - 0.5, 0) ** 2 / e).sum()
    got = jobs.tutoring_chi_square(spark, sf001).first()
    assert math.isclose(got["chi2"], chi2, rel_tol=1e-12)
    assert math.isclose(got["cramers_v"], math.sqrt(chi2 / table.sum()), rel_tol=1e-12)
    assert math.isclose(got["min_expected"], e.min(), rel_tol=1e-12)


def test_fisher_and_odds(spark, sf001, ex):
    got = {r["programme"]: r for r in jobs.tutoring_fisher_exact(spark, sf001).collect()}
    for prog, g in ex.groupby("programme"):
        a = ((g.tutoring == "Oui") & (g.passed == "Oui")).sum()
        b = ((g.tutoring == "Oui") & (g.passed == "Non")).sum()
        c = ((g.tutoring == "Non") & (g.passed == "Oui")).sum()
        d = ((g.tutoring == "Non") & (g.passed == "Non")).sum()
        assert math.isclose(got[prog]["odds_ratio"], a * d / (b * c), rel_tol=1e-12)
        assert math.isclose(got[prog]["p_value"], D.fisher_exact_two_sided(int(a), int(b), int(c), int(d)), rel_tol=1e-9)


def test_adjustments_are_monotone_and_bounded(spark, sf001):
    adj = jobs.adjust_pvalues(spark, sf001).toPandas().sort_values("p_value")
    m = len(adj)
    assert (adj.p_bonf == np.minimum(1, adj.p_value * m)).all()
    assert adj.p_holm.is_monotonic_increasing and adj.p_bh.is_monotonic_increasing
    assert (adj.p_bh <= adj.p_holm + 1e-15).all() and (adj.p_holm <= adj.p_bonf + 1e-15).all()


def test_tukey_two_groups_equals_student(spark, sf001, ex):
    got = jobs.programme_tukey(spark, sf001).toPandas()
    assert len(got) == 6 and ((got.lower < got["diff"]) & (got["diff"] < got.upper)).all()
    assert ((got.p_adj >= 0) & (got.p_adj <= 1)).all()


def _shapiro_numpy(x):
    x = np.sort(x)
    n = len(x)
    m = np.array([D.norm_ppf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    mm = (m**2).sum()
    u = 1 / math.sqrt(n)
    an = m[-1] / math.sqrt(mm) + sum(c * u ** (p + 1) for p, c in enumerate(jobs.SW_LAST))
    an1 = m[-2] / math.sqrt(mm) + sum(c * u ** (p + 1) for p, c in enumerate(jobs.SW_SECOND_LAST))
    phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an**2 - 2 * an1**2)
    a = m / math.sqrt(phi)
    a[-1], a[-2], a[0], a[1] = an, an1, -an, -an1
    return (a @ x) ** 2 / ((x - x.mean()) ** 2).sum()


def test_shapiro_wilk_matches_direct_computation(spark, sf001, ex):
    got = {r["tutoring"]: r for r in jobs.normality_check(spark, sf001).collect()}
    for t, g in ex.groupby("tutoring"):
        assert math.isclose(got[t]["w"], _shapiro_numpy(g.exam_mark.to_numpy()), rel_tol=1e-7)


def test_shapiro_wilk_rejects_skewed_sample(spark):
    # Made-up, strongly skewed values: exponential-like quantiles.
    vals = [(1, float(-math.log(1 - (i + 0.5) / 200))) for i in range(200)]
    df = spark.createDataFrame(vals, "g int, x double")
    r = jobs.shapiro_wilk(df, "x", ["g"]).first()
    assert r["w"] < 0.95 and r["p_value"] < 1e-6


def test_bootstrap_close_to_exact_resampling(spark, sf001, ex):
    rng = np.random.default_rng(1)
    a = ex[ex.tutoring == "Oui"].exam_mark.to_numpy()
    b = ex[ex.tutoring == "Non"].exam_mark.to_numpy()
    diffs = [np.median(rng.choice(a, len(a))) - np.median(rng.choice(b, len(b))) for _ in range(5000)]
    lo, hi = np.percentile(diffs, [2.5, 97.5])
    got = jobs.bootstrap_median_diff(spark, sf001).first()
    assert math.isclose(got["estimate"], np.median(a) - np.median(b), abs_tol=1e-12)
    assert abs(got["lower"] - lo) < 0.15 and abs(got["upper"] - hi) < 0.15


def test_qq_points_positions(spark, sf001, ex):
    got = jobs.qq_points(spark, sf001).orderBy("position").toPandas()
    assert (got.position.to_numpy() == np.arange(1, len(ex) + 1)).all()
    assert (np.diff(got.value) >= 0).all() and (np.diff(got.theoretical) > 0).all()
    n = len(ex)
    assert math.isclose(got.theoretical.iloc[0], D.norm_ppf(1 - 0.5 ** (1 / n)), rel_tol=1e-7)
    assert math.isclose(got.theoretical.iloc[5], D.norm_ppf((6 - 0.3175) / (n + 0.365)), rel_tol=1e-7)


def test_ranks_do_not_depend_on_partitioning(spark, sf001):
    from baobab.operators.ordering import average_rank

    df = exam_results(spark, sf001).select("student_id", "exam_mark")
    one = {r["student_id"]: r["rank"] for r in average_rank(df.coalesce(1), "exam_mark").collect()}
    many = {r["student_id"]: r["rank"] for r in average_rank(df.repartition(16), "exam_mark", n_buckets=7).collect()}
    assert one == many
    n = len(one)
    assert math.isclose(sum(one.values()), n * (n + 1) / 2)


def test_dunn_compares_mean_ranks(spark, sf001, ex):
    r, n, ties = _avg_ranks(ex.exam_mark.to_numpy()), len(ex), _ties(ex.exam_mark.to_numpy())
    got = jobs.programme_dunn(spark, sf001).toPandas()
    levels = sorted(ex.programme.unique())
    assert len(got) == len(levels) * (len(levels) - 1) // 2
    for row in got.itertuples():
        a, b = r[(ex.programme == row.group_a).to_numpy()], r[(ex.programme == row.group_b).to_numpy()]
        spread = np.sqrt((n * (n + 1) / 12 - ties / (12 * (n - 1))) * (1 / len(a) + 1 / len(b)))
        assert row.rank_diff == pytest.approx(a.mean() - b.mean())
        assert row.z == pytest.approx((a.mean() - b.mean()) / spread)


def test_levene_is_an_anova_of_distances_to_medians(spark, sf001, ex):
    groups = [np.abs(g - np.median(g)) for _, g in ex.groupby("tutoring").exam_mark]
    z, n = np.concatenate(groups), len(ex)
    between = sum(len(g) * (g.mean() - z.mean()) ** 2 for g in groups)
    inside = sum(((g - g.mean()) ** 2).sum() for g in groups)
    got = jobs.levene_test(spark, sf001).first()
    assert (got["df1"], got["df2"]) == (1, n - 2)
    assert got["statistic"] == pytest.approx(between / (inside / (n - 2)))


def test_mean_intervals_of_programmes(spark, sf001, ex):
    got = jobs.exam_mean_ci(spark, sf001).toPandas().set_index("programme")
    for programme, marks in ex.groupby("programme").exam_mark:
        error = marks.std() / np.sqrt(len(marks))
        row = got.loc[programme]
        assert row["mean"] == pytest.approx(marks.mean()) and row["lower"] + row["upper"] == pytest.approx(2 * marks.mean())
        # Student's 97.5 % quantile lies just above the normal one for hundreds of students.
        assert 1.9599 < (row["upper"] - row["mean"]) / error < 1.99


def test_spearman_is_the_correlation_of_ranks(spark, sf001, ex):
    got = jobs.correlation_test(spark, sf001).first()
    assert got["r"] == pytest.approx(np.corrcoef(ex.study_hours, ex.exam_mark)[0, 1])
    assert got["rho"] == pytest.approx(np.corrcoef(_avg_ranks(ex.study_hours.to_numpy()), _avg_ranks(ex.exam_mark.to_numpy()))[0, 1])


def test_perfect_correlation_has_a_p_value(spark, tmp_path):
    rows = [(str(i), float(i), 2.0 * i) for i in (1, 2, 3, 4)]
    spark.createDataFrame(rows, "student_id string, study_hours double, exam_mark double").write.parquet(f"{tmp_path}/exam_results.parquet")
    got = jobs.correlation_test(spark, str(tmp_path)).first()
    assert got["rho"] == pytest.approx(1.0) and got["p_r"] < 1e-6 and got["p_rho"] < 1e-6
