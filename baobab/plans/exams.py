"""Student results: confidence intervals, hypothesis tests, regressions and scoring metrics.

The questions: does tutoring raise exam marks, does sex matter, do programmes
differ, and how well do simple rules and models predict passing.  Every statistic is computed from aggregates
over the whole table; only the final tail probabilities run as scalar helpers on
the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baobab.functions import distributions as D
from baobab.functions.distributions import norm_ppf_expr
from baobab.operators import bootstrap as B
from baobab.operators.inference import (
    adjust_pvalues as adjust,
)
from baobab.operators.inference import (
    area_under_curve,
    group_moments,
    kruskal_wallis,
    oneway_anova,
    pooled_t_columns,
    rank_sums,
    two_group_moments,
    welch_columns,
)
from baobab.operators.joins import broadcast_if_small
from baobab.operators.ordering import average_rank, counted_rank, counted_ties, value_counts_with_prefix
from baobab.operators.regression import coefficient_table, fit_ols
from baobab.operators.reshape import complete_counts
from baobab.sources.tables import exam_results

YES, NO = "Oui", "Non"
Z95 = 1.959964


def _exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return exam_results(spark, data_dir)


# --------------------------------------------------------------------------- intervals


def exam_mean_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean exam mark per programme with standard error and 95% Student interval."""
    m = group_moments(_exams(spark, data_dir), "exam_mark", ["programme"])
    se = F.sqrt(F.col("var") / F.col("n"))
    crit = D.t_ppf_col(F.lit(0.975), (F.col("n") - 1).cast("double"))
    return m.select(
        "programme",
        F.col("n").cast("bigint").alias("n"),
        "mean",
        se.alias("se"),
        (F.col("mean") - crit * se).alias("lower"),
        (F.col("mean") + crit * se).alias("upper"),
    )


def wilson_interval(k: F.Column, n: F.Column, z: float = Z95) -> tuple[F.Column, F.Column]:
    p = k / n
    denom = 1 + z * z / n
    centre = (p + z * z / (2 * n)) / denom
    half = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / denom
    return centre - half, centre + half


def pass_rate_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass rate per programme with a 95% Wilson score interval."""
    g = _exams(spark, data_dir).groupBy("programme").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("passed") == YES).alias("k")
    )
    lo, hi = wilson_interval(F.col("k").cast("double"), F.col("n").cast("double"))
    return g.select(
        "programme",
        F.col("n").cast("bigint").alias("n"),
        F.col("k").cast("bigint").alias("k"),
        (F.col("k") / F.col("n")).alias("rate"),
        lo.alias("lower"),
        hi.alias("upper"),
    )


# --------------------------------------------------------------------------- two-group tests


def tutoring_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t-test of exam marks, tutored minus not tutored, with 95% interval and Cohen's d."""
    m = two_group_moments(_exams(spark, data_dir), "exam_mark", "tutoring", YES, NO)
    n1, m1, v1, n2, m2, v2 = (F.col(c) for c in ("n1", "m1", "v1", "n2", "m2", "v2"))
    w = welch_columns(n1, m1, v1, n2, m2, v2)
    staged = m.select("*", w["diff"].alias("diff"), w["se"].alias("se"), w["t"].alias("t"), w["df"].alias("df"))
    crit = D.t_ppf_col(F.lit(0.975), F.col("df"))
    pooled = F.sqrt(((n1 - 1) * v1 + (n2 - 1) * v2) / (n1 + n2 - 2))
    return staged.select(
        F.col("n1").cast("bigint").alias("n_yes"),
        F.col("n2").cast("bigint").alias("n_no"),
        "diff",
        "t",
        "df",
        D.t_two_sided_col(F.col("t"), F.col("df")).alias("p_value"),
        (F.col("diff") - crit * F.col("se")).alias("lower"),
        (F.col("diff") + crit * F.col("se")).alias("upper"),
        F.try_divide(F.col("diff"), pooled).alias("cohens_d"),
    )


def sex_effect_student_t(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled-variance t-test of exam marks, F minus M, within each programme."""
    m = two_group_moments(_exams(spark, data_dir), "exam_mark", "sex", "F", "M", by=["programme"])
    t = pooled_t_columns(*(F.col(c) for c in ("n1", "m1", "v1", "n2", "m2", "v2")))
    return m.select(
        "programme",
        t["diff"].alias("diff"),
        t["t"].alias("t"),
        t["df"].cast("bigint").alias("df"),
        t["p_value"].alias("p_value"),
    )


def mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney U of tutored against not, normal approximation with tie and continuity corrections."""
    ex = _exams(spark, data_dir).where(F.col("tutoring").isin(YES, NO))
    marks = value_counts_with_prefix(ex, "exam_mark", also={"tutored": F.count_if(F.col("tutoring") == YES)})
    both = marks.agg(
        F.sum("tutored").cast("double").alias("n1"),
        F.sum(F.col("n") - F.col("tutored")).cast("double").alias("n2"),
        F.sum(F.col("tutored") * counted_rank()).alias("r1"),
        counted_ties().alias("ties"),
    )
    n1, n2 = F.col("n1"), F.col("n2")
    n = n1 + n2
    u = F.col("r1") - n1 * (n1 + 1) / 2
    mu = n1 * n2 / 2
    sigma = F.sqrt(n1 * n2 / 12 * ((n + 1) - F.col("ties") / (n * (n - 1))))
    z = F.try_divide(F.greatest(F.abs(u - mu) - 0.5, F.lit(0.0)), sigma)
    return both.select(u.alias("u"), D.norm_two_sided_col(z).alias("p_value"))


def paired_marks_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam minus coursework per student: paired t-test, Wilcoxon signed-rank, mean gain and paired d."""
    d = _exams(spark, data_dir).select((F.col("exam_mark") - F.col("coursework_mark")).alias("d"))
    t_part = d.agg(F.count("d").alias("n"), F.avg("d").alias("mean_gain"), F.stddev_samp("d").alias("sd"))
    nz = d.where(F.col("d") != 0).select("d", F.abs("d").alias("ad"))
    gaps = value_counts_with_prefix(nz, "ad", also={"gains": F.count_if(F.col("d") > 0)})
    w_part = gaps.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("double").alias("m"),
        F.coalesce(F.sum(F.col("gains") * counted_rank()), F.lit(0.0)).alias("w_pos"),
        F.coalesce(F.sum((F.col("n") - F.col("gains")) * counted_rank()), F.lit(0.0)).alias("w_neg"),
        counted_ties().alias("ties"),
    )
    both = t_part.join(w_part, how="inner")
    t = F.col("mean_gain") / (F.col("sd") / F.sqrt("n"))
    m = F.col("m")
    w = F.least("w_pos", "w_neg")
    mu = m * (m + 1) / 4
    sigma = F.sqrt(m * (m + 1) * (2 * m + 1) / 24 - F.coalesce(F.col("ties"), F.lit(0.0)) / 48)
    z = F.try_divide(w - mu, sigma)
    return both.select(
        F.col("n").cast("bigint").alias("n"),
        "mean_gain",
        t.alias("t"),
        D.t_two_sided_col(t, (F.col("n") - 1).cast("double")).alias("p_t"),
        F.try_divide(F.col("mean_gain"), F.col("sd")).alias("paired_d"),
        w.alias("w"),
        D.norm_two_sided_col(z).alias("p_w"),
    )


def levene_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brown-Forsythe test of equal exam-mark variance between tutoring groups."""
    ex = _exams(spark, data_dir).where(F.col("tutoring").isin(YES, NO))
    med = ex.groupBy("tutoring").agg(F.median("exam_mark").alias("_med"))
    z = ex.join(broadcast_if_small(med), "tutoring").select("tutoring", F.abs(F.col("exam_mark") - F.col("_med")).alias("z"))
    a = oneway_anova(z, "z", "tutoring")
    return a.select(
        F.col("f").alias("statistic"),
        F.col("df1").cast("bigint").alias("df1"),
        F.col("df2").cast("bigint").alias("df2"),
        F.col("p_f").alias("p_value"),
    )


# --------------------------------------------------------------------------- several groups


def programme_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA (with eta squared) and Kruskal-Wallis of exam marks across programmes."""
    ex = _exams(spark, data_dir)
    a = oneway_anova(ex, "exam_mark", "programme").select("f", "p_f", "eta_sq")
    k = kruskal_wallis(ex, "exam_mark", "programme").select("h", F.col("p_value").alias("p_h"))
    return a.join(k, how="inner")


def _pairs(moments: DataFrame, group: str) -> DataFrame:
    a = moments.select(*[F.col(c).alias(f"{c}_a") for c in moments.columns])
    b = moments.select(*[F.col(c).alias(f"{c}_b") for c in moments.columns])
    return a.join(b, F.col(f"{group}_a") < F.col(f"{group}_b"))


def programme_tukey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey HSD for every pair of programmes (studentized range, pooled within-group variance)."""
    ex = _exams(spark, data_dir)
    m = group_moments(ex, "exam_mark", ["programme"])
    anova = oneway_anova(ex, "exam_mark", "programme").select("k", "df2", (F.col("ssw") / F.col("df2")).alias("mse"))
    pairs = _pairs(m, "programme").join(anova, how="inner")
    se = F.sqrt(F.col("mse") / 2 * (1.0 / F.col("n_a") + 1.0 / F.col("n_b")))
    diff = F.col("mean_b") - F.col("mean_a")
    q = F.abs(diff) / se
    kk, dfe = F.col("k").cast("double"), F.col("df2").cast("double")
    staged = pairs.select(
        F.col("programme_a").alias("group_a"),
        F.col("programme_b").alias("group_b"),
        diff.alias("diff"),
        D.ptukey_sf_col(q, kk, dfe).alias("p_adj"),
        se.alias("_se"),
        D.qtukey_col(F.lit(0.95), kk, dfe).alias("_crit"),
    )
    return staged.select(
        "group_a",
        "group_b",
        "diff",
        "p_adj",
        (F.col("diff") - F.col("_crit") * F.col("_se")).alias("lower"),
        (F.col("diff") + F.col("_crit") * F.col("_se")).alias("upper"),
        (F.col("p_adj") < 0.05).alias("reject"),
    )


def programme_pairwise_welch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t-test for every pair of programmes, Holm-adjusted over the pairs."""
    m = group_moments(_exams(spark, data_dir), "exam_mark", ["programme"])
    pairs = _pairs(m, "programme")
    w = welch_columns(*(F.col(c) for c in ("n_a", "mean_a", "var_a", "n_b", "mean_b", "var_b")))
    tests = pairs.select(
        F.col("programme_a").alias("group_a"),
        F.col("programme_b").alias("group_b"),
        w["t"].alias("t"),
        w["df"].alias("df"),
        w["p_value"].alias("p_value"),
    )
    adj = adjust(tests, "p_value", ["group_a", "group_b"])
    return adj.select("group_a", "group_b", "t", "df", "p_value", "p_holm", (F.col("p_holm") < 0.05).alias("reject"))


def programme_dunn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dunn's pairwise mean-rank z tests after Kruskal-Wallis, tie-corrected, Holm-adjusted."""
    ex = _exams(spark, data_dir)
    means = rank_sums(ex, "exam_mark", "programme").select("programme", "n", (F.col("R") / F.col("n")).alias("mean"), "whole", "ties")
    pairs = _pairs(means, "programme")
    n = F.col("whole_a")
    var = (n * (n + 1) / 12 - F.col("ties_a") / (12 * (n - 1))) * (1.0 / F.col("n_a") + 1.0 / F.col("n_b"))
    z = (F.col("mean_a") - F.col("mean_b")) / F.sqrt(var)
    tests = pairs.select(
        F.col("programme_a").alias("group_a"),
        F.col("programme_b").alias("group_b"),
        (F.col("mean_a") - F.col("mean_b")).alias("rank_diff"),
        z.alias("z"),
        D.norm_two_sided_col(z).alias("p_value"),
    )
    adj = adjust(tests, "p_value", ["group_a", "group_b"])
    return adj.select("group_a", "group_b", "rank_diff", "z", "p_value", "p_holm", (F.col("p_holm") < 0.05).alias("reject"))


# --------------------------------------------------------------------------- categorical association


def tutoring_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square independence test of tutoring by passing, Yates-corrected (df = 1), with Cramér's V."""
    cells = complete_counts(_exams(spark, data_dir), ["tutoring"], "passed", "o")
    w_row, w_col, w_all = Window.partitionBy("tutoring"), Window.partitionBy("passed"), Window.partitionBy()
    e = F.sum("o").over(w_row) * F.sum("o").over(w_col) / F.sum("o").over(w_all)
    with_e = cells.select("o", e.alias("e"), F.sum("o").over(w_all).alias("N"))
    summary = with_e.agg(
        F.sum(F.pow(F.greatest(F.abs(F.col("o") - F.col("e")) - 0.5, F.lit(0.0)), 2) / F.col("e")).alias("chi2"),
        F.min("e").alias("min_expected"),
        F.first("N").alias("N"),
    )
    return summary.select(
        "chi2",
        F.lit(1).cast("bigint").alias("df"),
        D.chi2_sf_col(F.col("chi2"), F.lit(1.0)).alias("p_value"),
        "min_expected",
        (F.col("min_expected") >= 5).alias("expected_ok"),
        F.sqrt(F.col("chi2") / F.col("N")).alias("cramers_v"),
    )


def tutoring_fisher_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fisher's exact test and odds ratio of tutoring against passing, per programme."""
    t, p = F.col("tutoring"), F.col("passed")
    g = _exams(spark, data_dir).groupBy("programme").agg(
        F.count_if((t == YES) & (p == YES)).alias("a"),
        F.count_if((t == YES) & (p == NO)).alias("b"),
        F.count_if((t == NO) & (p == YES)).alias("c"),
        F.count_if((t == NO) & (p == NO)).alias("d"),
    )
    return g.select(
        "programme",
        F.when(F.col("b") * F.col("c") != 0, (F.col("a") * F.col("d")) / (F.col("b") * F.col("c"))).alias("odds_ratio"),
        D.fisher_exact_col(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("p_value"),
    )


# --------------------------------------------------------------------------- correlation and trends


def correlation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman correlation of study hours with exam mark, two-sided p-values."""
    ex = _exams(spark, data_dir).select("student_id", "study_hours", "exam_mark")
    ranked = average_rank(average_rank(ex, "study_hours", out="rx"), "exam_mark", out="ry")
    c = ranked.agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("study_hours", "exam_mark").alias("r"),
        F.corr("rx", "ry").alias("rho"),
    )
    dof = (F.col("n") - 2).cast("double")

    def p_of(r):
        """A perfect correlation has a p-value of 0 wherever there is a row more than a line needs."""
        p = D.t_two_sided_col(r * F.sqrt(F.try_divide(dof, 1 - r * r)), dof)
        return F.when((F.abs(r) < 1) & (dof > 0), p).when(dof > 0, F.when(r.isNotNull(), 0.0))

    return c.select(F.col("n").cast("bigint").alias("n"), "r", p_of(F.col("r")).alias("p_r"), "rho", p_of(F.col("rho")).alias("p_rho"))


def trend_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of exam on coursework per programme and overall, flagging sign reversals."""
    ex = _exams(spark, data_dir)
    x, y = "coursework_mark", "exam_mark"
    aggs = [
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.corr(x, y).alias("r"),
    ]
    groups = ex.groupBy("programme").agg(*aggs)
    overall = ex.agg(*aggs).select(F.lit(None).cast("string").alias("programme"), "*")
    overall_slope = overall.first()["slope"]
    sign = F.signum(F.lit(overall_slope)) if overall_slope is not None else F.lit(None)
    flagged = groups.withColumn("reverses", F.coalesce(F.signum("slope") != sign, F.lit(False)))
    return flagged.unionByName(overall.withColumn("reverses", F.lit(False)))


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam marks in ascending order against standard normal quantiles at Filliben's positions."""
    ex = _exams(spark, data_dir)
    prefix = value_counts_with_prefix(ex, "exam_mark")
    n_total = ex.where(F.col("exam_mark").isNotNull()).count()
    pos = prefix.select(
        F.col("exam_mark").alias("value"),
        F.explode(F.sequence(F.col("n_before") + 1, F.col("n_before") + F.col("n"))).alias("position"),
    )
    n = F.lit(float(n_total))
    m_n = F.pow(F.lit(0.5), 1.0 / n)
    i = F.col("position").cast("double")
    m = F.when(i == n, m_n).when(i == 1, 1 - m_n).otherwise((i - 0.3175) / (n + 0.365))
    return pos.select(F.col("position").cast("bigint").alias("position"), "value", norm_ppf_expr(m).alias("theoretical"))


# --------------------------------------------------------------------------- bootstrap


def bootstrap_median_diff(spark: SparkSession, data_dir: str, n_resamples: int = 5000, seed: int = 0) -> DataFrame:
    """Percentile bootstrap 95% interval of median(tutored) - median(not), groups resampled separately."""
    ex = _exams(spark, data_dir).where(F.col("tutoring").isin(YES, NO))
    est = ex.agg(
        (F.median(F.when(F.col("tutoring") == YES, F.col("exam_mark")))
         - F.median(F.when(F.col("tutoring") == NO, F.col("exam_mark")))).alias("estimate")
    )
    reps = B.replicates(ex, "exam_mark", ["tutoring"], "median", n_resamples, seed)
    diffs = reps.groupBy("replicate").agg(
        (F.max(F.when(F.col("tutoring") == YES, F.col("stat"))) - F.max(F.when(F.col("tutoring") == NO, F.col("stat")))).alias(
            "d"
        )
    )
    bounds = diffs.agg(F.percentile("d", F.lit(0.025)).alias("lower"), F.percentile("d", F.lit(0.975)).alias("upper"))
    return est.join(bounds, how="inner")


def bootstrap_median_bca(spark: SparkSession, data_dir: str, n_resamples: int = 5000, seed: int = 0) -> DataFrame:
    """BCa bootstrap 95% interval of the median exam mark (bias from replicates, acceleration from the jackknife)."""
    ex = _exams(spark, data_dir).select(F.lit(1).alias("_all"), "exam_mark")
    theta = ex.agg(F.median("exam_mark")).first()[0]
    reps = B.replicates(ex, "exam_mark", ["_all"], "median", n_resamples, seed)
    below = reps.agg(F.count_if(F.col("stat") < F.lit(theta)).alias("b")).first()["b"]
    z0 = D.norm_ppf(below / n_resamples)
    a = _jackknife_acceleration_median(ex)
    alphas = []
    for q in (0.025, 0.975):
        zq = D.norm_ppf(q)
        alphas.append(D.norm_cdf(z0 + (z0 + zq) / (1 - a * (z0 + zq))))
    bounds = reps.agg(
        F.percentile("stat", F.lit(alphas[0])).alias("lower"), F.percentile("stat", F.lit(alphas[1])).alias("upper")
    )
    return bounds.select(F.lit(float(theta)).alias("estimate"), "lower", "upper")


def _jackknife_acceleration_median(ex: DataFrame) -> float:
    """Acceleration of the median from leave-one-out medians, computed on the value counts.

    Leaving out one copy of a value gives the same median for every copy, so
    the n jackknife values reduce to one per distinct value, weighted by count.
    """
    import numpy as np

    table = B.value_counts(ex, "exam_mark", ["_all"]).first()
    vals = np.asarray(table["values"], dtype="float64")
    cnts = np.asarray(table["counts"], dtype="int64")
    loo = []
    for i in range(len(vals)):
        w = cnts.copy()
        w[i] -= 1
        loo.append(B.weighted_statistic(vals, w[None, :], "median")[0])
    loo = np.asarray(loo)
    mean = float((loo * cnts).sum() / cnts.sum())
    dev = mean - loo
    num = float((cnts * dev**3).sum())
    den = 6.0 * float((cnts * dev**2).sum()) ** 1.5
    return num / den if den > 0 else 0.0


def group_mean_errorbars(spark: SparkSession, data_dir: str, n_resamples: int = 1000, seed: int = 0) -> DataFrame:
    """Mean exam mark per programme and tutoring with percentile bootstrap 95% intervals."""
    ex = _exams(spark, data_dir)
    keys = ["programme", "tutoring"]
    stats = ex.groupBy(*keys).agg(F.count("exam_mark").cast("bigint").alias("n"), F.avg("exam_mark").alias("mean"))
    reps = B.replicates(ex, "exam_mark", keys, "mean", n_resamples, seed)
    bounds = reps.groupBy(*keys).agg(
        F.percentile("stat", F.lit(0.025)).alias("lower"), F.percentile("stat", F.lit(0.975)).alias("upper")
    )
    return stats.join(bounds, keys).select(*keys, "n", "mean", "lower", "upper")


def adjust_pvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex-effect Welch p-values of every programme x tutoring cell, adjusted by Bonferroni, Holm and BH."""
    keys = ["programme", "tutoring"]
    m = two_group_moments(_exams(spark, data_dir), "exam_mark", "sex", "F", "M", by=keys)
    w = welch_columns(*(F.col(c) for c in ("n1", "m1", "v1", "n2", "m2", "v2")))
    tests = m.select(*keys, w["p_value"].alias("p_value"))
    adj = adjust(tests, "p_value", keys)
    return adj.select(
        *keys,
        "p_value",
        "p_bonf",
        "p_holm",
        "p_bh",
        (F.col("p_bonf") < 0.05).alias("reject_bonf"),
        (F.col("p_holm") < 0.05).alias("reject_holm"),
        (F.col("p_bh") < 0.05).alias("reject_bh"),
    )


# --------------------------------------------------------------------------- regression


def _exam_fit(spark: SparkSession, data_dir: str):
    ex = _exams(spark, data_dir)
    return ex, fit_ols(ex, F.col("exam_mark"), ["coursework_mark", "study_hours"], ["tutoring", "programme"])


def exam_ols_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of exam mark on coursework, hours, tutoring and programme: full coefficient table."""
    _, fit = _exam_fit(spark, data_dir)
    return coefficient_table(spark, fit)


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted values and residuals of the exam model, summarised by fitted-value decile."""
    ex, fit = _exam_fit(spark, data_dir)
    scored = ex.select(fit.predict().alias("fitted"), "exam_mark")
    scored = scored.withColumn("residual", F.col("exam_mark") - F.col("fitted"))
    edges = scored.agg(F.percentile("fitted", [i / 10 for i in range(1, 10)]).alias("e")).first()["e"]
    decile = F.lit(1)
    for e in edges:
        decile = decile + F.when(F.col("fitted") > F.lit(e), 1).otherwise(0)
    return (
        scored.withColumn("decile", decile.cast("int"))
        .groupBy("decile")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.avg("fitted").alias("mean_fitted"),
            F.avg("residual").alias("mean_residual"),
            F.stddev_samp("residual").alias("sd_residual"),
        )
    )


# --------------------------------------------------------------------------- fixed scoring rules


def _rule(ex: DataFrame) -> DataFrame:
    return ex.select(
        F.col("passed").alias("actual"), F.when(F.col("coursework_mark") >= 10, YES).otherwise(NO).alias("predicted")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual by predicted pass counts (rule: coursework mark at least 10), zeros included."""
    scored = _rule(_exams(spark, data_dir))
    g = scored.agg(
        *[
            F.count_if((F.col("actual") == a) & (F.col("predicted") == p)).alias(f"{a}_{p}")
            for a in (YES, NO)
            for p in (YES, NO)
        ]
    )
    return g.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"{a}_{p}").cast("bigint").alias("n"))
                    for a in (YES, NO)
                    for p in (YES, NO)
                ]
            )
        )
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, with accuracy and macro and weighted means."""
    scored = _rule(_exams(spark, data_dir))
    a, p = F.col("actual"), F.col("predicted")
    c = scored.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if((a == k) & (p == k)).alias(f"tp_{k}") for k in (YES, NO)],
        *[F.count_if(p == k).alias(f"pp_{k}") for k in (YES, NO)],
        *[F.count_if(a == k).alias(f"s_{k}") for k in (YES, NO)],
    )

    def safe(num, den):
        return F.coalesce(F.try_divide(num, den), F.lit(0.0))

    cols = {}
    for k in (YES, NO):
        prec = safe(F.col(f"tp_{k}").cast("double"), F.col(f"pp_{k}"))
        rec = safe(F.col(f"tp_{k}").cast("double"), F.col(f"s_{k}"))
        cols[k] = (prec, rec, safe(2 * prec * rec, prec + rec), F.col(f"s_{k}"))
    acc = safe((F.col(f"tp_{YES}") + F.col(f"tp_{NO}")).cast("double"), F.col("n"))
    macro = [(cols[YES][i] + cols[NO][i]) / 2 for i in range(3)]
    weighted = [
        safe(cols[YES][i] * F.col(f"s_{YES}") + cols[NO][i] * F.col(f"s_{NO}"), F.col("n")) for i in range(3)
    ]

    def row(name, prec, rec, f1, support):
        return F.struct(
            F.lit(name).alias("class_name"),
            prec.alias("precision"),
            rec.alias("recall"),
            f1.alias("f1"),
            support.cast("bigint").alias("support"),
        )

    return c.select(
        F.inline(
            F.array(
                row(YES, *cols[YES]),
                row(NO, *cols[NO]),
                row("accuracy", acc, acc, acc, F.col("n")),
                row("macro avg", *macro, F.col("n")),
                row("weighted avg", *weighted, F.col("n")),
            )
        )
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of coursework mark as a score for passing (rank-sum form, ties count half)."""
    ex = _exams(spark, data_dir).select(F.col("passed") == YES, "coursework_mark").toDF("pos", "score")
    return area_under_curve(ex, F.col("pos"), "score")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R squared, MAE and RMSE of the fixed exam-mark formula."""
    ex = _exams(spark, data_dir)
    pred = 4 + 0.55 * F.col("coursework_mark") + 0.12 * F.col("study_hours") + 1.1 * (F.col("tutoring") == YES).cast("double")
    e = ex.select(F.col("exam_mark").alias("y"), pred.alias("p"))
    s = e.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("y") - F.col("p")) ** 2).alias("ssr"),
        F.var_pop("y").alias("vy"),
        F.avg(F.abs(F.col("y") - F.col("p"))).alias("mae"),
    )
    return s.select(
        F.col("n").cast("bigint").alias("n"),
        (1 - F.col("ssr") / (F.col("vy") * F.col("n"))).alias("r2"),
        "mae",
        F.sqrt(F.col("ssr") / F.col("n")).alias("rmse"),
    )


def baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority-class baseline for passing and mean baseline for the exam mark."""
    ex = _exams(spark, data_dir)
    s = ex.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("passed") == YES).alias("yes"),
        F.count_if(F.col("passed") == NO).alias("no"),
        F.avg("exam_mark").alias("mean_mark"),
    )
    mean_mark = s.first()["mean_mark"]
    mae = ex.agg(F.avg(F.abs(F.col("exam_mark") - F.lit(mean_mark))).alias("mae_mean"))
    majority = F.when(F.col("yes") >= F.col("no"), YES).otherwise(NO)
    return s.join(mae, how="inner").select(
        majority.alias("majority"),
        (F.greatest("yes", "no") / F.col("n")).alias("majority_accuracy"),
        "mean_mark",
        "mae_mean",
    )


def select_k_best(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """ANOVA F of each numeric exam feature across pass classes; keep the k best."""
    ex = _exams(spark, data_dir).select(
        "passed", "study_hours", "coursework_mark", (F.col("tutoring") == YES).cast("double").alias("tutoring")
    )
    long = ex.unpivot(["passed"], ["study_hours", "coursework_mark", "tutoring"], "feature", "x")
    m = long.groupBy("feature", "passed").agg(F.count("x").alias("n"), F.avg("x").alias("mean"), F.var_samp("x").alias("var"))
    tot = m.groupBy("feature").agg(
        F.sum("n").alias("N"),
        F.count(F.lit(1)).alias("k"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand"),
        F.sum((F.col("n") - 1) * F.col("var")).alias("ssw"),
        F.sum(F.col("n") * F.col("mean") ** 2).alias("snm2"),
    )
    ssb = F.col("snm2") - F.col("N") * F.col("grand") ** 2
    f = F.try_divide(ssb / (F.col("k") - 1), F.col("ssw") / (F.col("N") - F.col("k")))
    scored = tot.select("feature", f.alias("f"))
    w = Window.orderBy(F.col("f").desc_nulls_last(), "feature")
    return scored.select("feature", "f", F.row_number().over(w).cast("int").alias("rank")).withColumn(
        "kept", F.col("rank") <= k
    )


def _hash_unit(key: F.Column, seed: int) -> F.Column:
    """Uniform number in [0, 1) from a seeded hash of the key (same on any layout)."""
    digest = F.md5(F.concat_ws(":", key.cast("string"), F.lit(str(seed))))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("double") / float(16**15)


def _class_positions(ex: DataFrame, seed: int) -> DataFrame:
    keyed = ex.select("student_id", "passed", _hash_unit(F.col("student_id"), seed).alias("_u"))
    pos = value_counts_with_prefix(keyed, "_u", by=["passed"])
    sizes = keyed.groupBy("passed").agg(F.count(F.lit(1)).alias("n_c"))
    return keyed.join(pos, ["passed", "_u"]).join(broadcast_if_small(sizes), "passed").select("student_id", "passed", "n_before", "n_c")


def train_test_split(spark: SparkSession, data_dir: str, test_share: float = 0.25, seed: int = 42) -> DataFrame:
    """Seeded stratified split: in each pass class exactly round(share * n) students are 'test'."""
    pos = _class_positions(_exams(spark, data_dir), seed)
    n_test = F.floor(F.col("n_c") * test_share + 0.5)
    return pos.select("student_id", F.when(F.col("n_before") < n_test, "test").otherwise("train").alias("split"))


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Seeded stratified k folds: in each pass class fold sizes differ by at most one."""
    pos = _class_positions(_exams(spark, data_dir), seed)
    return pos.select("student_id", F.pmod(F.col("n_before"), F.lit(k)).cast("int").alias("fold"))



# Polynomial coefficients of Royston's (1995) approximation for the Shapiro-Wilk test:
# the two extreme weights (in u = 1/sqrt(n)) and the mean and log-sd of ln(1 - W) for n >= 12.
SW_LAST = (0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
SW_SECOND_LAST = (0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
SW_MU = (0.0038915, -0.083751, -0.31082, -1.5861)
SW_SIGMA = (0.0030302, -0.082676, -0.4803)


def shapiro_wilk(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Shapiro-Wilk W and p per group with Royston's weights and normalising transform (groups of 12 or more).

    Sorted positions come from value counts and prefix sums; the normal scores,
    weights and the weighted sum are column expressions, so no group is ever
    gathered into one task.
    """
    x = df.where(F.col(value).isNotNull())
    prefix = value_counts_with_prefix(x, value, by=by)
    n_g = x.groupBy(*by).agg(F.count(F.lit(1)).cast("double").alias("n"), F.var_pop(value).alias("vp"))
    pos = prefix.select(*by, value, F.explode(F.sequence(F.col("n_before") + 1, F.col("n_before") + F.col("n"))).alias("i"))
    pos = pos.join(broadcast_if_small(n_g), by)
    m = norm_ppf_expr((F.col("i") - 0.375) / (F.col("n") + 0.25))
    scored = pos.withColumn("m", m)
    mm = scored.groupBy(*by).agg(
        F.sum(F.col("m") ** 2).alias("mm"),
        F.max(F.when(F.col("i") == F.col("n"), F.col("m"))).alias("m_n"),
        F.max(F.when(F.col("i") == F.col("n") - 1, F.col("m"))).alias("m_n1"),
    )
    u = 1 / F.sqrt(F.col("n"))

    def poly(coef, c0):
        acc = c0
        for p, k in enumerate(coef, start=1):
            acc = acc + F.lit(k) * F.pow(u, p)
        return acc

    w = mm.join(n_g, by).select(
        *by,
        "n",
        "vp",
        "mm",
        "m_n",
        "m_n1",
    )
    a_n = poly(SW_LAST, F.col("m_n") / F.sqrt("mm"))
    a_n1 = poly(SW_SECOND_LAST, F.col("m_n1") / F.sqrt("mm"))
    phi = (F.col("mm") - 2 * F.col("m_n") ** 2 - 2 * F.col("m_n1") ** 2) / (1 - 2 * a_n**2 - 2 * a_n1**2)
    w = w.select("*", a_n.alias("a_n"), a_n1.alias("a_n1"), phi.alias("phi"))
    weights = scored.join(broadcast_if_small(w.select(*by, "a_n", "a_n1", "phi")), by)
    i, n = F.col("i"), F.col("n")
    a = (
        F.when(i == n, F.col("a_n"))
        .when(i == n - 1, F.col("a_n1"))
        .when(i == 1, -F.col("a_n"))
        .when(i == 2, -F.col("a_n1"))
        .otherwise(F.col("m") / F.sqrt("phi"))
    )
    num = weights.groupBy(*by).agg(F.sum(a * F.col(value)).alias("ax"))
    out = num.join(w.select(*by, "n", "vp"), by)
    stat = F.least(F.lit(1.0), F.col("ax") ** 2 / (F.col("n") * F.col("vp")))
    ln_n = F.log("n")
    mu = F.lit(SW_MU[0]) * ln_n**3 + F.lit(SW_MU[1]) * ln_n**2 + F.lit(SW_MU[2]) * ln_n + F.lit(SW_MU[3])
    sigma = F.exp(F.lit(SW_SIGMA[0]) * ln_n**2 + F.lit(SW_SIGMA[1]) * ln_n + F.lit(SW_SIGMA[2]))
    z = (F.log(1 - stat) - mu) / sigma
    p = D.norm_two_sided_col(z) / 2
    p = F.when(z > 0, p).otherwise(1 - p)
    return out.select(*by, F.col("n").cast("bigint").alias("n"), stat.alias("w"), F.when(F.col("n") >= 12, p).alias("p_value"))


def normality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk normality test of exam marks in each tutoring group (the t-test's assumption)."""
    return shapiro_wilk(_exams(spark, data_dir), "exam_mark", ["tutoring"])
