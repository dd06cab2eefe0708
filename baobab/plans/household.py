"""Household survey jobs: distributions, missing data, imputation, encodings and features.

The survey is read with the size code 99 ("don't know") as missing and exact
repeated rows (double data entry) kept once.  Global statistics (quantiles,
means, fitted parameters) come from one aggregate and are applied to every row
as column expressions in the same scan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baobab.functions.distributions import chi2_sf_col
from baobab.operators.concordance import kendall_tau_b
from baobab.operators.inference import adjust_pvalues, kruskal_wallis
from baobab.operators.joins import broadcast_if_small
from baobab.operators.ordering import average_rank, value_counts_with_prefix
from baobab.operators.outliers import iqr_fences, outside
from baobab.operators.regression import coefficient_table, fit_ols, fit_quantile
from baobab.sources.tables import household_survey

NUMERIC = ("hh_size", "head_age", "income_fcfa", "spending_fcfa")
TEXT = (
    "household_id",
    "region",
    "area",
    "head_sex",
    "head_education",
    "electricity",
    "internet",
    "mobile_money",
)
# Head-of-household education levels, lowest first.
EDUCATION_LEVELS = ("Aucun", "Coranique", "Primaire", "Secondaire", "Supérieur")
# Income bands (FCFA): right-closed intervals between these edges, labelled b1..b5.
INCOME_BAND_EDGES = (0.0, 100000.0, 200000.0, 400000.0, 800000.0, math.inf)
YES = "Oui"


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_survey(spark, data_dir)


def _scalars(df: DataFrame, **exprs: Column) -> dict:
    row = df.agg(*[e.alias(k) for k, e in exprs.items()]).first()
    return row.asDict()


# --------------------------------------------------------------------------- distributions


def sample_moment_columns(x: str) -> list[Column]:
    """n, mean, median, std, cv_pct, q1, q3, bias-corrected skewness (G1) and excess kurtosis (G2)."""
    c = F.col(x)
    return [
        F.count(c).alias("n"),
        F.avg(c).alias("mean"),
        F.median(c).alias("median"),
        F.stddev_samp(c).alias("std"),
        F.percentile(c, F.lit(0.25)).alias("q1"),
        F.percentile(c, F.lit(0.75)).alias("q3"),
        F.skewness(c).alias("g1"),
        F.kurtosis(c).alias("g2"),
    ]


def distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of each numeric survey variable (moments corrected for sample size, as spreadsheets report)."""
    s = _survey(spark, data_dir)
    long = s.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in NUMERIC])))
    g = long.groupBy("column_name").agg(*sample_moment_columns("x"))
    n = F.col("n").cast("double")
    skew = F.when(n > 2, F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(n > 3, ((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return g.select(
        "column_name",
        F.col("n").cast("bigint").alias("n"),
        "mean",
        "median",
        "std",
        F.try_divide(100 * F.col("std"), F.col("mean")).alias("cv_pct"),
        "q1",
        "q3",
        skew.alias("skewness"),
        kurt.alias("kurtosis"),
    )


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct count, most frequent value (smallest on ties) and its frequency per text column."""
    s = _survey(spark, data_dir)
    long = s.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in TEXT])))
    counts = long.where(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("c"))
    g = counts.groupBy("column_name").agg(
        F.sum("c").cast("bigint").alias("n"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
        F.min_by(F.struct("v", "c"), F.struct(-F.col("c"), F.col("v"))).alias("top"),
    )
    return g.select("column_name", "n", "n_distinct", F.col("top.v").alias("top"), F.col("top.c").cast("bigint").alias("freq"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies and shares of head education levels."""
    s = _survey(spark, data_dir).where(F.col("head_education").isNotNull())
    g = s.groupBy("head_education").agg(F.count(F.lit(1)).alias("n"))
    return g.select("head_education", F.col("n").cast("bigint"), (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def _log_income(s: DataFrame) -> DataFrame:
    return s.where(F.col("income_fcfa") > 0).withColumn("x", F.log("income_fcfa"))


def income_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram of log income with Sturges' bin count (last bin closed)."""
    x = _log_income(_survey(spark, data_dir))
    st = _scalars(x, n=F.count("x"), lo=F.min("x"), hi=F.max("x"))
    n, lo, hi = st["n"], st["lo"], st["hi"]
    if not n:
        return spark.createDataFrame([], "bin int, lower double, upper double, n_rows bigint, density double")
    k = int(math.ceil(math.log2(n))) + 1
    width = (hi - lo) / k if hi > lo else 1.0
    b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)), F.lit(k - 1)).cast("int")
    counts = x.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("c"))
    bins = spark.range(k).select(F.col("id").cast("int").alias("bin"))
    out = bins.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.coalesce("c", F.lit(0)).cast("bigint").alias("n_rows"),
    )
    return out.withColumn("density", F.col("n_rows") / F.lit(n * width))


def income_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of log income on an evenly spaced grid, per area.

    The kernel sum runs over distinct (area, value) pairs weighted by their
    counts, so the grid is evaluated against the value table, not every row.
    """
    x = _log_income(_survey(spark, data_dir))
    params = x.groupBy("area").agg(
        F.count("x").alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi")
    ).withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
    grid = params.select(
        "area", "n", "h", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    ).withColumn("g", F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1))
    values = x.groupBy("area", "x").agg(F.count(F.lit(1)).alias("c"))
    u = (F.col("g") - F.col("x")) / F.col("h")
    kernel = F.col("c") * F.exp(-0.5 * u * u) / math.sqrt(2 * math.pi)
    dens = values.join(broadcast_if_small(grid), "area").groupBy("area", "point", "g", "n", "h").agg(F.sum(kernel).alias("k"))
    return dens.select(
        "area", F.col("point").cast("int"), F.col("g").alias("x"), (F.col("k") / (F.col("n") * F.col("h"))).alias("density")
    )


def income_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of households at or below each distinct income."""
    s = _survey(spark, data_dir).where(F.col("income_fcfa").isNotNull())
    prefix = value_counts_with_prefix(s, "income_fcfa")
    total = s.count()
    n_le = F.col("n_before") + F.col("n")
    return prefix.select("income_fcfa", n_le.cast("bigint").alias("n_le"), (n_le / F.lit(total)).alias("share"))


def income_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of log income per education level: quartiles, whiskers, outlier count."""
    x = _log_income(_survey(spark, data_dir))
    q = x.groupBy("head_education").agg(
        F.percentile("x", F.lit(0.25)).alias("q1"), F.median("x").alias("median"), F.percentile("x", F.lit(0.75)).alias("q3")
    )
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    inside = (F.col("x") >= lo) & (F.col("x") <= hi)
    g = x.join(broadcast_if_small(q), "head_education").groupBy("head_education", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("x"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("x"))).alias("whisker_high"),
        F.count_if(~inside).cast("bigint").alias("n_outliers"),
    )
    return g


def hexbin_counts(df: DataFrame, x: str, y: str, gridsize: int = 35) -> DataFrame:
    """Counts on a hexagonal grid (two offset rectangular lattices, nearer centre wins); empty cells omitted."""
    st = _scalars(df, x0=F.min(x), x1=F.max(x), y0=F.min(y), y1=F.max(y))
    sx = (st["x1"] - st["x0"]) / gridsize or 1.0
    sy = (st["y1"] - st["y0"]) / gridsize or 1.0
    u = (F.col(x) - F.lit(st["x0"])) / F.lit(sx)
    v = (F.col(y) - F.lit(st["y0"])) / F.lit(sy)
    i1, j1 = F.round(u), F.round(v)
    i2, j2 = F.floor(u) + 0.5, F.floor(v) + 0.5
    d1 = (u - i1) ** 2 + 3 * (v - j1) ** 2
    d2 = (u - i2) ** 2 + 3 * (v - j2) ** 2
    first = d1 <= d2
    cells = df.select(
        F.when(first, i1).otherwise(i2).alias("cx"), F.when(first, j1).otherwise(j2).alias("cy")
    )
    g = cells.groupBy("cx", "cy").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return g.select(
        (F.lit(st["x0"]) + F.col("cx") * F.lit(sx)).alias("center_x"),
        (F.lit(st["y0"]) + F.col("cy") * F.lit(sy)).alias("center_y"),
        "n",
    )


def income_spending_hexbin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households counted on a 35-wide hexagonal grid of income against spending."""
    s = _survey(spark, data_dir).where(F.col("income_fcfa").isNotNull() & F.col("spending_fcfa").isNotNull())
    return hexbin_counts(s, "income_fcfa", "spending_fcfa")


def survey_pair_grid(spark: SparkSession, data_dir: str, bins: int = 10, hue: str = "internet") -> DataFrame:
    """2-D equal-width bin counts for every pair of numeric variables, by area and hue.

    Each row is exploded into one record per variable pair (a fixed, small
    number), binned with per-variable ranges, and counted.
    """
    s = _survey(spark, data_dir)
    st = _scalars(s, **{f"lo_{c}": F.min(c) for c in NUMERIC}, **{f"hi_{c}": F.max(c) for c in NUMERIC})

    def bin_of(c: str) -> Column:
        lo, hi = st[f"lo_{c}"], st[f"hi_{c}"]
        width = (hi - lo) / bins if hi is not None and hi > lo else 1.0
        return F.least(F.floor((F.col(c) - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")

    pairs = [(a, b) for i, a in enumerate(NUMERIC) for b in NUMERIC[i + 1:]]
    long = s.select(
        "area",
        F.col(hue).alias("hue"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(a).alias("var_x"), F.lit(b).alias("var_y"), bin_of(a).alias("bin_x"), bin_of(b).alias("bin_y"))
                    for a, b in pairs
                ]
            )
        ),
    ).where(F.col("bin_x").isNotNull() & F.col("bin_y").isNotNull())
    return long.groupBy("var_x", "var_y", "area", "hue", "bin_x", "bin_y").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


# --------------------------------------------------------------------------- correlation


def _pairwise_long(s: DataFrame, cols) -> DataFrame:
    """x and y of every pair of columns, a column with itself included, on the rows where both are known."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    long = s.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
                    for a, b in pairs
                ]
            )
        )
    )
    return long.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def _safe_corr(x: str, y: str) -> Column:
    denom = F.stddev_samp(x) * F.stddev_samp(y)
    return F.when((F.count(F.lit(1)) >= 2) & (denom > 0), F.covar_samp(x, y) / denom)


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson and Spearman correlation of every ordered pair of columns, with the number of complete rows.

    Both are missing where a side is constant over those rows or there are fewer
    than two of them, also for a column with itself.
    """
    long = _pairwise_long(df, columns)
    ranked = average_rank(average_rank(long, "x", by=["col_a", "col_b"], out="rx"), "y", by=["col_a", "col_b"], out="ry")
    found = ranked.groupBy("col_a", "col_b").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), _safe_corr("x", "y").alias("pearson"), _safe_corr("rx", "ry").alias("spearman")
    )
    pairs = df.sparkSession.createDataFrame([(a, b) for i, a in enumerate(columns) for b in columns[i:]], "col_a string, col_b string")
    exact = lambda c: F.when((F.col("col_a") == F.col("col_b")) & F.col(c).isNotNull(), 1.0).otherwise(F.col(c)).alias(c)
    upper = pairs.join(found, ["col_a", "col_b"], "left").select("col_a", "col_b", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"), exact("pearson"), exact("spearman"))
    lower = upper.where("col_a != col_b").select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "n", "pearson", "spearman")
    return upper.unionByName(lower)


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman matrices on pairwise-complete rows; ranks re-computed per pair."""
    return correlations(_survey(spark, data_dir), NUMERIC)


def corr_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kendall's tau-b between household size and income."""
    return kendall_tau_b(_survey(spark, data_dir), "hh_size", "income_fcfa")


# --------------------------------------------------------------------------- binning and encodings


def bin_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed income bands (right-closed) and income quintiles (interpolated edges, ties share)."""
    s = _survey(spark, data_dir)
    x = F.col("income_fcfa")
    band = F.lit(None).cast("string")
    edges = INCOME_BAND_EDGES
    for i in range(len(edges) - 1, 0, -1):
        band = F.when((x > F.lit(edges[i - 1])) & (x <= F.lit(edges[i])), F.lit(f"b{i}")).otherwise(band)
    qs = s.agg(F.percentile(x, [0.2, 0.4, 0.6, 0.8]).alias("e")).first()["e"]
    quint = F.lit(1)
    for e in qs or []:
        quint = quint + F.when(x > F.lit(e), 1).otherwise(0)
    return s.select("household_id", band.alias("band"), F.when(x.isNotNull(), quint).cast("int").alias("quintile"))


def one_hot(df: DataFrame, col: str, drop_first_if_binary: bool = True) -> tuple[DataFrame, list[str]]:
    """Indicator columns for the sorted levels of ``col``; a missing value gives all zeros."""
    levels = sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())
    if drop_first_if_binary and len(levels) == 2:
        levels = levels[1:]
    names = [f"{col}_{lv}" for lv in levels]
    out = df.select("*", *[F.when(F.col(col) == F.lit(lv), 1).otherwise(0).alias(n) for lv, n in zip(levels, names)])
    return out, names


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators for area (binary: first level dropped) and region (every level) of each household."""
    s = _survey(spark, data_dir)
    s, area_cols = one_hot(s, "area")
    s, region_cols = one_hot(s, "region", drop_first_if_binary=False)
    return s.select("household_id", *area_cols, *region_cols)


def ordinal_code(c: Column, levels) -> Column:
    """Zero-based position of ``c`` in ``levels``; unknown or missing gives null."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), c)
    return F.when(pos > 0, pos - 1).cast("int")


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education coded 0..4 in the fixed order Aucun < Coranique < Primaire < Secondaire < Supérieur."""
    s = _survey(spark, data_dir)
    return s.select("household_id", "head_education", ordinal_code(F.col("head_education"), EDUCATION_LEVELS).alias("edu_code"))


def frequency_target_encode(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 0) -> DataFrame:
    """Region replaced by its frequency and by the out-of-fold mean of the internet-access target.

    Each household's fold comes from a seeded hash of its id; the target mean
    for a row uses only rows of the other folds, so no row sees its own label.
    """
    s = _survey(spark, data_dir)
    fold = F.pmod(F.xxhash64(F.lit(seed), "household_id"), F.lit(folds)).cast("int")
    base = s.select("household_id", "region", fold.alias("fold"), (F.col("internet") == YES).cast("double").alias("y"))
    per = base.groupBy("region", "fold").agg(F.count(F.lit(1)).alias("nf"), F.sum("y").alias("sf"))
    tot = per.groupBy("region").agg(F.sum("nf").alias("nr"), F.sum("sf").alias("sr"))
    n_all = base.count()
    enc = per.join(tot, "region").select(
        "region",
        "fold",
        (F.col("nr") / F.lit(n_all)).alias("region_freq"),
        F.try_divide(F.col("sr") - F.col("sf"), F.col("nr") - F.col("nf")).alias("region_target_oof"),
    )
    return base.join(broadcast_if_small(enc), ["region", "fold"], "left").select("household_id", "region", "fold", "region_freq", "region_target_oof")


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard (population std), min-max and robust scaling of income, plus log10 income."""
    s = _survey(spark, data_dir)
    x = F.col("income_fcfa")
    st = _scalars(
        s, mean=F.avg(x), sd=F.stddev_pop(x), lo=F.min(x), hi=F.max(x), med=F.median(x),
        q1=F.percentile(x, F.lit(0.25)), q3=F.percentile(x, F.lit(0.75)),
    )
    if st["mean"] is None:
        return s.select("household_id", *[F.lit(None).cast("double").alias(c) for c in ("z", "mm", "robust", "log10_income")])
    rng = st["hi"] - st["lo"]
    iqr = st["q3"] - st["q1"]
    return s.select(
        "household_id",
        F.try_divide(x - F.lit(st["mean"]), F.lit(st["sd"])).alias("z"),
        (F.when(x.isNotNull(), F.lit(0.0)) if rng == 0 else (x - F.lit(st["lo"])) / F.lit(rng)).alias("mm"),
        F.try_divide(x - F.lit(st["med"]), F.lit(iqr)).alias("robust"),
        F.when(x > 0, F.log10(x)).alias("log10_income"),
    )


def yeo_johnson(x: Column, lam: float | Column) -> Column:
    """Yeo-Johnson transform of a column for a lambda given as a number or a column."""
    lam_c = lam if isinstance(lam, Column) else F.lit(float(lam))
    pos = F.when(F.abs(lam_c) > 1e-12, (F.pow(x + 1, lam_c) - 1) / lam_c).otherwise(F.log1p(x))
    neg = F.when(F.abs(lam_c - 2) > 1e-12, -(F.pow(1 - x, 2 - lam_c) - 1) / (2 - lam_c)).otherwise(-F.log1p(-x))
    return F.when(x >= 0, pos).otherwise(neg)


def fit_yeo_johnson(df: DataFrame, col: str) -> float:
    """Maximum-likelihood lambda, found by successively finer grids.

    Each grid is one aggregate: the rows are paired with the grid's lambdas
    (a fixed, small number) and the transformed variance is computed per
    lambda with partial aggregation, so the scan grows with rows, not with
    rows times grid passes held in one task.
    """
    x = F.col(col)
    data = df.where(x.isNotNull()).select(x.cast("double").alias("v")).persist()
    log_term = data.agg(F.sum(F.signum("v") * F.log1p(F.abs("v"))).alias("s"), F.count("v").alias("n")).first()
    n, s_log = log_term["n"], log_term["s"]
    if not n:
        data.unpersist()
        return float("nan")
    centre, half, points = 0.0, 3.0, 61
    best = 0.0
    for _ in range(6):
        grid = [float(v) for v in np.linspace(centre - half, centre + half, points)]
        lam = F.explode(F.array(*[F.lit(v) for v in grid])).alias("lam")
        paired = data.select("v", lam)
        per = paired.groupBy("lam").agg(F.var_pop(yeo_johnson(F.col("v"), F.col("lam"))).alias("var")).collect()
        var_of = {r["lam"]: r["var"] for r in per}
        scores = []
        for lv in grid:
            var = var_of.get(lv)
            scores.append(-n / 2 * math.log(var) + (lv - 1) * s_log if var and var > 0 else -math.inf)
        i_best = int(np.argmax(scores))
        best = grid[i_best]
        if 0 < i_best < len(grid) - 1:
            y0, y1, y2 = scores[i_best - 1], scores[i_best], scores[i_best + 1]
            step = grid[1] - grid[0]
            den = y0 - 2 * y1 + y2
            if den < 0:
                best = grid[i_best] + 0.5 * step * (y0 - y2) / den
        centre, half = best, 2 * (grid[1] - grid[0])
        points = 21
    data.unpersist()
    return float(best)


def power_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yeo-Johnson transform of income with the maximum-likelihood lambda, standardised."""
    s = _survey(spark, data_dir)
    lam = fit_yeo_johnson(s, "income_fcfa")
    t = yeo_johnson(F.col("income_fcfa").cast("double"), lam)
    st = _scalars(s, m=F.avg(t), sd=F.stddev_pop(t))
    return s.select("household_id", F.lit(lam).alias("lambda"), F.try_divide(t - F.lit(st["m"]), F.lit(st["sd"])).alias("y"))


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income per person, savings rate, yes/no flags as 0/1 and a connectivity score."""
    s = _survey(spark, data_dir)
    flag = {c: F.when(F.col(c) == YES, 1).otherwise(0) for c in ("electricity", "internet", "mobile_money")}
    inc = F.col("income_fcfa")
    return s.select(
        "household_id",
        F.try_divide(inc, F.col("hh_size").cast("double")).alias("income_per_person"),
        F.when(inc != 0, (inc - F.col("spending_fcfa")) / inc).alias("savings_rate"),
        flag["electricity"].alias("electricity_01"),
        flag["internet"].alias("internet_01"),
        flag["mobile_money"].alias("mobile_money_01"),
        (flag["internet"] * flag["mobile_money"]).alias("connected"),
    )


def leakage_audit(spark: SparkSession, data_dir: str, cutoff: str = "2025-04-15") -> DataFrame:
    """Test rows (interviewed on or after the cutoff) that duplicate a training row's features, or predate training rows."""
    s = _survey(spark, data_dir)
    feats = ["region", "area", "hh_size", "head_age", "head_education", "income_fcfa"]
    is_train = F.col("interview_date") < F.lit(cutoff).cast("date")
    train, test = s.where(is_train), s.where(~is_train | F.col("interview_date").isNull())
    tr = train.select(*[F.col(c).alias(f"t_{c}") for c in feats]).dropDuplicates()
    cond = [test[c].eqNullSafe(tr[f"t_{c}"]) for c in feats]
    shared = test.join(tr, cond, "left_semi").agg(F.count(F.lit(1)).alias("n_shared_rows"))
    latest = train.agg(F.max("interview_date").alias("m")).first()["m"]
    before = test.agg(F.count_if(F.col("interview_date") < F.lit(latest)).alias("n_test_before_train")) if latest else test.agg(
        F.lit(0).alias("n_test_before_train")
    )
    return shared.join(before, how="inner").select(
        F.col("n_shared_rows").cast("bigint"), F.col("n_test_before_train").cast("bigint")
    )


# --------------------------------------------------------------------------- missing data


def missing_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income non-response rate overall, per area and per education level."""
    s = _survey(spark, data_dir)
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n"), F.count_if(F.col("income_fcfa").isNull()).cast("bigint").alias("n_missing")]
    overall = s.agg(*aggs).select(F.lit(None).cast("string").alias("area"), F.lit(None).cast("string").alias("head_education"), "n", "n_missing")
    by_area = s.groupBy("area").agg(*aggs).select("area", F.lit(None).cast("string").alias("head_education"), "n", "n_missing")
    by_edu = s.groupBy("head_education").agg(*aggs).select(F.lit(None).cast("string").alias("area"), "head_education", "n", "n_missing")
    out = overall.unionByName(by_area).unionByName(by_edu)
    return out.withColumn("rate", F.col("n_missing") / F.col("n"))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each combination of missing size, age and income ('1' = missing)."""
    s = _survey(spark, data_dir)
    cols = ("hh_size", "head_age", "income_fcfa")
    pattern = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in cols])
    n_missing = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    return s.groupBy(pattern.alias("pattern"), n_missing.alias("n_missing_fields")).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
        "pattern", F.col("n_missing_fields").cast("int"), "n_rows"
    )


def drop_sparse_columns(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Null share of every survey column; columns above the threshold are marked for dropping."""
    s = _survey(spark, data_dir)
    g = s.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in s.columns])
    rows = [F.struct(F.lit(c).alias("column_name"), (F.col(c) / F.col("_n")).alias("missing_share")) for c in s.columns]
    return g.select(F.inline(F.array(*rows))).withColumn("dropped", F.col("missing_share") > threshold)


def impute_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global fill: mean age, median income and size, most frequent value (smallest on ties) for text.

    The household's id is never missing, so it has no most frequent value.
    """
    s = _survey(spark, data_dir)
    text = [c for c, t in s.dtypes if t == "string" and c != "household_id"]
    st = _scalars(
        s,
        age=F.avg("head_age"),
        income=F.median("income_fcfa"),
        size=F.median("hh_size"),
        **{f"mode_{c}": F.mode(F.col(c), True) for c in text},
    )
    filled = s.select(
        "household_id",
        *[F.coalesce(F.col(c), F.lit(st[f"mode_{c}"])).alias(c) for c in text],
        F.coalesce(F.col("head_age"), F.lit(st["age"])).alias("head_age"),
        F.coalesce(F.col("income_fcfa"), F.lit(st["income"])).alias("income_fcfa"),
        F.coalesce(F.col("hh_size").cast("double"), F.lit(st["size"])).alias("hh_size"),
        F.col("head_age").isNull().alias("was_missing_age"),
        F.col("income_fcfa").isNull().alias("was_missing_income"),
        F.col("hh_size").isNull().alias("was_missing_size"),
    )
    return filled.select(
        "household_id", "head_age", "income_fcfa", "hh_size", "was_missing_age", "was_missing_income", "was_missing_size"
    )


def group_median_fill(s: DataFrame, col: str, keys) -> DataFrame:
    med = s.groupBy(*keys).agg(F.median(col).alias("_med"))
    return s.join(broadcast_if_small(med), list(keys), "left").withColumn(f"{col}_filled", F.coalesce(F.col(col), F.col("_med"))).drop("_med")


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing incomes filled with the median income of the same region and area."""
    s = _survey(spark, data_dir)
    filled = group_median_fill(s, "income_fcfa", ["region", "area"])
    return filled.select(
        "household_id", "region", "area", F.col("income_fcfa_filled").alias("income_filled"), F.col("income_fcfa").isNull().alias("was_missing")
    )


def nonresponse_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean income per region under deletion and under global mean, global median and group median fills."""
    s = _survey(spark, data_dir)
    st = _scalars(s, mean=F.avg("income_fcfa"), med=F.median("income_fcfa"))
    g = group_median_fill(s, "income_fcfa", ["region", "area"])
    x = F.col("income_fcfa")
    methods = {
        "deletion": x,
        "global_mean": F.coalesce(x, F.lit(st["mean"])),
        "global_median": F.coalesce(x, F.lit(st["med"])),
        "group_median": F.col("income_fcfa_filled"),
    }
    long = g.select("region", F.inline(F.array(*[F.struct(F.lit(k).alias("method"), v.cast("double").alias("v")) for k, v in methods.items()])))
    return long.groupBy("region", "method").agg(F.count("v").cast("bigint").alias("n_used"), F.avg("v").alias("mean_income"))


def income_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incomes outside Tukey's fences on the raw and on the log scale."""
    s = _survey(spark, data_dir)
    x = F.col("income_fcfa")
    lo, hi = iqr_fences(s, x)
    pos = s.where(x > 0)
    llo, lhi = iqr_fences(pos, F.log(x))
    log_flag = F.when(x > 0, outside(F.log(x), llo, lhi)).otherwise(F.lit(False))
    return s.select("household_id", "income_fcfa", outside(x, lo, hi).alias("out_raw"), log_flag.alias("out_log"))


def income_spending_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of log income on household size, area and education (baselines: first level)."""
    s = _survey(spark, data_dir).where(
        (F.col("income_fcfa") > 0) & F.col("hh_size").isNotNull() & F.col("area").isNotNull() & F.col("head_education").isNotNull()
    )
    fit = fit_ols(s, F.log("income_fcfa"), ["hh_size"], ["area", "head_education"])
    return coefficient_table(spark, fit)


def income_quantile_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median regression of log income on household size, area and education, robust to very high incomes."""
    s = _survey(spark, data_dir).where((F.col("income_fcfa") > 0) & F.col("hh_size").isNotNull())
    fit = fit_quantile(s, F.log("income_fcfa"), ["hh_size"], ["area", "head_education"])
    rows = [(term, float(b), fit.n, float(fit.mean_loss)) for term, b in zip(fit.terms, fit.coef)]
    return spark.createDataFrame(rows, "term string, coef double, n bigint, mean_abs_residual double")


# Levels of income per person, from the lowest third to the highest.
LIVING_LEVELS = ("bas", "moyen", "élevé")


def living_standards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access to electricity, internet and mobile money by thirds of income per person, overall and within each area.

    Thirds are set once over all households; those without a known income or size have no level.
    """
    size = F.when(F.col("hh_size") >= 1, F.col("hh_size"))
    s = _survey(spark, data_dir).withColumn("per_person", F.col("income_fcfa") / size)
    n = s.agg(F.count("per_person")).first()[0]
    at = lambda i: F.expr(f"percentile_disc({(i + 0.5) / max(n, 1)}D) WITHIN GROUP (ORDER BY per_person)")
    low, high = s.agg(at((n - 1) // 3), at(2 * (n - 1) // 3)).first() if n else (None, None)
    v = F.col("per_person")
    s = s.withColumn("level", F.when(v <= F.lit(low), LIVING_LEVELS[0]).when(v <= F.lit(high), LIVING_LEVELS[1]).when(v.isNotNull(), LIVING_LEVELS[2]))
    services = ("electricity", "internet", "mobile_money")
    levels = s.select("*", F.explode(F.array(F.lit("all"), "area")).alias("stratum")).groupBy("stratum", "level").agg(
        F.count(F.lit(1)).alias("n_households"),
        F.median("per_person").alias("median_per_person"),
        F.sum("per_person").alias("income"),
        *[F.avg((F.col(c) == "Oui").cast("double")).alias(c) for c in services],
    )
    share = F.col("income") / F.sum("income").over(Window.partitionBy("stratum"))
    return levels.select("stratum", "level", "n_households", "median_per_person", share.alias("income_share"), *services)


def _holm(tests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add Holm's adjustment over the rows that have a p-value."""
    adjusted = adjust_pvalues(tests.where("p_value IS NOT NULL"), "p_value", keys).select(*keys, "p_holm")
    return tests.join(adjusted, list(keys), "left")


def income_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much income differs between areas, regions and education levels: Kruskal-Wallis test, effect size, and the levels furthest apart."""
    s = _survey(spark, data_dir).where("income_fcfa > 0")
    factors = F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("level")) for f in ("area", "region", "head_education")]))
    rows = s.select("income_fcfa", F.log("income_fcfa").alias("y"), factors)
    levels = rows.groupBy("factor", "level").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"), F.var_pop("y").alias("var"), F.median("income_fcfa").alias("median")
    )
    n, mean = F.sum("n").over(Window.partitionBy("factor")), F.sum(F.col("n") * F.col("mean")).over(Window.partitionBy("factor"))
    levels = levels.withColumn("apart", F.pow(F.col("mean") - mean / n, 2))
    between, inside = F.sum(F.col("n") * F.col("apart")), F.sum(F.col("n") * F.col("var"))
    sized = levels.groupBy("factor").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("n_groups"),
        F.when(F.count(F.lit(1)) > 1, F.try_divide(between, between + inside)).alias("eta_sq"),
        F.min(F.struct((-F.col("median")).alias("less"), "level")).alias("top"),
        F.min(F.struct("median", "level")).alias("bottom"),
    )
    tests = kruskal_wallis(rows, "income_fcfa", "level", by=["factor"]).select("factor", "h", F.when(F.col("df") > 0, F.col("p_value")).alias("p_value"))
    return sized.join(_holm(tests, ["factor"]), "factor").select(
        "factor", "n", "n_groups", "h", "p_value", "p_holm", "eta_sq",
        F.col("top.level").alias("top_level"), F.col("bottom.level").alias("bottom_level"), (-F.col("top.less") / F.col("bottom.median")).alias("median_ratio"),
    )


def service_access_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which traits go with internet access and mobile money, overall and within each area: chi-square tests with effect sizes."""
    factors, outcomes = ("region", "area", "head_education", "head_sex", "electricity"), ("internet", "mobile_money")
    # Every test is on sums of these counts, of which there are as many as combinations of traits.
    counts = _survey(spark, data_dir).groupBy(*factors, *outcomes).agg(F.count(F.lit(1)).alias("o"))
    test = lambda outcome, stratum, factor: F.struct(
        F.lit(outcome).alias("outcome"), stratum.alias("stratum"), F.lit(factor).alias("factor"), F.col(factor).alias("level"), F.col(outcome).alias("value")
    )
    tests = [test(o, F.lit("all"), f) for o in outcomes for f in factors] + [test(o, F.col("area"), f) for o in outcomes for f in factors if f != "area"]
    key = ["outcome", "stratum", "factor"]
    cells = counts.select("o", F.inline(F.array(*tests))).groupBy(*key, "level", "value").agg(F.sum("o").cast("double").alias("o"))
    over = lambda *more: F.sum("o").over(Window.partitionBy(*key, *more))
    cells = cells.withColumns({"n": over(), "r": over("level"), "c": over("value")})
    o, n, r, c = (F.col(x) for x in ("o", "n", "r", "c"))
    # In a table of two by two, all cells are equally far from what independence expects.
    sums = cells.groupBy(*key).agg(
        F.max("n").alias("n"), F.count_distinct("level").alias("levels"), F.count_distinct("value").alias("values"),
        F.sum(o * o / (r * c)).alias("ratio"), F.max(F.abs(o - r * c / n)).alias("off"), (F.sum(o / (r * r)) * F.sum(o / (c * c))).alias("inverse"),
    )
    sums = sums.withColumn("df", (F.col("levels") - 1) * (F.col("values") - 1))
    yates = F.pow(F.greatest(F.col("off") - 0.5, F.lit(0.0)), 2) * n * F.col("inverse")
    sums = sums.withColumn("chi2", F.when(F.col("df") == 1, yates).when(F.col("df") > 1, n * (F.col("ratio") - 1)))
    sums = sums.withColumn("p_value", F.when(F.col("df") > 0, chi2_sf_col(F.col("chi2"), F.greatest("df", F.lit(1)).cast("double"))))
    found = _holm(sums, key)
    effect = F.sqrt(F.col("chi2") / (n * (F.least("levels", "values") - 1)))
    return found.select(*key, n.cast("bigint").alias("n"), "chi2", "df", "p_value", "p_holm", F.when(F.col("df") > 0, effect).alias("cramers_v"))


# --------------------------------------------------------------------------- model-based imputation


def _knn_features(s: DataFrame) -> tuple[DataFrame, list[str]]:
    """Standardised log spending, size and age; a missing size or age sits at the mean (0)."""
    from baobab.operators.clustering import standardize

    exprs = {"z_log_spending": F.log("spending_fcfa"), "z_size": F.col("hh_size").cast("double"), "z_age": F.col("head_age")}
    z, feats = standardize(s.where(F.col("spending_fcfa") > 0), exprs, ["household_id", "income_fcfa"])
    return z.select("household_id", "income_fcfa", *[F.coalesce(F.col(f), F.lit(0.0)).alias(f) for f in feats]), feats


def knn_income_fill(s: DataFrame, k: int = 10) -> DataFrame:
    """household_id, income_knn: missing incomes as exp(mean log income of the k most similar households)."""
    from baobab.operators.impute import knn_mean

    z, feats = _knn_features(s)
    donors = z.where(F.col("income_fcfa") > 0).select(*feats, F.log("income_fcfa").alias("log_income"))
    recipients = z.where(F.col("income_fcfa").isNull()).select("household_id", *feats)
    filled = knn_mean(recipients, donors, "household_id", feats, "log_income", k=k)
    return filled.select("household_id", F.exp("knn_mean").alias("income_knn"))


def impute_knn(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Missing incomes filled with the mean log income of the 10 most similar households (exact neighbours)."""
    s = _survey(spark, data_dir)
    filled = knn_income_fill(s, k)
    out = s.select("household_id", "income_fcfa").join(filled, "household_id", "left")
    return out.select(
        "household_id",
        F.coalesce("income_fcfa", "income_knn").alias("income_filled"),
        F.col("income_fcfa").isNull().alias("was_missing"),
    )


def impute_iterative(spark: SparkSession, data_dir: str, max_rounds: int = 10) -> DataFrame:
    """Chained regressions (log income, size, age on each other and log spending), up to 10 rounds."""
    from baobab.operators.impute import chained_regression_fill

    s = _survey(spark, data_dir).where(F.col("spending_fcfa") > 0)
    base = s.select(
        "household_id",
        F.log("spending_fcfa").alias("log_spending"),
        F.when(F.col("income_fcfa") > 0, F.log("income_fcfa")).alias("log_income"),
        F.col("hh_size").cast("double").alias("hh_size"),
        "head_age",
    )
    filled, rounds = chained_regression_fill(base, "household_id", ["log_income", "hh_size", "head_age"], ["log_spending"], max_rounds)
    flags = s.select(
        "household_id",
        F.col("income_fcfa").isNull().alias("was_missing_income"),
        F.col("hh_size").isNull().alias("was_missing_size"),
        F.col("head_age").isNull().alias("was_missing_age"),
    )
    return filled.join(flags, "household_id").select(
        "household_id",
        F.exp("log_income").alias("income_filled"),
        F.col("hh_size").alias("hh_size_filled"),
        F.col("head_age").alias("head_age_filled"),
        "was_missing_income",
        "was_missing_size",
        "was_missing_age",
        F.lit(rounds).alias("n_rounds"),
    )


def _hash_unit(key: Column, seed: int) -> Column:
    digest = F.md5(F.concat_ws(":", key.cast("string"), F.lit(str(seed))))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("double") / float(16**15)


def impute_compare(spark: SparkSession, data_dir: str, hide_share: float = 0.1, seed: int = 0) -> DataFrame:
    """Hide a seeded share of known incomes, impute them by each method, and score each method on them."""
    s = _survey(spark, data_dir)
    hidden = F.col("income_fcfa").isNotNull() & (_hash_unit(F.col("household_id"), seed) < hide_share)
    masked = s.withColumn("_true", F.col("income_fcfa")).withColumn("_hidden", hidden)
    masked = masked.withColumn("income_fcfa", F.when(F.col("_hidden"), None).otherwise(F.col("income_fcfa")))
    st = _scalars(masked, mean=F.avg("income_fcfa"), med=F.median("income_fcfa"))
    group = group_median_fill(masked, "income_fcfa", ["region", "area"]).select("household_id", F.col("income_fcfa_filled").alias("group_median"))
    knn = knn_income_fill(masked).withColumnRenamed("income_knn", "knn")
    truth = masked.where("_hidden").select("household_id", "_true")
    scored = truth.join(group, "household_id", "left").join(knn, "household_id", "left").select(
        "_true",
        F.lit(st["mean"]).alias("global_mean"),
        F.lit(st["med"]).alias("global_median"),
        "group_median",
        "knn",
    )
    long = scored.unpivot(["_true"], ["global_mean", "global_median", "group_median", "knn"], "method", "imputed")
    err = F.col("imputed") - F.col("_true")
    return long.groupBy("method").agg(
        F.count("imputed").cast("bigint").alias("n_hidden"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg("imputed").alias("mean_imputed"),
        F.stddev_samp("imputed").alias("std_imputed"),
        F.avg("_true").alias("mean_true"),
    )


def pooled_mean(
    df: DataFrame, key: str, value: str, numeric: Sequence[str], categorical: Sequence[str] = (), m: int = 5, seed: int = 0, logs: bool = False
) -> DataFrame:
    """Mean of ``value`` over ``m`` random imputations of its missing cells, pooled by Rubin's rules.

    Each imputation draws its own regression coefficients and residual spread from
    what the known rows leave open, and then a value for each missing cell from a
    seeded hash of its key.  With ``logs`` the model is one of the value's logarithm.
    """
    from baobab.functions.distributions import norm_ppf_expr

    target = F.log(value) if logs else F.col(value).cast("double")
    fit = fit_ols(df.where(F.col(value).isNotNull() & (F.col(value) > 0 if logs else F.lit(True))), target, numeric, categorical)
    draws = [fit.draw(np.random.default_rng([seed, i])) for i in range(1, m + 1)]
    each = F.array(*[F.struct(F.lit(i + 1).alias("i"), fit.predict(c).alias("mean"), F.lit(s).alias("spread")) for i, (c, s) in enumerate(draws)])
    reps = df.select(key, F.col(value).cast("double").alias("known"), F.explode(each).alias("d"))
    u = _hash_unit(F.concat_ws(":", F.col(key), F.col("d.i")), seed)
    drawn = F.col("d.mean") + F.col("d.spread") * norm_ppf_expr(F.least(F.greatest(u, F.lit(1e-12)), F.lit(1 - 1e-12)))
    filled = reps.select(F.col("d.i").alias("replicate"), F.coalesce("known", F.exp(drawn) if logs else drawn).alias("y"))
    per = filled.groupBy("replicate").agg(F.avg("y").alias("q"), (F.var_samp("y") / F.count("y")).alias("u"))
    pooled = per.agg(
        F.count(F.lit(1)).alias("m"), F.avg("q").alias("estimate"), F.avg("u").alias("within"), F.var_samp("q").alias("between")
    )
    total = F.col("within") + (1 + 1 / F.col("m")) * F.col("between")
    dof = (F.col("m") - 1) * F.pow(1 + F.try_divide(F.col("within"), (1 + 1 / F.col("m")) * F.col("between")), 2)
    return pooled.select(
        F.col("m").cast("int").alias("m"), "estimate", "within", "between", total.alias("total"),
        F.sqrt(total).alias("se"), dof.alias("df"),
    )


def impute_multiple(spark: SparkSession, data_dir: str, m: int = 5, seed: int = 0) -> DataFrame:
    """Mean income over m random imputations of missing incomes (by spending, area and education), pooled by Rubin's rules."""
    s = _survey(spark, data_dir).withColumn("log_spending", F.log1p(F.greatest("spending_fcfa", F.lit(0.0))))
    return pooled_mean(s, "household_id", "income_fcfa", ["log_spending"], ["area", "head_education"], m, seed, logs=True)
