"""Reference SQL (DuckDB dialect) stating what the household survey jobs return.

Every query starts from the survey as analysed: size code 99 read as missing
and exact repeated rows kept once.
"""

SURVEY_CTE = """
s AS (
  SELECT DISTINCT household_id, region, area, CASE WHEN hh_size = 99 THEN NULL ELSE hh_size END AS hh_size,
         head_age, head_sex, head_education, income_fcfa, spending_fcfa, electricity, internet, mobile_money,
         interview_date
  FROM household_survey
)
"""

_WITH = "WITH " + SURVEY_CTE

_NUMERIC = ("hh_size", "head_age", "income_fcfa", "spending_fcfa")
_TEXT = ("household_id", "region", "area", "head_sex", "head_education", "electricity", "internet", "mobile_money")

DISTRIBUTION_SUMMARY_SQL = _WITH + " UNION ALL ".join(
    f"""
SELECT '{c}' AS column_name, count({c})::BIGINT AS n, avg({c}) AS mean, median({c}) AS median, stddev_samp({c}) AS std,
       100 * stddev_samp({c}) / avg({c}) AS cv_pct, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3,
       skewness({c}) AS skewness, kurtosis({c}) AS kurtosis
FROM s"""
    for c in _NUMERIC
)

DESCRIBE_TEXT_SQL = _WITH + """,
long AS (""" + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS v FROM s" for c in _TEXT) + """),
counts AS (SELECT column_name, v, count(*) AS c FROM long WHERE v IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY c DESC, v ASC) AS rn FROM counts)
SELECT column_name, sum(c)::BIGINT AS n, count(*)::BIGINT AS n_distinct,
       max(CASE WHEN rn = 1 THEN v END) AS top, max(CASE WHEN rn = 1 THEN c END)::BIGINT AS freq
FROM ranked GROUP BY column_name
"""

VALUE_COUNTS_SQL = _WITH + """
SELECT head_education, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share
FROM s WHERE head_education IS NOT NULL GROUP BY head_education
"""

INCOME_ECDF_SQL = _WITH + """,
v AS (SELECT income_fcfa FROM s WHERE income_fcfa IS NOT NULL)
SELECT DISTINCT income_fcfa,
       (SELECT count(*) FROM v v2 WHERE v2.income_fcfa <= v.income_fcfa)::BIGINT AS n_le,
       (SELECT count(*) FROM v v2 WHERE v2.income_fcfa <= v.income_fcfa) / (SELECT count(*) FROM v) AS share
FROM v
"""

INCOME_BOX_STATS_SQL = _WITH + """,
x AS (SELECT head_education, ln(income_fcfa) AS x FROM s WHERE income_fcfa > 0),
q AS (SELECT head_education, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3 FROM x GROUP BY ALL)
SELECT q.head_education, q1, median, q3,
       min(CASE WHEN x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN x END) AS whisker_low,
       max(CASE WHEN x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN x END) AS whisker_high,
       count(*) FILTER (WHERE NOT (x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)))::BIGINT AS n_outliers
FROM x JOIN q USING (head_education) GROUP BY q.head_education, q1, median, q3
"""

INCOME_HISTOGRAM_SQL = _WITH + """,
x AS (SELECT ln(income_fcfa) AS x FROM s WHERE income_fcfa > 0),
p AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, (ceil(log2(count(*))) + 1)::INTEGER AS k FROM x),
w AS (SELECT n, lo, hi, k, (hi - lo) / k AS width FROM p),
b AS (SELECT least(floor((x - lo) / width), k - 1)::INTEGER AS bin FROM x, w),
bins AS (SELECT unnest(range(0, (SELECT k FROM w)))::INTEGER AS bin)
SELECT bins.bin, lo + bins.bin * width AS lower, lo + (bins.bin + 1) * width AS upper,
       count(b.bin)::BIGINT AS n_rows, count(b.bin) / (n * width) AS density
FROM bins CROSS JOIN w LEFT JOIN b ON b.bin = bins.bin
GROUP BY bins.bin, lo, width, n
"""

INCOME_DENSITY_SQL = _WITH + """,
x AS (SELECT area, ln(income_fcfa) AS x FROM s WHERE income_fcfa > 0),
p AS (SELECT area, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM x GROUP BY area),
g AS (SELECT area, n, h, unnest(range(0, 200)) AS point, lo, hi FROM p),
gx AS (SELECT area, n, h, point, lo + point * (hi - lo) / 199 AS g FROM g)
SELECT gx.area, gx.point::INTEGER AS point, gx.g AS x,
       sum(exp(-0.5 * ((gx.g - x.x) / gx.h) ^ 2) / sqrt(2 * pi())) / (gx.n * gx.h) AS density
FROM gx JOIN x USING (area) GROUP BY gx.area, gx.point, gx.g, gx.n, gx.h
"""

BIN_INCOME_SQL = _WITH + """,
e AS (SELECT quantile_cont(income_fcfa, [0.2, 0.4, 0.6, 0.8]) AS q FROM s)
SELECT household_id,
       CASE WHEN income_fcfa > 0 AND income_fcfa <= 100000 THEN 'b1'
            WHEN income_fcfa > 100000 AND income_fcfa <= 200000 THEN 'b2'
            WHEN income_fcfa > 200000 AND income_fcfa <= 400000 THEN 'b3'
            WHEN income_fcfa > 400000 AND income_fcfa <= 800000 THEN 'b4'
            WHEN income_fcfa > 800000 THEN 'b5' END AS band,
       CASE WHEN income_fcfa IS NULL THEN NULL ELSE
         (1 + (income_fcfa > q[1])::INT + (income_fcfa > q[2])::INT + (income_fcfa > q[3])::INT + (income_fcfa > q[4])::INT)
       END::INTEGER AS quintile
FROM s, e
"""

ORDINAL_ENCODE_SQL = _WITH + """
SELECT household_id, head_education,
       (list_position(['Aucun', 'Coranique', 'Primaire', 'Secondaire', 'Supérieur'], head_education) - 1)::INTEGER AS edu_code
FROM s
"""

FEATURE_SCALING_SQL = _WITH + """,
st AS (SELECT avg(income_fcfa) AS m, stddev_pop(income_fcfa) AS sd, min(income_fcfa) AS lo, max(income_fcfa) AS hi,
              median(income_fcfa) AS med, quantile_cont(income_fcfa, 0.25) AS q1, quantile_cont(income_fcfa, 0.75) AS q3 FROM s)
SELECT household_id, (income_fcfa - m) / sd AS z,
       CASE WHEN hi = lo THEN CASE WHEN income_fcfa IS NOT NULL THEN 0.0 END ELSE (income_fcfa - lo) / (hi - lo) END AS mm,
       (income_fcfa - med) / (q3 - q1) AS robust,
       CASE WHEN income_fcfa > 0 THEN log10(income_fcfa) END AS log10_income
FROM s, st
"""

DERIVED_FEATURES_SQL = _WITH + """
SELECT household_id, income_fcfa / NULLIF(hh_size, 0) AS income_per_person,
       CASE WHEN income_fcfa <> 0 THEN (income_fcfa - spending_fcfa) / income_fcfa END AS savings_rate,
       (electricity = 'Oui')::INTEGER AS electricity_01, (internet = 'Oui')::INTEGER AS internet_01,
       (mobile_money = 'Oui')::INTEGER AS mobile_money_01,
       ((internet = 'Oui')::INTEGER * (mobile_money = 'Oui')::INTEGER)::INTEGER AS connected
FROM s
"""

MISSING_BY_GROUP_SQL = _WITH + """
SELECT NULL::VARCHAR AS area, NULL::VARCHAR AS head_education, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE income_fcfa IS NULL)::BIGINT AS n_missing,
       count(*) FILTER (WHERE income_fcfa IS NULL) / count(*) AS rate FROM s
UNION ALL SELECT area, NULL, count(*)::BIGINT, count(*) FILTER (WHERE income_fcfa IS NULL)::BIGINT,
       count(*) FILTER (WHERE income_fcfa IS NULL) / count(*) FROM s GROUP BY area
UNION ALL SELECT NULL, head_education, count(*)::BIGINT, count(*) FILTER (WHERE income_fcfa IS NULL)::BIGINT,
       count(*) FILTER (WHERE income_fcfa IS NULL) / count(*) FROM s GROUP BY head_education
"""

MISSING_PATTERNS_SQL = _WITH + """
SELECT (CASE WHEN hh_size IS NULL THEN '1' ELSE '0' END) || (CASE WHEN head_age IS NULL THEN '1' ELSE '0' END)
       || (CASE WHEN income_fcfa IS NULL THEN '1' ELSE '0' END) AS pattern,
       ((hh_size IS NULL)::INT + (head_age IS NULL)::INT + (income_fcfa IS NULL)::INT)::INTEGER AS n_missing_fields,
       count(*)::BIGINT AS n_rows
FROM s GROUP BY ALL
"""

_ALL_COLS = ("household_id", "region", "area", "hh_size", "head_age", "head_sex", "head_education", "income_fcfa",
             "spending_fcfa", "electricity", "internet", "mobile_money", "interview_date")

DROP_SPARSE_COLUMNS_SQL = _WITH + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) / count(*) AS missing_share, "
    f"count(*) FILTER (WHERE {c} IS NULL) / count(*) > 0.5 AS dropped FROM s"
    for c in _ALL_COLS
)

IMPUTE_GLOBAL_SQL = _WITH + """,
st AS (SELECT avg(head_age) AS age, median(income_fcfa) AS inc, median(hh_size) AS size FROM s)
SELECT household_id, COALESCE(head_age, age) AS head_age, COALESCE(income_fcfa, inc) AS income_fcfa,
       COALESCE(hh_size::DOUBLE, size) AS hh_size, head_age IS NULL AS was_missing_age,
       income_fcfa IS NULL AS was_missing_income, hh_size IS NULL AS was_missing_size
FROM s, st
"""

IMPUTE_GROUP_MEDIAN_SQL = _WITH + """,
m AS (SELECT region, area, median(income_fcfa) AS med FROM s GROUP BY ALL)
SELECT household_id, region, area, COALESCE(income_fcfa, med) AS income_filled, income_fcfa IS NULL AS was_missing
FROM s LEFT JOIN m USING (region, area)
"""

NONRESPONSE_SENSITIVITY_SQL = _WITH + """,
st AS (SELECT avg(income_fcfa) AS m, median(income_fcfa) AS med FROM s),
g AS (SELECT region, area, median(income_fcfa) AS gm FROM s GROUP BY ALL),
f AS (SELECT s.region, income_fcfa, COALESCE(income_fcfa, m) AS fm, COALESCE(income_fcfa, med) AS fmed,
             COALESCE(income_fcfa, gm) AS fg
      FROM s LEFT JOIN g USING (region, area), st)
SELECT region, 'deletion' AS method, count(income_fcfa)::BIGINT AS n_used, avg(income_fcfa) AS mean_income FROM f GROUP BY region
UNION ALL SELECT region, 'global_mean', count(fm)::BIGINT, avg(fm) FROM f GROUP BY region
UNION ALL SELECT region, 'global_median', count(fmed)::BIGINT, avg(fmed) FROM f GROUP BY region
UNION ALL SELECT region, 'group_median', count(fg)::BIGINT, avg(fg) FROM f GROUP BY region
"""

INCOME_OUTLIERS_IQR_SQL = _WITH + """,
r AS (SELECT quantile_cont(income_fcfa, 0.25) AS q1, quantile_cont(income_fcfa, 0.75) AS q3 FROM s),
l AS (SELECT quantile_cont(ln(income_fcfa), 0.25) AS q1, quantile_cont(ln(income_fcfa), 0.75) AS q3 FROM s WHERE income_fcfa > 0)
SELECT household_id, income_fcfa,
       COALESCE(income_fcfa < r.q1 - 1.5 * (r.q3 - r.q1) OR income_fcfa > r.q3 + 1.5 * (r.q3 - r.q1), false) AS out_raw,
       CASE WHEN income_fcfa > 0 THEN COALESCE(ln(income_fcfa) < l.q1 - 1.5 * (l.q3 - l.q1)
            OR ln(income_fcfa) > l.q3 + 1.5 * (l.q3 - l.q1), false) ELSE false END AS out_log
FROM s, r, l
"""

LEAKAGE_AUDIT_SQL = _WITH + """,
tr AS (SELECT * FROM s WHERE interview_date < DATE '2025-04-15'),
te AS (SELECT * FROM s WHERE NOT (interview_date < DATE '2025-04-15') OR interview_date IS NULL)
SELECT (SELECT count(*) FROM te WHERE EXISTS (
          SELECT 1 FROM tr WHERE tr.region IS NOT DISTINCT FROM te.region AND tr.area IS NOT DISTINCT FROM te.area
            AND tr.hh_size IS NOT DISTINCT FROM te.hh_size AND tr.head_age IS NOT DISTINCT FROM te.head_age
            AND tr.head_education IS NOT DISTINCT FROM te.head_education
            AND tr.income_fcfa IS NOT DISTINCT FROM te.income_fcfa))::BIGINT AS n_shared_rows,
       (SELECT count(*) FROM te WHERE interview_date < (SELECT max(interview_date) FROM tr))::BIGINT AS n_test_before_train
"""

CORR_KENDALL_SQL = _WITH + """,
p AS (SELECT row_number() OVER () AS i, hh_size::DOUBLE AS x, income_fcfa AS y FROM s
      WHERE hh_size IS NOT NULL AND income_fcfa IS NOT NULL),
pairs AS (SELECT sign(a.x - b.x) * sign(a.y - b.y) AS sc, (a.x = b.x)::INT AS tx, (a.y = b.y)::INT AS ty
          FROM p a JOIN p b ON a.i < b.i),
agg AS (SELECT sum(sc) AS s, count(*) AS np, sum(tx) AS tx, sum(ty) AS ty FROM pairs)
SELECT (SELECT count(*) FROM p)::BIGINT AS n, s / sqrt((np - tx) * (np - ty)) AS tau_b FROM agg
"""


def _corr_pair_sql(a: str, b: str) -> str:
    return f"""
SELECT '{a}' AS col_a, '{b}' AS col_b, x, y,
       rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
       rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry
FROM (SELECT {a}::DOUBLE AS x, {b}::DOUBLE AS y FROM s WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"""


_PAIRS = [(a, b) for i, a in enumerate(_NUMERIC) for b in _NUMERIC[i:]]

CORR_MATRIX_SQL = _WITH + """,
long AS (""" + " UNION ALL ".join(_corr_pair_sql(a, b) for a, b in _PAIRS) + """),
up AS (
  SELECT col_a, col_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND stddev_samp(x) * stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson,
         CASE WHEN count(*) >= 2 AND stddev_samp(rx) * stddev_samp(ry) > 0 THEN covar_samp(rx, ry) / (stddev_samp(rx) * stddev_samp(ry)) END AS spearman
  FROM long GROUP BY col_a, col_b
)
SELECT * FROM up
UNION ALL SELECT col_b, col_a, n, pearson, spearman FROM up WHERE col_a <> col_b
"""

LIVING_STANDARDS_SQL = _WITH + """,
v AS (SELECT *, CASE WHEN hh_size >= 1 THEN income_fcfa / hh_size END AS pp FROM s),
ranked AS (SELECT *, CASE WHEN pp IS NOT NULL THEN rank() OVER (ORDER BY pp NULLS LAST) - 1 END AS b, count(pp) OVER () AS n FROM v),
levels AS (SELECT *, CASE WHEN b IS NULL THEN NULL WHEN 3 * b <= n - 1 THEN 'bas' WHEN 3 * b <= 2 * (n - 1) THEN 'moyen' ELSE 'élevé' END AS level FROM ranked),
strata AS (SELECT 'all' AS stratum, * FROM levels UNION ALL SELECT area, * FROM levels)
SELECT stratum, level, count(*) AS n_households, median(pp) AS median_per_person, sum(pp) / sum(sum(pp)) OVER (PARTITION BY stratum) AS income_share,
       avg((electricity = 'Oui')::INT) AS electricity, avg((internet = 'Oui')::INT) AS internet, avg((mobile_money = 'Oui')::INT) AS mobile_money
FROM strata GROUP BY stratum, level
"""
