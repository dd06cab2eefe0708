"""Reference SQL (DuckDB dialect) for the exam jobs whose result SQL can state exactly.

Jobs that need distribution tails (t, F, chi-square quantiles and p-values) are
checked against plain-Python implementations in the tests instead.
"""

PASS_RATE_CI_SQL = """
WITH g AS (SELECT programme, count(*)::DOUBLE AS n, count(*) FILTER (WHERE passed = 'Oui')::DOUBLE AS k
           FROM exam_results GROUP BY programme),
z AS (SELECT 1.959964 AS z)
SELECT programme, n::BIGINT AS n, k::BIGINT AS k, k / n AS rate,
       ((k / n + z * z / (2 * n)) - z * sqrt((k / n) * (1 - k / n) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS lower,
       ((k / n + z * z / (2 * n)) + z * sqrt((k / n) * (1 - k / n) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS upper
FROM g, z
"""

CONFUSION_MATRIX_SQL = """
WITH p AS (SELECT passed AS actual, CASE WHEN coursework_mark >= 10 THEN 'Oui' ELSE 'Non' END AS predicted FROM exam_results),
grid AS (SELECT a.v AS actual, b.v AS predicted FROM (VALUES ('Oui'), ('Non')) a(v), (VALUES ('Oui'), ('Non')) b(v))
SELECT g.actual, g.predicted, count(p.actual)::BIGINT AS n
FROM grid g LEFT JOIN p ON p.actual = g.actual AND p.predicted = g.predicted
GROUP BY g.actual, g.predicted
"""

CLASSIFICATION_REPORT_SQL = """
WITH p AS (SELECT passed AS a, CASE WHEN coursework_mark >= 10 THEN 'Oui' ELSE 'Non' END AS p FROM exam_results),
c AS (
  SELECT cls, count(*) FILTER (WHERE a = cls AND p = cls)::DOUBLE AS tp, count(*) FILTER (WHERE p = cls)::DOUBLE AS pp,
         count(*) FILTER (WHERE a = cls)::DOUBLE AS s, (SELECT count(*) FROM p)::DOUBLE AS n
  FROM p, (VALUES ('Oui'), ('Non')) t(cls) GROUP BY cls
),
m AS (
  SELECT cls, COALESCE(tp / NULLIF(pp, 0), 0) AS precision, COALESCE(tp / NULLIF(s, 0), 0) AS recall, s, n FROM c
),
f AS (SELECT *, COALESCE(2 * precision * recall / NULLIF(precision + recall, 0), 0) AS f1 FROM m)
SELECT cls AS class_name, precision, recall, f1, s::BIGINT AS support FROM f
UNION ALL SELECT 'accuracy', (SELECT sum(tp) / max(n) FROM c), (SELECT sum(tp) / max(n) FROM c),
       (SELECT sum(tp) / max(n) FROM c), (SELECT max(n) FROM c)::BIGINT
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), max(n)::BIGINT FROM f
UNION ALL SELECT 'weighted avg', sum(precision * s) / max(n), sum(recall * s) / max(n), sum(f1 * s) / max(n), max(n)::BIGINT FROM f
"""

ROC_AUC_SQL = """
WITH pos AS (SELECT coursework_mark AS s FROM exam_results WHERE passed = 'Oui'),
neg AS (SELECT coursework_mark AS s FROM exam_results WHERE passed <> 'Oui')
SELECT (sum(CASE WHEN p.s > q.s THEN 1.0 WHEN p.s = q.s THEN 0.5 ELSE 0.0 END) / count(*))::DOUBLE AS auc
FROM pos p CROSS JOIN neg q
"""

REGRESSION_METRICS_SQL = """
WITH e AS (SELECT exam_mark AS y,
                  4 + 0.55 * coursework_mark + 0.12 * study_hours + 1.1 * (tutoring = 'Oui')::INT AS p FROM exam_results)
SELECT count(*)::BIGINT AS n, 1 - sum((y - p) ^ 2) / (var_pop(y) * count(*)) AS r2, avg(abs(y - p)) AS mae,
       sqrt(avg((y - p) ^ 2)) AS rmse
FROM e
"""

BASELINE_MODEL_SQL = """
WITH c AS (SELECT count(*) AS n, count(*) FILTER (WHERE passed = 'Oui') AS yes, count(*) FILTER (WHERE passed = 'Non') AS no,
                  avg(exam_mark) AS m FROM exam_results)
SELECT CASE WHEN yes >= no THEN 'Oui' ELSE 'Non' END AS majority, greatest(yes, no) / n AS majority_accuracy,
       m AS mean_mark, (SELECT avg(abs(exam_mark - c.m)) FROM exam_results) AS mae_mean
FROM c
"""

TREND_BY_GROUP_SQL = """
WITH g AS (
  SELECT programme, count(*)::BIGINT AS n, avg(coursework_mark) AS mean_x, avg(exam_mark) AS mean_y,
         regr_slope(exam_mark, coursework_mark) AS slope, regr_intercept(exam_mark, coursework_mark) AS intercept,
         corr(coursework_mark, exam_mark) AS r
  FROM exam_results GROUP BY programme
),
o AS (
  SELECT NULL::VARCHAR AS programme, count(*)::BIGINT AS n, avg(coursework_mark) AS mean_x, avg(exam_mark) AS mean_y,
         regr_slope(exam_mark, coursework_mark) AS slope, regr_intercept(exam_mark, coursework_mark) AS intercept,
         corr(coursework_mark, exam_mark) AS r
  FROM exam_results
)
SELECT g.*, sign(g.slope) <> sign(o.slope) AS reverses FROM g, o
UNION ALL SELECT *, false FROM o
"""

SELECT_K_BEST_SQL = """
WITH long AS (
  SELECT passed, 'study_hours' AS feature, study_hours AS x FROM exam_results
  UNION ALL SELECT passed, 'coursework_mark', coursework_mark FROM exam_results
  UNION ALL SELECT passed, 'tutoring', (tutoring = 'Oui')::DOUBLE FROM exam_results
),
m AS (SELECT feature, passed, count(*) AS n, avg(x) AS mean, var_samp(x) AS v FROM long GROUP BY ALL),
t AS (SELECT feature, sum(n) AS nn, count(*) AS k, sum(n * mean) / sum(n) AS grand, sum((n - 1) * v) AS ssw,
             sum(n * mean * mean) AS snm2 FROM m GROUP BY feature),
f AS (SELECT feature, ((snm2 - nn * grand * grand) / (k - 1)) / (ssw / (nn - k)) AS f FROM t)
SELECT feature, f, (row_number() OVER (ORDER BY f DESC, feature))::INTEGER AS rank,
       row_number() OVER (ORDER BY f DESC, feature) <= 2 AS kept
FROM f
"""
