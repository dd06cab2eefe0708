"""Reference SQL (DuckDB dialect) stating what the management's sales reports return."""

from baobab.plans.receipts_sql import CLEAN_RECEIPTS_CTE

_WITH = "WITH " + CLEAN_RECEIPTS_CTE

CONSTANT_PRICE_REVENUE_SQL = _WITH + """,
known AS (SELECT * FROM clean_receipts WHERE shop IS NOT NULL AND product IS NOT NULL AND unit_price IS NOT NULL AND quantity IS NOT NULL),
prices AS (SELECT product, median(unit_price) AS price FROM known GROUP BY product)
SELECT shop, product, sum(quantity) AS quantity, sum(quantity * price) AS value, sum(amount) AS revenue,
       CASE WHEN sum(quantity * price) <> 0 THEN sum(amount) / sum(quantity * price) END AS price_level
FROM known JOIN prices USING (product)
GROUP BY GROUPING SETS ((shop, product), (shop), (product), ())
HAVING count(*) > 0
"""

_SUNDAY = "(sale_date + ((7 - isodow(sale_date)) * INTERVAL 1 DAY))::DATE"

WEEKLY_REVENUE_TREND_SQL = _WITH + f""",
sold AS (SELECT {_SUNDAY} AS week_end, sum(amount) AS revenue FROM clean_receipts
         WHERE sale_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1),
weeks AS (SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end FROM sold),
full_weeks AS (SELECT week_end, coalesce(revenue, 0) AS revenue FROM weeks LEFT JOIN sold USING (week_end)),
numbered AS (SELECT *, row_number() OVER (ORDER BY week_end) AS i, lag(revenue) OVER (ORDER BY week_end) AS before FROM full_weeks)
SELECT week_end, revenue,
       CASE WHEN before <> 0 THEN 100 * (revenue - before) / before END AS pct_change,
       CASE WHEN i >= 4 THEN (SELECT avg(b.revenue) FROM numbered b WHERE b.i BETWEEN a.i - 3 AND a.i) END AS mean_4_weeks,
       (SELECT avg(b.revenue) FROM numbered b WHERE b.i <= a.i) AS running_mean,
       week_end = (SELECT week_end FROM numbered ORDER BY revenue DESC, week_end LIMIT 1) AS record
FROM numbered a
"""


def _top(figure: str, name: str) -> str:
    return f"""
SELECT '{figure}', name, value FROM (SELECT ({name})::VARCHAR AS name, sum(amount) AS value FROM report GROUP BY 1) WHERE name IS NOT NULL
QUALIFY row_number() OVER (ORDER BY value DESC, name) = 1"""


SALES_KEY_FIGURES_SQL = _WITH + f""",
figures AS (
  SELECT 'revenue' AS figure, NULL::VARCHAR AS name, sum(amount) AS value FROM report HAVING count(*) > 0
  UNION ALL SELECT 'transactions', NULL, count(*)::DOUBLE FROM report HAVING count(*) > 0
  UNION ALL SELECT 'mean_basket', NULL, avg(amount) FROM report HAVING count(*) > 0
  UNION ALL SELECT 'year_revenue', year(sale_date)::VARCHAR, sum(amount) FROM report GROUP BY ALL
  UNION ALL SELECT 'quarter_revenue', year(sale_date) || '-Q' || quarter(sale_date), sum(amount) FROM report GROUP BY ALL
  UNION ALL ({_top("top_region", "region")})
  UNION ALL ({_top("top_category", "category")})
  UNION ALL ({_top("record_week", _SUNDAY)})
)
SELECT figure, name, value,
       format('{{:,}}', round_even(value, 0)::BIGINT) || CASE WHEN figure = 'transactions' THEN '' ELSE ' FCFA' END AS text
FROM figures
"""

RECEIPTS_DAILY_QUALITY_SQL = """
WITH flagged AS (
  SELECT source_file, exported_at::DATE AS export_day,
         count(*) OVER (PARTITION BY txn_id) > 1 AS id_unique,
         coalesce(NOT isnan(quantity) AND quantity <= 0, false) AS quantity_positive,
         coalesce(NOT isnan(quantity) AND quantity > 50, false) AS quantity_at_most_50,
         region IS NULL OR region NOT IN (SELECT region FROM region_ref) AS region_in_reference,
         unit_price IS NOT NULL AND TRY_CAST(unit_price AS DOUBLE) IS NULL AS price_numeric
  FROM shop_receipts
),
long AS (UNPIVOT flagged ON id_unique, quantity_positive, quantity_at_most_50, region_in_reference, price_numeric INTO NAME rule VALUE failing)
SELECT source_file, export_day, rule, count(*) AS n_rows, count_if(failing)::BIGINT AS n_failing, count_if(failing) / count(*) AS failing_share
FROM long GROUP BY ALL
"""

SALES_SEASONALITY_SQL = _WITH + """,
sold AS (SELECT * FROM clean_receipts WHERE sale_date IS NOT NULL AND amount IS NOT NULL),
days AS (SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS day FROM sold),
cycles AS (SELECT day, 'weekday' AS cycle, isodow(day)::INT AS period FROM days UNION ALL SELECT day, 'month', month(day)::INT FROM days),
names AS (SELECT DISTINCT category FROM sold UNION ALL SELECT NULL WHERE EXISTS (SELECT 1 FROM sold)),
each AS (
  SELECT n.category, c.cycle, c.period, count(DISTINCT c.day) AS n_days, coalesce(sum(amount), 0) AS revenue
  FROM names n CROSS JOIN cycles c LEFT JOIN sold s ON s.sale_date = c.day AND (n.category IS NULL OR s.category = n.category)
  GROUP BY ALL
)
SELECT *, revenue / n_days AS mean_per_day,
       CASE WHEN sum(revenue) OVER w <> 0 THEN revenue / n_days / (sum(revenue) OVER w / sum(n_days) OVER w) END AS seasonal_index
FROM each WINDOW w AS (PARTITION BY category, cycle)
"""

REGION_MARKET_PROFILE_SQL = _WITH + """,
usual AS (SELECT product, median(unit_price) AS usual FROM report GROUP BY product),
sales AS (SELECT region, count(DISTINCT shop) AS n_shops, sum(amount) AS revenue, avg(unit_price / usual) FILTER (usual <> 0) AS price_level
          FROM report JOIN usual USING (product) GROUP BY region),
homes AS (SELECT region, count(*) AS n_households, median(income_fcfa) AS median_income, avg((mobile_money = 'Oui')::INT) AS mobile_money
          FROM (SELECT DISTINCT * FROM household_survey) GROUP BY region)
SELECT region, zone, coalesce(n_shops, 0) AS n_shops, coalesce(revenue, 0) AS revenue,
       CASE WHEN area_km2 <> 0 THEN coalesce(revenue, 0) / area_km2 END AS revenue_per_km2, price_level,
       coalesce(n_households, 0) AS n_households, median_income, mobile_money
FROM region_ref LEFT JOIN sales USING (region) LEFT JOIN homes USING (region)
"""
