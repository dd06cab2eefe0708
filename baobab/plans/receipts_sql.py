"""Reference SQL (DuckDB dialect) stating what the receipts jobs return.

Each constant is a complete query over the raw tables, registered as views
named ``shop_receipts`` and ``region_ref``; the tests run them with DuckDB and
compare the results with the Spark jobs.
"""

# The clean receipts, written out step by step: distinct rows, parsed dates and
# prices, normalised regions with the synonym, invalid quantities blanked and
# filled with the product median, default payment, amount.
CLEAN_RECEIPTS_CTE = r"""
dedup AS (SELECT DISTINCT * FROM shop_receipts),
parsed AS (
  SELECT
    txn_id,
    COALESCE(TRY_STRPTIME(sale_date, '%Y-%m-%d'), TRY_STRPTIME(sale_date, '%d/%m/%Y'),
             TRY_STRPTIME(sale_date, '%d-%m-%Y'))::DATE AS sale_date,
    CASE WHEN region IS NULL THEN NULL ELSE array_to_string(list_transform(
      regexp_extract_all(trim(regexp_replace(region,
        '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')),
        '\p{L}+|\P{L}+'),
      lambda x: upper(x[1]) || lower(x[2:])), '') END AS region_norm,
    shop, product, category,
    TRY_CAST(replace(regexp_replace(unit_price, '[^0-9,.\-]', '', 'g'), ',', '.') AS DOUBLE) AS unit_price,
    CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS q0,
    payment, exported_at, source_file
  FROM dedup
),
flagged AS (
  SELECT *,
    CASE WHEN region_norm = 'St-Marel' THEN 'Saint-Marel' ELSE region_norm END AS region,
    COALESCE(q0 <= 0 OR q0 > 50, false) AS quantity_invalid,
    CASE WHEN COALESCE(q0 <= 0 OR q0 > 50, false) THEN NULL ELSE q0 END AS q1
  FROM parsed
),
medians AS (SELECT product, median(q1) AS med FROM flagged GROUP BY product),
clean_flagged AS (
  SELECT f.txn_id, f.sale_date, f.region, f.shop, f.product, f.category, f.unit_price,
    COALESCE(f.q1, m.med) AS quantity,
    f.q1 IS NULL AS quantity_imputed,
    COALESCE(f.payment, 'Inconnu') AS payment,
    f.unit_price * COALESCE(f.q1, m.med) AS amount,
    f.exported_at, f.source_file, f.quantity_invalid
  FROM flagged f LEFT JOIN medians m USING (product)
),
clean_receipts AS (
  SELECT txn_id, sale_date, region, shop, product, category, unit_price, quantity, quantity_imputed,
         payment, amount, exported_at, source_file
  FROM clean_flagged
),
report AS (
  SELECT * FROM clean_receipts WHERE region IS NOT NULL AND sale_date IS NOT NULL AND amount IS NOT NULL
)
"""

_WITH = "WITH " + CLEAN_RECEIPTS_CTE

CLEAN_RECEIPTS_SQL = _WITH + "SELECT * FROM clean_receipts"

CLEANING_JOURNAL_SQL = _WITH + """
SELECT 'duplicates_removed' AS step, ((SELECT count(*) FROM shop_receipts) - (SELECT count(*) FROM clean_flagged))::BIGINT AS n_rows
UNION ALL SELECT 'dates_unparsed', count(*) FILTER (WHERE sale_date IS NULL)::BIGINT FROM clean_flagged
UNION ALL SELECT 'regions_unknown', count(*) FILTER (WHERE region IS NOT NULL AND region NOT IN (SELECT region FROM region_ref))::BIGINT FROM clean_flagged
UNION ALL SELECT 'quantities_invalid', count(*) FILTER (WHERE quantity_invalid)::BIGINT FROM clean_flagged
UNION ALL SELECT 'quantities_imputed', count(*) FILTER (WHERE quantity_imputed)::BIGINT FROM clean_flagged
"""

RECEIPTS_REVALIDATION_SQL = _WITH + """,
rules AS (
  SELECT 'id_unique' AS rule, COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM clean_receipts GROUP BY txn_id HAVING count(*) > 1)), 0)::BIGINT AS n_failing
  UNION ALL SELECT 'quantity_between_1_and_50', count(*) FILTER (WHERE NOT COALESCE(quantity BETWEEN 1 AND 50, false))::BIGINT FROM clean_receipts
  UNION ALL SELECT 'region_in_reference', count(*) FILTER (WHERE region IS NULL OR region NOT IN (SELECT region FROM region_ref))::BIGINT FROM clean_receipts
  UNION ALL SELECT 'price_positive', count(*) FILTER (WHERE NOT COALESCE(unit_price > 0, false))::BIGINT FROM clean_receipts
  UNION ALL SELECT 'dates_all_parsed', count(*) FILTER (WHERE sale_date IS NULL)::BIGINT FROM clean_receipts
)
SELECT rule, n_failing, n_failing = 0 AS passed FROM rules
"""

RECEIPTS_RULE_AUDIT_SQL = """
WITH raw AS (SELECT *, CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS q FROM shop_receipts),
rules AS (
  SELECT 'id_unique' AS rule, COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM raw GROUP BY txn_id HAVING count(*) > 1)), 0)::BIGINT AS n_failing
  UNION ALL SELECT 'quantity_positive', count(*) FILTER (WHERE q <= 0)::BIGINT FROM raw
  UNION ALL SELECT 'quantity_at_most_50', count(*) FILTER (WHERE q > 50)::BIGINT FROM raw
  UNION ALL SELECT 'region_in_reference', count(*) FILTER (WHERE region IS NULL OR region NOT IN (SELECT region FROM region_ref))::BIGINT FROM raw
  UNION ALL SELECT 'price_numeric', count(*) FILTER (WHERE unit_price IS NOT NULL AND TRY_CAST(unit_price AS DOUBLE) IS NULL)::BIGINT FROM raw
)
SELECT rule, n_failing, n_failing = 0 AS passed FROM rules
"""

RECEIPTS_LATEST_EXPORT_SQL = """
SELECT txn_id, sale_date, region, shop, product, category, unit_price, quantity, payment, exported_at, source_file
FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY exported_at DESC) AS rn FROM shop_receipts)
WHERE rn = 1
"""

DUPLICATE_AUDIT_SQL = """
SELECT count(*)::BIGINT AS n_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_receipts)))::BIGINT AS dup_rows,
       (count(*) - count(DISTINCT txn_id))::BIGINT AS dup_keys,
       count(*) = count(DISTINCT txn_id) AS key_unique
FROM shop_receipts
"""

PATTERN_PROFILE_SQL = """
SELECT column_name, pattern, count(*)::BIGINT AS n_rows FROM (
  SELECT 'sale_date' AS column_name, regexp_replace(sale_date, '[0-9]', '9', 'g') AS pattern FROM shop_receipts
  UNION ALL
  SELECT 'unit_price', regexp_replace(unit_price, '[0-9]', '9', 'g') FROM shop_receipts
) GROUP BY ALL
"""

RANGE_VIOLATIONS_SQL = """
SELECT quantity, CASE WHEN quantity <= 0 THEN 'low' ELSE 'high' END AS side, count(*)::BIGINT AS n_rows
FROM shop_receipts WHERE NOT isnan(quantity) AND (quantity <= 0 OR quantity > 50)
GROUP BY quantity
"""

CHUNKED_QUANTITY_TOTAL_SQL = """
SELECT count(*)::BIGINT AS n_rows, sum(CASE WHEN isnan(quantity) THEN NULL ELSE greatest(quantity, 0) END) AS total
FROM shop_receipts
"""

REGION_REVENUE_SQL = _WITH + """
SELECT region, count(*)::BIGINT AS n_transactions, sum(amount) AS revenue, avg(amount) AS mean_basket,
       median(amount) AS median_basket, count(DISTINCT shop)::BIGINT AS n_shops
FROM report GROUP BY region
"""

UNKNOWN_REGION_VALUES_SQL = _WITH + """
SELECT region, count(*)::BIGINT AS n_rows FROM clean_receipts
WHERE region IS NOT NULL AND region NOT IN (SELECT region FROM region_ref)
GROUP BY region
"""

REGIONS_WITHOUT_SALES_SQL = _WITH + """,
sold AS (SELECT DISTINCT region FROM clean_receipts WHERE region IS NOT NULL)
SELECT COALESCE(r.region, s.region) AS region,
       CASE WHEN r.region IS NOT NULL AND s.region IS NOT NULL THEN 'both'
            WHEN r.region IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS side,
       r.zone AS zone
FROM region_ref r FULL OUTER JOIN sold s ON r.region = s.region
"""

JOIN_VALIDATE_REGIONS_SQL = _WITH + """
SELECT count(*)::BIGINT AS n_left,
       count(*) FILTER (WHERE region IN (SELECT region FROM region_ref))::BIGINT AS n_matched,
       count(*) FILTER (WHERE region IS NULL OR region NOT IN (SELECT region FROM region_ref))::BIGINT AS n_unmatched,
       true AS ref_unique
FROM clean_receipts
"""

REVENUE_SHARE_SQL = _WITH + """,
by_region AS (SELECT region, category, sum(amount) AS revenue FROM report GROUP BY region, category),
both_levels AS (
  SELECT * FROM by_region
  UNION ALL SELECT NULL, category, sum(revenue) FROM by_region GROUP BY category
)
SELECT region, category, revenue, 100.0 * revenue / sum(revenue) OVER (PARTITION BY region) AS pct
FROM both_levels
"""

PAYMENT_CROSSTAB_SQL = _WITH + """,
regions AS (SELECT DISTINCT region FROM report),
payments AS (SELECT DISTINCT payment FROM report),
counts AS (SELECT region, payment, count(*) AS n FROM report GROUP BY ALL),
grid AS (
  SELECT r.region, p.payment, COALESCE(c.n, 0) AS n
  FROM regions r CROSS JOIN payments p LEFT JOIN counts c ON c.region = r.region AND c.payment = p.payment
)
SELECT region, payment, n::BIGINT AS n, n / sum(n) OVER (PARTITION BY region) AS row_share FROM grid
"""

TOP_SHOPS_PER_REGION_SQL = _WITH + """,
shops AS (SELECT region, shop, sum(amount) AS revenue FROM report WHERE shop IS NOT NULL GROUP BY ALL)
SELECT region, rank::INTEGER AS rank, shop, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY revenue DESC, shop ASC) AS rank FROM shops
) WHERE rank <= 5
"""

BEST_SALES_DAY_SQL = _WITH + """,
daily AS (SELECT region, sale_date, sum(amount) AS revenue FROM report GROUP BY ALL)
SELECT region, sale_date AS best_day, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY revenue DESC, sale_date ASC) AS rn FROM daily
) WHERE rn = 1
"""

CALENDAR_FEATURES_SQL = _WITH + """
SELECT txn_id, exported_at, month(sale_date)::INTEGER AS month, quarter(sale_date)::INTEGER AS quarter,
       dayname(sale_date) AS weekday, dayofyear(sale_date)::INTEGER AS day_of_year,
       sin(2 * pi() * month(sale_date) / 12) AS month_sin, cos(2 * pi() * month(sale_date) / 12) AS month_cos,
       month(sale_date) BETWEEN 7 AND 10 AS rainy_season
FROM clean_receipts WHERE sale_date IS NOT NULL
"""

AMOUNT_OUTLIERS_MAD_SQL = _WITH + """,
m AS (SELECT median(amount) AS med FROM clean_receipts),
mad AS (SELECT median(abs(amount - (SELECT med FROM m))) AS mad FROM clean_receipts)
SELECT txn_id, exported_at, amount,
       COALESCE(abs(amount - (SELECT med FROM m)) > 3.5 * 1.4826 * (SELECT mad FROM mad), false) AS flagged
FROM clean_receipts
"""

AMOUNT_WINSORIZE_SQL = _WITH + """,
p AS (SELECT quantile_cont(amount, 0.01) AS lo, quantile_cont(amount, 0.99) AS hi FROM clean_receipts)
SELECT txn_id, exported_at,
       CASE WHEN amount IS NULL THEN NULL ELSE least(greatest(amount, (SELECT lo FROM p)), (SELECT hi FROM p)) END AS amount_capped
FROM clean_receipts
"""

REVENUE_PERIOD_CHANGE_SQL = _WITH + """,
monthly AS (SELECT region, last_day(sale_date) AS period, sum(amount) AS revenue FROM report GROUP BY ALL),
lagged AS (SELECT *, lag(revenue) OVER (PARTITION BY region ORDER BY period) AS prev_revenue,
                  sum(revenue) OVER (PARTITION BY region ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_revenue
           FROM monthly)
SELECT region, period, revenue, prev_revenue, revenue - prev_revenue AS diff,
       CASE WHEN prev_revenue <> 0 THEN (revenue - prev_revenue) / prev_revenue END AS pct_change, cum_revenue
FROM lagged
"""

REVENUE_RESAMPLE_SQL = _WITH + """,
keyed AS (
  SELECT region, 'D' AS freq, sale_date AS period, amount FROM report
  UNION ALL SELECT region, 'W', (sale_date + ((7 - isodow(sale_date)) % 7) * INTERVAL 1 DAY)::DATE, amount FROM report
  UNION ALL SELECT region, 'M', last_day(sale_date), amount FROM report
),
agg AS (SELECT region, freq, period, sum(amount) AS revenue FROM keyed GROUP BY ALL),
span AS (SELECT region, freq, min(period) AS lo, max(period) AS hi FROM agg GROUP BY ALL),
spine AS (
  SELECT region, freq, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS period FROM span WHERE freq = 'D'
  UNION ALL SELECT region, freq, unnest(generate_series(lo, hi, INTERVAL 7 DAY))::DATE FROM span WHERE freq = 'W'
  UNION ALL SELECT region, freq, last_day(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)))::DATE
    FROM span WHERE freq = 'M'
)
SELECT s.region, s.freq, s.period, COALESCE(a.revenue, 0.0) AS revenue
FROM spine s LEFT JOIN agg a USING (region, freq, period)
"""

SALES_DASHBOARD_SQL = _WITH + """,
shops AS (
  SELECT shop AS key, sum(amount) AS revenue, count(*) AS n_transactions, avg(amount) AS mean_basket
  FROM report WHERE shop IS NOT NULL GROUP BY shop
)
SELECT 'region' AS level, region AS key, sum(amount) AS revenue, count(*)::BIGINT AS n_transactions,
       NULL::DOUBLE AS mean_basket, NULL::INTEGER AS rank_revenue, NULL::BOOLEAN AS is_worst FROM report GROUP BY region
UNION ALL SELECT 'category', category, sum(amount), count(*)::BIGINT, NULL, NULL, NULL FROM report GROUP BY category
UNION ALL SELECT 'month', strftime(sale_date, '%Y-%m'), sum(amount), count(*)::BIGINT, NULL, NULL, NULL FROM report GROUP BY 2
UNION ALL SELECT 'shop', key, revenue, n_transactions::BIGINT, mean_basket,
       (rank() OVER (ORDER BY revenue DESC))::INTEGER, rank() OVER (ORDER BY revenue ASC) = 1 FROM shops
"""

PAYMENT_MIX_TREND_SQL = _WITH + """,
rm AS (SELECT DISTINCT region, month(sale_date) AS month FROM report),
pays AS (SELECT DISTINCT payment FROM report),
counts AS (SELECT region, month(sale_date) AS month, payment, count(*) AS n FROM report GROUP BY ALL),
grid AS (
  SELECT rm.region, rm.month, p.payment, COALESCE(c.n, 0) AS n
  FROM rm CROSS JOIN pays p LEFT JOIN counts c ON c.region = rm.region AND c.month = rm.month AND c.payment = p.payment
),
months AS (SELECT DISTINCT month(sale_date) AS month FROM report),
mcounts AS (SELECT month(sale_date) AS month, payment, count(*) AS n FROM report GROUP BY ALL),
mgrid AS (
  SELECT m.month, p.payment, COALESCE(c.n, 0) AS n
  FROM months m CROSS JOIN pays p LEFT JOIN mcounts c ON c.month = m.month AND c.payment = p.payment
),
mshare AS (SELECT month, payment, n / sum(n) OVER (PARTITION BY month) AS share FROM mgrid)
SELECT 'share' AS kind, region, month::INTEGER AS month, payment, n / sum(n) OVER (PARTITION BY region, month) AS share,
       NULL::DOUBLE AS slope FROM grid
UNION ALL
SELECT 'trend', NULL, NULL, payment, NULL, regr_slope(share, month) FROM mshare GROUP BY payment
"""

SHOP_SHARE_OF_REGION_SQL = _WITH + """,
shops AS (SELECT region, shop, sum(amount) AS revenue FROM report WHERE shop IS NOT NULL GROUP BY ALL)
SELECT region, shop, revenue, revenue / sum(revenue) OVER (PARTITION BY region) AS share_of_region FROM shops
"""

RECEIPTS_SCHEMA_SQL = """
SELECT column_name,
       CASE column_name WHEN 'quantity' THEN 'double' WHEN 'exported_at' THEN 'timestamp_ntz' ELSE 'string' END AS data_type,
       non_null, n_rows
FROM (
  UNPIVOT (SELECT count(txn_id)::BIGINT AS txn_id, count(sale_date)::BIGINT AS sale_date, count(region)::BIGINT AS region,
                  count(shop)::BIGINT AS shop, count(product)::BIGINT AS product, count(category)::BIGINT AS category,
                  count(unit_price)::BIGINT AS unit_price, count(quantity)::BIGINT AS quantity, count(payment)::BIGINT AS payment,
                  count(exported_at)::BIGINT AS exported_at, count(source_file)::BIGINT AS source_file
           FROM shop_receipts)
  ON COLUMNS(*) INTO NAME column_name VALUE non_null
), (SELECT count(*)::BIGINT AS n_rows FROM shop_receipts)
"""
