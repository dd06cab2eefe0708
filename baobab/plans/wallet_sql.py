"""Reference SQL (DuckDB dialect) for the wallet segment summaries."""

SEGMENT_PROFILE_SQL = """
SELECT true_segment, count(*)::BIGINT AS n, count(*) / (SELECT count(*) FROM wallet_accounts) AS share,
       median(tx_per_month) AS median_tx, median(mean_amount_fcfa) AS median_amount,
       median(tenure_months) AS median_tenure, median(age) AS median_age, avg(share_received) AS mean_received
FROM wallet_accounts GROUP BY true_segment
"""

ADJUSTED_RAND_SQL = """
WITH l AS (
  SELECT true_segment AS a,
         CASE WHEN share_received < 0.4 THEN 'low' WHEN share_received < 0.75 THEN 'mid'
              WHEN share_received >= 0.75 THEN 'high' END AS b
  FROM wallet_accounts
),
cells AS (SELECT a, b, count(*)::DOUBLE AS nij FROM l GROUP BY ALL),
t AS (
  SELECT (SELECT sum(nij * (nij - 1) / 2) FROM cells) AS sij,
         (SELECT sum(x * (x - 1) / 2) FROM (SELECT sum(nij) AS x FROM cells GROUP BY a)) AS sa,
         (SELECT sum(x * (x - 1) / 2) FROM (SELECT sum(nij) AS x FROM cells GROUP BY b)) AS sb,
         (SELECT sum(nij) FROM cells) AS n
)
SELECT n::BIGINT AS n, (sij - sa * sb / (n * (n - 1) / 2)) / (0.5 * (sa + sb) - sa * sb / (n * (n - 1) / 2)) AS ari FROM t
"""
