"""Reference SQL (DuckDB dialect) for the file-level jobs."""

from baobab.sources.tables import DOMAIN_TABLES

FILE_ENCODING_CHECK_SQL = """
SELECT file_name, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE try(decode(raw)) IS NULL)::BIGINT AS n_invalid_utf8,
       CASE WHEN count(*) FILTER (WHERE try(decode(raw)) IS NULL) = 0 THEN 'utf-8' ELSE 'latin-1' END AS encoding
FROM survey_lines GROUP BY file_name
"""

DATASET_INVENTORY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS n_rows, "
    f"(SELECT count(*) FROM (DESCRIBE {t}))::INTEGER AS n_columns"
    for t in DOMAIN_TABLES
)
