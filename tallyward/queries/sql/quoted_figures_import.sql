WITH finite AS (SELECT * REPLACE (CASE WHEN isfinite(expected) THEN expected END AS expected) FROM quoted_figures)
SELECT 'csv' AS format, figure_id, report_id, nullif(org_code, '') AS org_code, nullif(metric, '') AS metric, expected
FROM finite
UNION ALL
SELECT 'json', figure_id, report_id, org_code, metric, expected FROM finite
