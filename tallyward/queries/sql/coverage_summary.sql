-- uses: enriched_returns, panel_rows
SELECT 'cleaned' AS stage, count(*) AS n_rows, count(DISTINCT org_code) AS providers,
       min(date) AS first_date, max(date) AS last_date
FROM enriched_returns
UNION ALL
SELECT 'stored', count(*), count(DISTINCT [org_code]), min(date), max(date) FROM panel_rows
