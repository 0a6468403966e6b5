-- uses: panel_rows
SELECT org_code, count(DISTINCT [org_name]) AS n_names FROM panel_rows GROUP BY org_code HAVING n_names > 1
