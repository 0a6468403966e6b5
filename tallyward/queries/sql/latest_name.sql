-- uses: panel_rows
SELECT org_code, org_name, date
FROM panel_rows
WHERE org_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY org_code ORDER BY date DESC, row_id) = 1
