-- uses: panel_rows
SELECT row_id, org_code, date, type1_4hr_pct FROM panel_rows
