-- uses: panel_rows, national_monthly
SELECT row_id, org_code, org_name, date, type1_4hr_pct, national_4hr_pct
FROM panel_rows JOIN national_monthly USING (date)
WHERE type1_4hr_pct < national_4hr_pct
