-- uses: national_monthly
SELECT first(date ORDER BY national_4hr_pct DESC, date) AS best_date, max(national_4hr_pct) AS best_pct,
       first(date ORDER BY national_4hr_pct, date) AS worst_date, min(national_4hr_pct) AS worst_pct
FROM national_monthly
WHERE national_4hr_pct IS NOT NULL
