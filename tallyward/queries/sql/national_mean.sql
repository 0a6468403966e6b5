-- uses: national_monthly
SELECT sum(round(national_4hr_pct * 10)) AS national_tenths, count(national_4hr_pct) AS national_months
FROM national_monthly
