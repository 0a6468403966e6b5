-- uses: national_monthly
SELECT min(date) AS first_date, first(wait_12hr_plus_dta ORDER BY date) AS first_waits,
       first(date ORDER BY wait_12hr_plus_dta DESC, date) AS peak_date, max(wait_12hr_plus_dta) AS peak_waits
FROM national_monthly
