-- uses: provider_monthly
SELECT org_code, count(*) AS months,
       first(wait_12hr_plus_dta ORDER BY date) AS first_waits, max(wait_12hr_plus_dta) AS peak_waits,
       first(date ORDER BY wait_12hr_plus_dta DESC, date) AS peak_date,
       CASE WHEN count(*) > 1 THEN regr_slope(wait_12hr_plus_dta, position) END AS slope,
       CASE WHEN count(*) > 1 THEN regr_intercept(wait_12hr_plus_dta, position) END AS intercept
FROM (SELECT *, row_number() OVER (PARTITION BY org_code ORDER BY date) - 1 AS position FROM provider_monthly)
GROUP BY org_code
