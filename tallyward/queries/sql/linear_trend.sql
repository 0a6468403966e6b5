-- uses: national_monthly
SELECT *,
       CASE WHEN count(*) OVER () > 1 THEN regr_slope(wait_12hr_plus_dta, position) OVER () END AS slope,
       CASE WHEN count(*) OVER () > 1 THEN regr_intercept(wait_12hr_plus_dta, position) OVER () END AS intercept,
       intercept + slope * position AS fitted
FROM (SELECT date, row_number() OVER (ORDER BY date) - 1 AS position, wait_12hr_plus_dta FROM national_monthly)
