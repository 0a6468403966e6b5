-- uses: national_monthly
SELECT row_number() OVER (ORDER BY date) AS position,
       strftime(date, '%b %Y') AS month,
       round(total_attendances / 10000) / 100 AS attendances_millions,
       national_4hr_pct AS pct_within_4hr,
       round(95 - national_4hr_pct, 1) AS gap_from_target,
       wait_12hr_plus_dta AS twelve_hr_waits
FROM national_monthly
