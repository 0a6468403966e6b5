-- uses: national_monthly
SELECT date, national_4hr_pct, 95::DOUBLE AS target,
       CASE WHEN national_4hr_pct > 95 THEN 95 ELSE national_4hr_pct END AS capped_pct,
       round(95 - capped_pct, 1) AS shortfall,
       round(95 - national_4hr_pct, 1) AS signed_gap
FROM national_monthly
