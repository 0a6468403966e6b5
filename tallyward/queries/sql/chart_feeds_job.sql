-- uses: national_monthly, best_worst_month, linear_trend, entity_vs_national_monthly
SELECT 'attendances' AS chart, date, total_attendances::DOUBLE AS value, NULL::DOUBLE AS comparison,
       month(date) = 4 AS marked
FROM national_monthly
UNION ALL
SELECT 'performance', date, national_4hr_pct, 95,
       EXISTS (FROM best_worst_month WHERE date IN (best_date, worst_date))
FROM national_monthly
UNION ALL
SELECT 'waits', date, wait_12hr_plus_dta, fitted, wait_12hr_plus_dta > 50000 FROM linear_trend
UNION ALL
SELECT 'focus', date, type1_4hr_pct, national_4hr_pct, outperforms FROM entity_vs_national_monthly
