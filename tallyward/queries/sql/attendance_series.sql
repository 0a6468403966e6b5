-- uses: national_monthly
SELECT date, total_attendances, round(total_attendances / 10000) / 100 AS attendances_millions,
       month(date) = 4 AS starts_financial_year
FROM national_monthly
