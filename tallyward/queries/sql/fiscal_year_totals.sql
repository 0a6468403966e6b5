-- uses: national_monthly, financial_years
SELECT financial_year,
       round(sum(round(national_4hr_pct * 10)) / count(national_4hr_pct)) / 10 AS mean_4hr,
       sum(total_attendances)::BIGINT AS total_att,
       sum(wait_12hr_plus_dta)::BIGINT AS total_12hr
FROM national_monthly JOIN financial_years USING (date)
GROUP BY financial_year
