-- uses: national_monthly, financial_years
SELECT row_number() OVER (ORDER BY financial_year) AS position, financial_year,
       round(sum(total_attendances) / count(*))::BIGINT AS avg_monthly_att,
       round(sum(round(national_4hr_pct * 10)) / count(national_4hr_pct)) / 10 AS avg_4hr_pct,
       sum(wait_12hr_plus_dta)::BIGINT AS total_12hr_waits,
       sum(total_emerg_adm)::BIGINT AS total_emerg_adm
FROM national_monthly JOIN financial_years USING (date)
GROUP BY financial_year
