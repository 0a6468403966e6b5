-- uses: provider_monthly, financial_years
WITH years AS (
    SELECT org_code, financial_year, start_year, count(*) AS months,
           sum(total_attendances)::BIGINT AS total_att, sum(wait_12hr_plus_dta)::BIGINT AS total_12hr,
           round(sum(round(pct_4hr * 10)) / count(pct_4hr)) / 10 AS mean_4hr
    FROM provider_monthly JOIN financial_years USING (date)
    GROUP BY ALL
)
SELECT this.* EXCLUDE (start_year), this.total_att - earlier.total_att AS att_change,
       this.total_12hr - earlier.total_12hr AS waits_change,
       round(this.mean_4hr - earlier.mean_4hr, 1) AS rate_change
FROM years this
LEFT JOIN years earlier ON earlier.org_code = this.org_code AND earlier.start_year = this.start_year - 1
