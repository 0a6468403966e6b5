-- uses: provider_monthly
SELECT *, round_even((type1_att - type1_over4hr) / nullif(type1_att, 0) * 100 * 10, 0) / 10 AS pct_4hr
FROM (
    SELECT this.org_code, this.date, count(*) AS months,
           sum(covered.type1_att)::BIGINT AS type1_att,
           sum(covered.type1_over4hr)::BIGINT AS type1_over4hr,
           sum(covered.wait_12hr_plus_dta)::BIGINT AS wait_12hr_plus_dta
    FROM provider_monthly this
    JOIN provider_monthly covered
        ON covered.org_code = this.org_code AND datediff('month', covered.date, this.date) BETWEEN 0 AND 11
    GROUP BY this.org_code, this.date
)
