-- uses: entity_ranking, provider_sums, panel_rows, national_monthly
WITH record AS (
    SELECT org_code,
           count(*) FILTER (type1_4hr_pct >= national_4hr_pct) AS months_ahead,
           count(*) FILTER (type1_4hr_pct >= 95) AS months_on_target,
           first(date ORDER BY tenths DESC, date) AS best_date,
           first(date ORDER BY tenths, date) AS worst_date
    FROM panel_rows JOIN national_monthly USING (date)
    WHERE tenths IS NOT NULL
    GROUP BY org_code
)
SELECT r.org_code, org_name, rank, r.months, mean_4hr, gap, record.* EXCLUDE (org_code)
FROM entity_ranking r JOIN provider_sums USING (rank) JOIN record ON record.org_code IS NOT DISTINCT FROM r.org_code
