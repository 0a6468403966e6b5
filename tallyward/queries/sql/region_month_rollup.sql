-- uses: panel_rows
SELECT ['region_month', 'region', 'month', 'all'][grouping(parent_org, date) + 1] AS level,
       parent_org AS region, date, count(DISTINCT org_code) AS providers,
       sum(total_attendances)::BIGINT AS total_attendances,
       sum(total_over4hr)::BIGINT AS total_over4hr,
       sum(total_emerg_adm)::BIGINT AS total_emerg_adm,
       sum(wait_12hr_plus_dta)::BIGINT AS wait_12hr_plus_dta,
       coalesce(sum(att_type1), 0)::BIGINT AS type1_att,
       coalesce(sum(over4hr_type1), 0)::BIGINT AS type1_over4hr,
       round_even((type1_att - type1_over4hr) / nullif(type1_att, 0) * 100 * 10, 0) / 10 AS pct_4hr
FROM panel_rows
GROUP BY CUBE (parent_org, date)
