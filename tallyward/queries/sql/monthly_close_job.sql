-- uses: revision_upsert
SELECT date,
       sum(total_attendances)::BIGINT AS total_attendances,
       sum(total_over4hr)::BIGINT AS total_over4hr,
       sum(total_emerg_adm)::BIGINT AS total_emerg_adm,
       sum(wait_12hr_plus_dta)::BIGINT AS wait_12hr_plus_dta,
       coalesce(sum(att_type1), 0)::BIGINT AS type1_att,
       coalesce(sum(over4hr_type1), 0)::BIGINT AS type1_over4hr,
       round_even((type1_att - type1_over4hr) / nullif(type1_att, 0) * 100 * 10, 0) / 10 AS national_4hr_pct,
       count(*) AS panel_rows,
       count(*) FILTER (origin = 'revision') AS revised_rows,
       count(*) FILTER (org_code = 'RTF') AS focus_rows
FROM revision_upsert
GROUP BY date
