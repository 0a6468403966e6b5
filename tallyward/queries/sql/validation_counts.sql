-- uses: panel_rows, renamed_entities
WITH counts AS (
    SELECT count(*) AS all_rows,
           count(*) FILTER (type1_4hr_pct IS NULL) AS missing_type1_pct,
           count(*) FILTER (total_attendances < 0 OR total_over4hr < 0) AS negative_values,
           count(*) FILTER (total_over4hr > total_attendances) AS breaches_exceed_att,
           count(*) FILTER (type1_4hr_pct > 100) AS pct_above_100,
           count(*) FILTER (type1_4hr_pct < 50) AS pct_below_50,
           count(*) FILTER (suspect) AS zero_breach,
           (SELECT count(*) FROM renamed_entities) AS renamed_orgs
    FROM panel_rows
)
SELECT check_name, n,
       CASE WHEN check_name = 'missing_type1_pct' THEN round(n * 1000 / nullif(all_rows, 0)) / 10 END AS pct
FROM counts UNPIVOT (n FOR check_name IN (COLUMNS(* EXCLUDE (all_rows))))
