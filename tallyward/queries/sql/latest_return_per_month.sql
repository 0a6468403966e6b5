-- uses: panel_rows
SELECT org_code, date, row_id, org_name, att_type1, over4hr_type1, total_attendances, total_over4hr,
       type1_4hr_pct, wait_12hr_plus_dta, total_emerg_adm,
       count(*) OVER (PARTITION BY org_code, date) - 1 AS superseded
FROM panel_rows
WHERE org_code <> ''
QUALIFY row_number() OVER (PARTITION BY org_code, date ORDER BY received_at DESC, row_id DESC) = 1
