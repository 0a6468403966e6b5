-- uses: panel_rows
SELECT row_id, date, org_code, org_name, att_type1, over4hr_type1, total_attendances, total_over4hr,
       type1_4hr_pct, wait_12hr_plus_dta, total_emerg_adm
FROM panel_rows
