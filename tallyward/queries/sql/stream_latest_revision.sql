-- uses: winning_revisions
SELECT org_code, date, revision_id, n_revisions, att_type1, over4hr_type1, total_attendances, total_over4hr,
       type1_4hr_pct, wait_12hr_plus_dta, total_emerg_adm
FROM winning_revisions
