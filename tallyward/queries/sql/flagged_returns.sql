-- uses: check_results
SELECT row_id, check_name, org_code, date, att_type1, over4hr_type1, type1_4hr_pct
FROM check_results
WHERE met AND check_name NOT LIKE 'missing%' AND check_name <> 'zero_activity'
