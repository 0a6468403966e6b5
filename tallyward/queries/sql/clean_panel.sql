-- uses: panel_rows
SELECT row_id, period, org_code, parent_org, org_name, COLUMNS('^(att|over4hr|wait|emerg)_'),
       date, total_attendances, total_over4hr, type1_4hr_pct, total_emerg_adm
FROM panel_rows
