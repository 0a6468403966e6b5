-- uses: entity_subset
SELECT row_number() OVER (ORDER BY date, row_id) AS position, strftime(date, '%b %Y') AS month,
       total_attendances, att_type1 AS type1_attendances, type1_4hr_pct AS pct_4hr,
       wait_12hr_plus_dta AS twelve_hr_waits, total_emerg_adm AS emergency_admissions
FROM entity_subset
