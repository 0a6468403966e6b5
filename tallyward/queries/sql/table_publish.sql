-- uses: panel_rows, national_monthly, entity_subset
SELECT table_name, date, count(*) AS n_rows, sum(total_attendances)::BIGINT AS total_attendances
FROM (
    SELECT 'panel' AS table_name, date, total_attendances FROM panel_rows
    UNION ALL SELECT 'national', date, total_attendances FROM national_monthly
    UNION ALL SELECT 'focus', date, total_attendances FROM entity_subset
)
GROUP BY table_name, date
