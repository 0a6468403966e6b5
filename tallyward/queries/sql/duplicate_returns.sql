-- uses: panel_rows
SELECT org_code, date, count(*) AS n_rows, count(DISTINCT figures) AS n_versions,
       count(*) FILTER (period ILIKE '%revised%') AS n_revised,
       sum(total_attendances)::BIGINT AS total_attendances
FROM (SELECT *, [*COLUMNS('^(att|over4hr|wait|emerg)_')] AS figures FROM panel_rows WHERE org_code <> '')
GROUP BY org_code, date
HAVING count(*) > 1
