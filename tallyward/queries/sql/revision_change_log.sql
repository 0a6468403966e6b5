-- uses: panel_rows, winning_revisions
WITH replaced AS (
    SELECT org_code, date, measure, count(*) AS replaced_rows, sum(value)::BIGINT AS old_value
    FROM panel_rows UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('^(att|over4hr|wait|emerg)_')))
    GROUP BY ALL
), revised AS (
    SELECT org_code, date, measure, revision_id, new_value
    FROM winning_revisions UNPIVOT INCLUDE NULLS (new_value FOR measure IN (COLUMNS('^(att|over4hr|wait|emerg)_')))
)
SELECT org_code, date, measure, revision_id, coalesce(replaced_rows, 0) AS replaced_rows, old_value, new_value,
       coalesce(new_value, 0) - coalesce(old_value, 0) AS difference
FROM revised LEFT JOIN replaced USING (org_code, date, measure)
WHERE old_value IS DISTINCT FROM new_value
