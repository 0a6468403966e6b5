-- uses: typed_lines
SELECT * REPLACE (coalesce(wait_12hr_plus_dta, 0) AS wait_12hr_plus_dta),
       count(DISTINCT revision_id) OVER (PARTITION BY org_code, date) AS n_revisions
FROM typed_lines
WHERE origin = 'revision' AND reason IS NULL AND org_code <> ''
QUALIFY row_number() OVER (PARTITION BY org_code, date ORDER BY submitted_at DESC, revision_id DESC) = 1
