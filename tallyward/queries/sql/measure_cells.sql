-- uses: typed_returns
SELECT row_id, source_file, org_code, reason, measure, value
FROM typed_returns UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('^(att|over4hr|wait|emerg)_')))
