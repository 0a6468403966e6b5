-- uses: typed_returns
SELECT row_id, source_file, period, raw_code AS org_code, reason FROM typed_returns WHERE reason IS NOT NULL
