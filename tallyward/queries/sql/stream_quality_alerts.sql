-- uses: flagged_returns
SELECT row_id, check_name, source_file, f.* EXCLUDE (row_id, check_name)
FROM flagged_returns f JOIN monthly_returns USING (row_id)
