-- uses: typed_returns
SELECT count(DISTINCT source_file) AS files,
       count(*) AS rows_loaded,
       count(*) FILTER (reason IS DISTINCT FROM 'summary_row') AS after_total_removal,
       count(*) FILTER (reason = 'undated') AS undated,
       count(*) FILTER (reason IS NULL OR reason = 'rate_above_100') AS clean_rows,
       count(*) FILTER (reason = 'rate_above_100') AS removed_above_100,
       count(*) FILTER (reason IS NULL) AS final_rows
FROM typed_returns
