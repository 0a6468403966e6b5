-- uses: measure_cells
SELECT source_file, measure,
       last(value ORDER BY row_id) FILTER (org_code = 'TOTAL') AS stated,
       coalesce(sum(value) FILTER (org_code IS DISTINCT FROM 'TOTAL'), 0)::BIGINT AS summed,
       stated - summed AS difference
FROM measure_cells
GROUP BY source_file, measure
HAVING stated IS DISTINCT FROM summed
