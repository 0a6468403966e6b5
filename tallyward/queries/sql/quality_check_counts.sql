-- uses: check_results
SELECT position::BIGINT AS position, check_name, count(*) FILTER (met) AS n_rows,
       round(n_rows * 1000 / count(*)) / 10 AS pct
FROM check_results
GROUP BY position, check_name
