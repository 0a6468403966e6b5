-- uses: enriched_returns, flagged_returns
SELECT r.org_code,
       count(DISTINCT r.row_id) AS n_rows,
       count(DISTINCT f.row_id) FILTER (check_name LIKE 'negative%') AS negative_rows,
       count(*) FILTER (check_name = 'breaches_exceed') AS exceed_rows,
       count(*) FILTER (check_name = 'low_rate') AS low_rows,
       count(*) FILTER (check_name = 'high_rate') AS high_rows,
       count(*) FILTER (check_name = 'zero_breach') AS zero_breach_rows,
       count(DISTINCT f.row_id) AS flagged_rows,
       round(flagged_rows * 1000 / n_rows) / 10 AS flagged_pct,
       max(f.date) AS last_flagged
FROM enriched_returns r LEFT JOIN flagged_returns f ON f.row_id = r.row_id
GROUP BY r.org_code
