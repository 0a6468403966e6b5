-- uses: validation_counts
SELECT check_name, n, n = 0 AS passed, max(n) OVER () = 0 AS gate_passed
FROM validation_counts
WHERE check_name IN ('negative_values', 'breaches_exceed_att', 'pct_above_100')
