-- uses: quality_check_counts
SELECT check_name, n_rows, pct FROM quality_check_counts WHERE check_name = 'breaches_exceed'
