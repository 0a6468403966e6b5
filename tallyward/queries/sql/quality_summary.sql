-- uses: quality_check_counts, check_zero_breach
SELECT row_number() OVER (ORDER BY position) AS issue_no, check_name, n_rows,
       CASE WHEN check_name LIKE 'missing%' THEN format('Missing values in {}: {} rows', check_name[9:], n_rows)
            WHEN check_name LIKE 'negative%' THEN format('Negative values in {}: {} rows', check_name[10:], n_rows)
            WHEN check_name = 'breaches_exceed' THEN format('Breach count exceeds attendance count: {} rows', n_rows)
            WHEN check_name = 'low_rate' THEN format('Low 4hr performance outliers (< 50%): {} trust-months', n_rows)
            WHEN check_name = 'high_rate'
                THEN format('Performance > 100% (impossible): {} rows — flagged for review', n_rows)
            ELSE format('Zero-breach non-submissions: {} trust-months ({:,} attendances) reporting an implausible 100%',
                        n_rows, (SELECT attendances FROM check_zero_breach))
       END AS message
FROM quality_check_counts
WHERE n_rows > 0 AND check_name <> 'zero_activity'
