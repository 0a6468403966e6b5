SELECT * EXCLUDE (source_file, received_at) FROM monthly_returns WHERE upper(org_code) IS DISTINCT FROM 'TOTAL'
