-- uses: established_providers
SELECT row_number() OVER (ORDER BY avg_4hr_pct DESC, org_code, org_name, region) AS position,
       * EXCLUDE (worst_month_pct)
FROM established_providers
QUALIFY position <= 10
