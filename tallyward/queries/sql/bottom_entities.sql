-- uses: established_providers
SELECT row_number() OVER (ORDER BY avg_4hr_pct, org_code, org_name, region) AS position, *
FROM established_providers
QUALIFY position <= 10
