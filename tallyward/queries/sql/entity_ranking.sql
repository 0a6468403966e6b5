-- uses: provider_sums, latest_name
SELECT p.org_code, sum_tenths / (months * 10) AS mean_4hr, sum_att / months AS mean_att, months, org_name, rank
FROM provider_sums p LEFT JOIN latest_name n ON n.org_code IS NOT DISTINCT FROM p.org_code
