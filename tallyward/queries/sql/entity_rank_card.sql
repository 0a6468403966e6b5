-- uses: provider_sums
SELECT org_code, round(sum_att / months)::BIGINT AS mean_att, round(sum_tenths * 10 / months) / 100 AS mean_4hr,
       gap, rank, count(*) OVER () AS ranked_orgs
FROM provider_sums
QUALIFY org_code = 'RTF'
