-- uses: entity_ranking, provider_sums
SELECT rank, p.org_code, left(org_name, 45) AS org_name, round(sum_tenths / p.months) / 10 AS mean_4hr
FROM entity_ranking JOIN provider_sums p USING (rank)
WHERE rank <= 10
