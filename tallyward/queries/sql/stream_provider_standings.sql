-- uses: entity_ranking
SELECT org_code, months, mean_4hr, mean_att, org_name FROM entity_ranking
