-- uses: entity_ranking
SELECT org_code, mean_4hr, mean_att, months FROM entity_ranking
