-- uses: entity_ranking
SELECT * EXCLUDE (rank) FROM entity_ranking
