-- uses: enriched_returns
SELECT * FROM enriched_returns WHERE reason IS NULL
