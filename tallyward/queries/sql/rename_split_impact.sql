-- uses: panel_rows, provider_sums
WITH pairs AS (
    SELECT org_code, org_name, count(*) AS months, sum(tenths) / (count(*) * 10) AS mean_4hr,
           row_number() OVER (ORDER BY mean_4hr DESC, org_code, org_name) AS split_rank
    FROM panel_rows
    WHERE tenths IS NOT NULL
    GROUP BY org_code, org_name
    QUALIFY count(*) OVER (PARTITION BY org_code) > 1
)
SELECT pairs.*, rank AS true_rank
FROM pairs JOIN provider_sums p ON p.org_code IS NOT DISTINCT FROM pairs.org_code
