-- uses: provider_monthly
WITH ranked AS (
    SELECT date, org_code, pct_4hr,
           row_number() OVER (PARTITION BY date ORDER BY pct_4hr DESC, org_code) AS rank,
           count(*) OVER (PARTITION BY date) AS ranked_orgs
    FROM provider_monthly
    WHERE type1_att >= 500
)
SELECT this.*, earlier.rank AS previous_rank
FROM ranked this
LEFT JOIN ranked earlier ON earlier.org_code = this.org_code AND earlier.date = this.date - INTERVAL 1 MONTH
