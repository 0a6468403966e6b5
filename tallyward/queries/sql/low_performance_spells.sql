-- uses: provider_monthly
WITH low AS (
    SELECT *, lag(date) OVER (PARTITION BY org_code ORDER BY date) IS DISTINCT FROM date - INTERVAL 1 MONTH AS opens
    FROM provider_monthly
    WHERE pct_4hr < 50 AND type1_att > 500
)
SELECT org_code, min(date) AS start_date, max(date) AS end_date, count(*) AS months, min(pct_4hr) AS worst_pct,
       sum(type1_over4hr)::BIGINT AS breaches
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY org_code ORDER BY date) AS spell FROM low)
GROUP BY org_code, spell
