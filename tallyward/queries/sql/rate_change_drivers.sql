-- uses: provider_monthly, financial_years
WITH years AS (
    SELECT org_code, start_year, financial_year, (sum(type1_att) - sum(type1_over4hr)) / sum(type1_att) * 100 AS rate,
           sum(type1_att) / sum(sum(type1_att)) OVER (PARTITION BY start_year) AS share
    FROM provider_monthly JOIN financial_years USING (date)
    WHERE type1_att > 0
    GROUP BY org_code, start_year, financial_year
), earlier AS (
    SELECT org_code, start_year + 1 AS start_year, rate, share FROM years
)
SELECT labels.financial_year, org_code, earlier.rate AS rate_before, later.rate AS rate_after,
       coalesce((earlier.share + later.share) / 2 * (rate_after - rate_before), 0) AS performance_effect,
       (coalesce(later.share, 0) - coalesce(earlier.share, 0)) * (list_avg([rate_before, rate_after]) - pooled)
           AS mix_effect
FROM earlier FULL JOIN years later USING (org_code, start_year)
JOIN (SELECT start_year, sum(share * rate) AS pooled FROM earlier GROUP BY ALL) USING (start_year)
JOIN (SELECT DISTINCT start_year, financial_year FROM years) labels USING (start_year)
