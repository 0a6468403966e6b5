-- uses: panel_rows
SELECT org_code, org_name, parent_org AS region, count(*) AS months_reported,
       round(sum(tenths) / count(*)) / 10 AS avg_4hr_pct, min(tenths) / 10 AS worst_month_pct,
       sum(att_type1)::BIGINT AS total_type1_att
FROM panel_rows
WHERE att_type1 >= 500 AND tenths IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 18
