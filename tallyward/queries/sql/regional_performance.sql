-- uses: panel_rows
SELECT row_number() OVER (ORDER BY avg_4hr_pct DESC, region) AS position, *
FROM (
    SELECT parent_org AS region,
           round(sum(tenths) / count(*)) / 10 AS avg_4hr_pct,
           round(sum(total_attendances) / 10000) / 100 AS total_att_millions,
           count(DISTINCT org_code) AS num_trusts
    FROM panel_rows
    WHERE att_type1 >= 500 AND tenths IS NOT NULL AND NOT contains(parent_org, 'TOTAL')
    GROUP BY parent_org
)
