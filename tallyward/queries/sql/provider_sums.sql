-- uses: panel_rows, national_mean
SELECT org_code, count(*) AS months, sum(tenths) AS sum_tenths, sum(total_attendances) AS sum_att,
       round((sum(tenths) * (SELECT national_months FROM national_mean)
              - count(*) * (SELECT national_tenths FROM national_mean))
             / (count(*) * (SELECT national_months FROM national_mean))) / 10 AS gap,
       row_number() OVER (ORDER BY sum(tenths) / count(*) DESC, org_code NULLS LAST) AS rank
FROM panel_rows
WHERE tenths IS NOT NULL
GROUP BY org_code
