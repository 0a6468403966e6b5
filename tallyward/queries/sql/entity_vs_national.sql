-- uses: panel_rows, national_mean
WITH own AS (
    SELECT org_code, round(sum(total_attendances) / count(*))::BIGINT AS mean_att,
           sum(tenths) AS own_tenths, count(tenths) AS own_months,
           (SELECT national_tenths FROM national_mean) AS national_tenths,
           (SELECT national_months FROM national_mean) AS national_months
    FROM panel_rows WHERE org_code = 'RTF' GROUP BY org_code
)
SELECT org_code, mean_att,
       round(own_tenths / own_months) / 10 AS mean_4hr,
       round(national_tenths / national_months) / 10 AS national_4hr,
       round(abs(own_tenths * national_months - national_tenths * own_months) / (own_months * national_months))
           / 10 AS gap,
       CASE WHEN own_tenths * national_months > national_tenths * own_months THEN 'above' ELSE 'below' END
           AS direction
FROM own
