-- uses: entity_ranking, panel_rows
WITH trusted AS (
    SELECT org_code, count(*) AS months, sum(tenths) / (count(*) * 10) AS mean_4hr,
           row_number() OVER (ORDER BY mean_4hr DESC, org_code) AS rank
    FROM panel_rows
    WHERE tenths IS NOT NULL AND NOT suspect
    GROUP BY org_code
)
SELECT a.org_code, a.months - coalesce(t.months, 0) AS excluded_rows, a.mean_4hr AS mean_all, a.rank AS rank_all,
       t.mean_4hr AS mean_excluding, t.rank AS rank_excluding, t.rank - a.rank AS places_lost
FROM entity_ranking a LEFT JOIN trusted t ON t.org_code IS NOT DISTINCT FROM a.org_code
