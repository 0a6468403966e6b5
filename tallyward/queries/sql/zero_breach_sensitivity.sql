-- uses: panel_rows, national_headline, zero_breach_rank_shift
WITH trusted AS (
    SELECT round_even((sum(att_type1) - coalesce(sum(over4hr_type1), 0)) / nullif(sum(att_type1), 0) * 100 * 10, 0)
               AS rate_tenths
    FROM panel_rows WHERE NOT suspect GROUP BY date
), means AS (
    SELECT mean_4hr AS mean_all,
           (SELECT round(sum(rate_tenths) * 10 / count(rate_tenths)) / 100 FROM trusted) AS mean_excluding
    FROM national_headline
)
SELECT (SELECT count(*) FROM panel_rows WHERE suspect) AS excluded_rows,
       mean_all, mean_excluding, round(mean_all - mean_excluding, 2) AS overstatement,
       (SELECT rank_all FROM zero_breach_rank_shift WHERE org_code = 'RTF') AS rank_all,
       (SELECT rank_excluding FROM zero_breach_rank_shift WHERE org_code = 'RTF') AS rank_excluding
FROM means
