-- uses: panel_rows, national_monthly
SELECT date, excluded_rows, excluded_att, national_4hr_pct AS pct_all,
       round_even((type1_att - excluded_att - type1_over4hr) / nullif(type1_att - excluded_att, 0) * 100 * 10, 0)
           / 10 AS pct_excluding,
       round(pct_all - pct_excluding, 1) AS overstatement
FROM national_monthly JOIN (
    SELECT date, count(*) FILTER (suspect) AS excluded_rows,
           coalesce(sum(att_type1) FILTER (suspect), 0)::BIGINT AS excluded_att
    FROM panel_rows
    GROUP BY date
) USING (date)
