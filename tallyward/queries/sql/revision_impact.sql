-- uses: national_monthly, revision_upsert
WITH restated AS (
    SELECT date, count(*) FILTER (origin = 'revision') AS revised_providers,
           sum(total_attendances)::BIGINT AS att_after, sum(wait_12hr_plus_dta)::BIGINT AS waits_after,
           round_even((sum(att_type1) - coalesce(sum(over4hr_type1), 0)) / nullif(sum(att_type1), 0) * 100 * 10, 0)
               / 10 AS pct_after
    FROM revision_upsert
    GROUP BY date
)
SELECT date, revised_providers, total_attendances AS att_before, att_after, wait_12hr_plus_dta AS waits_before,
       waits_after, national_4hr_pct AS pct_before, pct_after, round(pct_after - pct_before, 1) AS pct_change
FROM restated LEFT JOIN national_monthly USING (date)
