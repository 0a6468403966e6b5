-- uses: entity_subset, national_monthly
SELECT row_id, date, type1_4hr_pct, national_4hr_pct, round(type1_4hr_pct - national_4hr_pct, 1) AS gap,
       coalesce(type1_4hr_pct >= national_4hr_pct, false) AS outperforms
FROM entity_subset JOIN national_monthly USING (date)
