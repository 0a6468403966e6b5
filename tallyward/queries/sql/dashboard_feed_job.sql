-- uses: kpi_cards, bi_extract, leaderboard
SELECT 'kpi' AS visual, unnest([1, 2, 3])::BIGINT AS position,
       unnest(['national_4hr', 'target', 'focus_4hr']) AS label, unnest([national_4hr, target, focus_4hr]) AS value
FROM kpi_cards
UNION ALL
SELECT 'attendances', sort_order, month_label, total_attendances FROM bi_extract
UNION ALL
SELECT 'top_providers', rank, org_name, mean_4hr FROM leaderboard
