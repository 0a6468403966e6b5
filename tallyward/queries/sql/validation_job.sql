-- uses: validation_counts, quality_gate, reconcile
SELECT 'check' AS stage, check_name AS item, NULL::BIGINT AS figure_id,
       CASE WHEN passed IS NOT NULL THEN 0::DOUBLE END AS expected, n::DOUBLE AS actual, passed
FROM validation_counts LEFT JOIN quality_gate USING (check_name, n)
UNION ALL
SELECT 'reconcile', metric, figure_id, expected, actual, passed
FROM reconcile
WHERE figure_id IN (SELECT figure_id FROM quoted_figures WHERE org_code = 'RTF')
